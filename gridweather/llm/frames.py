"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridweather.errors import InvalidArgument
from gridweather.runtime import create_scratch_dir, session_setting
from gridweather.sources.folders import literally

# Maximum number of numeric values in a broadcast lookup table (about 50 MB).
MAX_BROADCAST_VALUES = 3_000_000

# Bytes of text per Python worker batch; the word arrays built from it are many times larger.
BATCH_BYTES = 2**21


def require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidArgument(message)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read it back.

    The result is computed once, survives executor loss and can be counted from Parquet footers. As
    a plain scan, unlike an aggregate, it also lets adaptive query execution split skewed join keys.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(literally(path))


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size, since both the JVM and Python retain their buffers."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def broadcast_if_small(lookup: DataFrame, values: int) -> DataFrame:
    """Broadcast a table if its value count, ``values``, is within the limit; else hint a merge join."""
    return (
        F.broadcast(lookup) if values <= MAX_BROADCAST_VALUES else lookup.hint("merge")
    )


def prepare_lookup_table(stored: DataFrame) -> DataFrame:
    """Add a size-based hint to a materialized fixed-width table for joining to a wide or large one."""
    return broadcast_if_small(stored, stored.count() * len(stored.columns))


def collect_spans_by_document(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect materialized (start, end) rows into sorted ``spans`` per document, with a join hint."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    document_spans = stored.groupBy(*keys).agg(spans.alias("spans"))
    return broadcast_if_small(document_spans, stored.count() * (len(keys) + 2))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas do not recompute it per element."""
    return F.transform(F.array(value), body)[0]


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the array elements outside the given sorted, disjoint [start, end) spans."""

    def slice_gaps(elements: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(elements)))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(elements, start + 1, end - start)
        )

    return F.flatten(let(items, slice_gaps))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans, or 0 if ``spans`` is null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(spans, zero, lambda acc, span: acc + span.end - span.start), zero
    )


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return div(dividend + divisor - 1, divisor)


def exclusive_prefix_sum(
    value: Column, partition_by: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Sum ``value`` over the preceding rows of the window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def merge_result_columns(
    rows: DataFrame, alias: str, results: dict[str, Column]
) -> list[Column]:
    """Merge ``results`` into the ``alias``-qualified columns of ``rows``, replacing same-named ones."""
    columns = {name.lower(): F.col(f"{alias}.{quoted(name)}") for name in rows.columns}
    return list(
        (
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )
