"""Data profiling: row counts, date coverage and null statistics, each in a single table scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.operators.ranges import get_event_date
from gridweather.operators.reshape import explode_records, union_with_label

# The minimum support accepted by Spark's freqItems.
MIN_SUPPORT = 1e-4


def group_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count per key as ``filas``."""
    return df.groupBy(*keys).agg(F.count("*").alias("filas"))


def group_size_histogram(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the number of groups of each size."""
    grouped_by_size = group_counts(df, *keys).groupBy(
        F.col("filas").alias("group_size")
    )
    return grouped_by_size.agg(F.count("*").alias("group_count"))


def date_coverage(df: DataFrame, date_col: str | None) -> DataFrame:
    """Return the row count, distinct date count and minimum and maximum date.

    The date statistics are null if ``date_col`` is None.
    """
    if date_col is None:
        return group_counts(df).select(
            "filas",
            F.lit(None).cast("bigint").alias("dias"),
            F.lit(None).cast("date").alias("fecha_min"),
            F.lit(None).cast("date").alias("fecha_max"),
        )
    # Aggregate first so dates are parsed once per distinct value rather than once per row.
    value_counts_df = group_counts(df, date_col)
    event_date = get_event_date(value_counts_df, date_col)
    return value_counts_df.agg(
        F.coalesce(F.sum("filas"), F.lit(0)).alias("filas"),
        F.count_distinct(event_date).alias("dias"),
        F.min(event_date).alias("fecha_min"),
        F.max(event_date).alias("fecha_max"),
    )


def table_coverage(tables: Mapping[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Return :func:`date_coverage` for each named (DataFrame, date column) pair."""
    return union_with_label(
        "table_name", {name: date_coverage(*table) for name, table in tables.items()}
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the row count and per-column null counts (``<column>_nulls``), optionally by group."""
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(f"{name}_nulls") for name in columns
    ]
    return df.groupBy(*by).agg(F.count("*").alias("filas"), *null_counts)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and null ratio."""
    column_stats = explode_records(
        {
            "column_name": F.lit(name),
            "total_rows": F.col("filas"),
            "null_count": F.col(f"{name}_nulls"),
        }
        for name in df.columns
    )
    return (
        count_nulls(df, df.columns)
        .select(column_stats)
        .withColumn("null_ratio", F.try_divide("null_count", "total_rows"))
    )


def profile_value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per given numeric column with its null count, minimum and maximum."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("filas"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline_outer("columns")
    )


def take_ordered(
    df: DataFrame, limit: int, position_col: str = "list_position"
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order of all columns, numbered from 1.

    Each task keeps only its local top ``limit`` rows, which avoids a global sort.
    """
    top_df = df.orderBy(*df.columns).limit(limit)
    collected_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias("rows")
    )
    return collected_df.select(F.posexplode("rows").alias("index", "row")).select(
        (F.col("index") + 1).alias(position_col), "row.*"
    )


def may_be_frequent(df: DataFrame, keys: Sequence[str], share: float) -> Column:
    """Return a predicate matching every key that accounts for more than ``share`` of the rows.

    Uses a single ``freqItems`` pass without shuffling rows, so false positives are possible.
    Support is floored at ``MIN_SUPPORT``, which also bounds the number of keys collected.
    """
    key_hash = F.xxhash64(*keys)
    (frequent_hashes,) = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], max(share, MIN_SUPPORT))
        .first()
    )
    return key_hash.isin(frequent_hashes)
