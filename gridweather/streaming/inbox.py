"""Helpers for running streaming queries over an inbox directory of Parquet files."""

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridweather.runtime import run_concurrently
from gridweather.sources.folders import Folder, literally

# A row group cannot be split across tasks, so a few large files would leave most of the cluster idle.
ROWS_PER_FILE = 200_000


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Stream the files under ``inbox_path``, optionally restricted to the file names in ``only``.

    ``max_batch_bytes`` splits a backlog into micro-batches by size.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if only:
        escaped_names = ",".join(literally(name).replace(",", r"\,") for name in only)
        reader = reader.option("pathGlobFilter", "{" + escaped_names + "}")
    return reader.parquet(inbox_path)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    Without a ``trigger_interval``, the query processes all available data and stops. The last batch
    may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def stream_in_batches(
    df: DataFrame,
    schema: StructType,
    arrival_column: str,
    inbox_path: str,
    num_batches: int,
) -> Iterator[DataFrame]:
    """Return ``num_batches`` cumulative streams over a stored table; the last covers all its rows.

    A single directory with at least one file per core per batch is read in place, with files ordered
    by their earliest arrival time. Any other table is replayed into ``inbox_path``.
    """
    spark, files = df.sparkSession, []
    if len(df.inputFiles()) >= num_batches * spark.sparkContext.defaultParallelism:
        arrivals = df.select(F.input_file_name().alias("file"), arrival_column)
        first_arrivals = arrivals.groupBy("file").agg(
            F.min(arrival_column).alias("first")
        )
        files = [
            unquote(file)
            for (file,) in first_arrivals.orderBy("first", "file")
            .select("file")
            .collect()
        ]
    parent_dirs = set(map(posixpath.dirname, files))
    if len(parent_dirs) != 1:
        batches = replay_to_inbox(
            df, schema.names, arrival_column, inbox_path, num_batches
        )
        return (read_inbox(spark, inbox_path, schema) for _ in batches)

    source_dir = literally(parent_dirs.pop())
    file_names = list(map(posixpath.basename, files))
    end_indices = [
        math.ceil(len(file_names) * i / num_batches) for i in range(1, num_batches + 1)
    ]
    return (
        read_inbox(spark, source_dir, schema, only=file_names[:end])
        for end in end_indices
    )


def replay_to_inbox(
    df: DataFrame,
    columns: Sequence[str],
    arrival_column: str,
    inbox_path: str,
    num_batches: int,
) -> Iterator[int]:
    """Replay the given columns of a table into an inbox, one batch per iteration.

    Batches are split at arrival time quantiles, so rows are copied without a shuffle. Each batch is
    written by a separate scan, because a partitioned write would sort the whole table first.
    """
    inbox = Folder(df.sparkSession, inbox_path)
    staging_dir = inbox / "_held"
    arrival_micros = F.unix_micros(arrival_column)
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(F.percentile_approx(arrival_micros, fractions, 100)).first()[0] or []
    )
    cutoff_filters = [
        F.col(arrival_column) > F.timestamp_micros(F.lit(cutoff))
        for cutoff in quantiles[:-1]
    ]
    lower_bound_filters = [
        F.lit(True),
        *cutoff_filters,
        *[F.lit(False)] * (num_batches - len(cutoff_filters)),
    ]

    def stage_batch(batch_index: int) -> None:
        batch_df = df.filter(
            lower_bound_filters[batch_index] & ~lower_bound_filters[batch_index + 1]
        ).select(*columns)
        batch_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            (staging_dir / f"wave={batch_index}").path
        )

    run_concurrently(
        df.sparkSession,
        *(partial(stage_batch, batch_index) for batch_index in range(num_batches)),
    )

    def publish_batches() -> Iterator[int]:
        for batch_index in range(num_batches):
            name = f"wave={batch_index}"
            (staging_dir / name).move_to(inbox / name)
            yield batch_index

    return publish_batches()
