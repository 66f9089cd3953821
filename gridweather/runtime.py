"""Spark runtime utilities for shared scratch space, checkpointing and concurrent actions."""

import math
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridweather.errors import InvalidArgument
from gridweather.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# This many narrow rows occupy a few tens of megabytes in a task's hash table.
ROWS_PER_TASK = 250_000

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    On a cluster it must be configured via ``spark.checkpoint.dir``. Only local mode falls back to
    a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise InvalidArgument(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gridweather-")
        Folder(spark, shared_dir).remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory on shared storage that is deleted on application exit."""
    folder = (
        Folder(spark, ensure_shared_dir(spark))
        / f"gridweather-{label}-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.remove_on_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss.

    A DataFrame already materialized by this function is returned unchanged.
    """
    if df not in _materialized:
        ensure_shared_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame that is much larger than its input."""
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to keep the cluster busy.

    Use for stages that are expensive relative to their input size, which adaptive query execution
    would otherwise coalesce into a few long-running tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_partition_count(df: DataFrame) -> int:
    """Count the rows and return a partition count that caps tasks at about ``ROWS_PER_TASK`` rows.

    Use for stages that hold their rows in memory. Spark sizes partitions by compressed bytes,
    which underestimates the memory needed for repetitive data.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / ROWS_PER_TASK))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for actions run inside the ``with`` block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
