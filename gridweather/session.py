"""SparkSession factory with configuration tuned for gridweather jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw documents are small; by default a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "1m",
    # Streams checkpoint DataFrames in every micro-batch; clean these up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of stations, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run many similar query plans, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned SparkSession. The tuning is optional and does not affect query results."""
    builder = SparkSession.builder.appName("gridweather")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONFIG, **(overrides or {})}).getOrCreate()
