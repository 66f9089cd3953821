"""Trace the lineage of each feed day from its raw file through bronze to silver."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.functions.paths import (
    DATA_FILE,
    extract_dataset,
    folder_date,
    extract_zone_id,
)
from gridweather.layers.inventory import select_data_files
from gridweather.operators.reshape import union_with_label
from gridweather.schemas import FEED_KEYS, FEED_DAY_KEYS


def trace_feed_days(
    file_listing: DataFrame,
    bronze: Iterable[DataFrame],
    facts: Iterable[DataFrame],
    windows: DataFrame,
) -> DataFrame:
    """Count each feed day's raw files, bronze rows and fact rows, and report its load status.

    A rebuild would lose the rows of a 'no_raw_file' day. Daily runs will not pick up a 'not_loaded'
    or 'bronze_only' day flagged ``before_window``. Rows are attributed to their source file's date;
    rows whose source is not a recognised data file are grouped into one row with null keys.
    """
    layers = {
        "raw_files": [
            select_data_files(file_listing).withColumnRenamed("path", "source_file")
        ],
        "bronze_rows": [df.select("source_file", "row_id").distinct() for df in bronze],
        "silver_rows": facts,
    }
    counts_per_file = {
        layer: reduce(
            DataFrame.union, (df.groupBy("source_file").count() for df in tables)
        )
        for layer, tables in layers.items()
    }
    path = F.col("source_file")
    raw_date = F.col("raw_date")
    layer_counts = (
        F.sum(F.when(F.col("layer") == name, F.col("count")).otherwise(0)).alias(name)
        for name in layers
    )
    status = (
        F.when(F.col("raw_files") == 0, "no_raw_file")
        .when(F.col("silver_rows") > 0, "in_silver")
        .when(F.col("bronze_rows") > 0, "bronze_only")
        .otherwise("not_loaded")
    )
    return (
        union_with_label("layer", counts_per_file)
        .withColumn(
            "raw_date", F.when(path.endswith(f"/{DATA_FILE}"), folder_date(path))
        )
        .withColumn("source", F.when(raw_date.isNotNull(), extract_zone_id(path)))
        .withColumn("dataset", F.when(raw_date.isNotNull(), extract_dataset(path)))
        .groupBy(*FEED_DAY_KEYS)
        .agg(*layer_counts)
        .join(windows, list(FEED_KEYS), "left")
        .withColumns(
            {"status": status, "before_window": raw_date < F.col("window_start")}
        )
        .drop("window_start", "window_end")
    )
