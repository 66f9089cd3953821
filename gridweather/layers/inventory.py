"""Raw zone inventory, per-feed gap detection and lookback windows for reprocessing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.errors import InvalidArgument
from gridweather.functions.paths import (
    DATA_FILE,
    extract_dataset,
    folder_date,
    extract_zone_id,
)
from gridweather.operators.joins import salted_join
from gridweather.operators.ranges import build_date_spine, get_event_date
from gridweather.periods import LOOKBACK_DAYS
from gridweather.runtime import materialize
from gridweather.schemas import FEED_KEYS, FEED_DAY_KEYS


def select_day_partition_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to files directly under a feed's partition directory for a valid date.

    Derives source, dataset, raw_date and file_name from ``path``, which is relative to the root.
    """
    path = F.col("path")
    return listing.withColumns(
        {
            "source": extract_zone_id(path),
            "dataset": extract_dataset(path),
            "raw_date": folder_date(path),
            "file_name": F.substring_index(path, "/", -1),
        }
    ).filter(F.col("raw_date").isNotNull())


def select_data_files(listing: DataFrame) -> DataFrame:
    """Return (path, source, dataset, raw_date, size_bytes) for the data files in a listing."""
    files = select_day_partition_files(
        listing.filter(F.col("path").endswith(f"/{DATA_FILE}"))
    )
    return files.select("path", *FEED_DAY_KEYS, "size_bytes")


def build_raw_inventory(listing: DataFrame) -> DataFrame:
    """Return the data files in a listing; ``is_latest`` flags each feed's most recent day."""
    files = materialize(select_data_files(listing))
    agg_exprs = F.max("raw_date").alias("latest_day"), F.count("*").alias("filas")
    feed_stats = materialize(files.groupBy(*FEED_KEYS).agg(*agg_exprs))
    is_latest = (F.col("raw_date") == F.col("latest_day")).alias("is_latest")
    return salted_join(files, feed_stats, FEED_KEYS, sizes=feed_stats).select(
        *files.columns, is_latest
    )


def get_high_water_marks(inventory: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each feed's ``earliest_day`` and ``latest_day`` in the raw zone, null if it has no data."""
    date_bounds = inventory.groupBy(*FEED_KEYS).agg(
        F.min("raw_date").alias("earliest_day"), F.max("raw_date").alias("latest_day")
    )
    return feeds.join(date_bounds, list(FEED_KEYS), "left")


def compute_pending_ranges(high_water_marks: DataFrame, today: date) -> DataFrame:
    """Compute the date range each feed has published since its high-water mark.

    ``status`` is 'pending', or else 'invalid_lag', 'no_bootstrap' or 'up_to_date' with null bounds.
    """
    start = F.coalesce(F.date_add("latest_day", 1), F.col("bootstrap_date"))
    end = F.date_sub(F.lit(today), F.col("lag_days"))
    status = (
        F.when(F.col("lag_days") < 0, "invalid_lag")
        .when(start.isNull(), "no_bootstrap")
        .when(start > end, "up_to_date")
        .otherwise("pending")
    )
    return high_water_marks.select(
        *FEED_KEYS,
        status.alias("status"),
        "latest_day",
        F.when(status == "pending", start).alias("start_date"),
        F.when(status == "pending", end).alias("end_date"),
    )


def missing_days(inventory: DataFrame, feeds: DataFrame, today: date) -> DataFrame:
    """List each feed's published days that are missing from the raw zone.

    A 'pending' day will be fetched by the next catch-up run. A 'hole' is earlier than the
    high-water mark and requires a backfill.
    """
    inventory = materialize(inventory.select(*FEED_DAY_KEYS))
    expected_ranges = (
        get_high_water_marks(inventory, feeds)
        .withColumn("start_date", F.coalesce("bootstrap_date", "earliest_day"))
        .withColumn("end_date", F.date_sub(F.lit(today), F.col("lag_days")))
        .filter((F.col("lag_days") >= 0) & (F.col("start_date") <= F.col("end_date")))
    )
    gap_kind = F.when(F.col("raw_date") < F.col("latest_day"), "hole").otherwise(
        "pending"
    )
    return (
        build_date_spine(expected_ranges)
        .join(inventory, list(FEED_DAY_KEYS), "left_anti")
        .select(
            *FEED_KEYS, F.col("raw_date").alias("missing_date"), gap_kind.alias("kind")
        )
    )


def compute_lookback_windows(
    feeds: DataFrame, run_date: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return ``window_start`` and ``window_end`` per feed, skipping feeds with a negative lag."""
    if days < 1:
        raise InvalidArgument(f"the lookback must be at least one day, not {days}")
    end = F.date_sub(F.lit(run_date), F.col("lag_days"))
    return feeds.filter(F.col("lag_days") >= 0).select(
        *FEED_KEYS,
        F.date_sub(end, days - 1).alias("window_start"),
        end.alias("window_end"),
    )


def lookback_rows(df: DataFrame, date_column: str, windows: DataFrame) -> DataFrame:
    """Keep rows whose event date is within the lookback window of their source file's feed.

    Adds the feed keys and window bounds as columns. If there are too many feeds to broadcast,
    adaptive query execution splits the skewed partitions of large feeds.
    """
    with_feed_keys = df.withColumns(
        {"source": extract_zone_id(), "dataset": extract_dataset()}
    )
    in_window = get_event_date(df, date_column).between(
        F.col("window_start"), F.col("window_end")
    )
    return with_feed_keys.join(windows, list(FEED_KEYS)).filter(in_window)
