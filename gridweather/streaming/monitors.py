"""Streaming monitors for the climate feed: load metrics and inactive station detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridweather.functions.parsing import written_date
from gridweather.functions.paths import extract_zone_id
from gridweather.functions.times import utc_date
from gridweather.operators.dedupe import dedupe
from gridweather.periods import LOOKBACK_DAYS
from gridweather.runtime import materialize
from gridweather.sources.tables import Table
from gridweather.sources.warehouse import Warehouse, collect_affected_days
from gridweather.streaming.inbox import start_foreach_batch

LOAD_COUNTS = Table(
    "load_counts",
    "live/cargas_por_zona",
    keys=("zone_id", "load_date"),
    date_column="load_date",
)
_SEEN_ROWS = Table(
    "seen_rows",
    "live/filas_vistas",
    keys=("row_id", "source_file"),
    date_column="load_date",
)
STATION_STATES = Table(
    "station_states",
    "live/estado_estaciones",
    ("estacion_id", "reported_days"),
    date_column="last_day",
)

MONITORED_COLUMNS = ("fecha", "indicativo", "tmed", "prec")


def start_load_monitor(
    climate: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts row and null counts per zone and UTC load date into ``LOAD_COUNTS``.

    Rows can be redelivered at any time, so a watermark cannot bound the deduplication state. Seen
    rows are stored in a table instead, and each micro-batch reads only the load dates it affects.
    """
    null_flags_df = climate.select(
        *_SEEN_ROWS.keys,
        "loaded_at",
        utc_date(F.col("loaded_at")).alias("load_date"),
        *(F.col(name).isNull().alias(f"{name}_nulls") for name in MONITORED_COLUMNS),
    )

    def upsert_load_counts(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        affected_days = collect_affected_days(_SEEN_ROWS, batch_df)
        warehouse.append_new(_SEEN_ROWS, batch_df, affected_days)
        counts_df = (
            warehouse.read_days(_SEEN_ROWS, affected_days)
            .groupBy(extract_zone_id(), "load_date")
            .agg(
                F.count("*").alias("filas"),
                *(
                    F.count_if(f"{name}_nulls").alias(f"{name}_nulls")
                    for name in MONITORED_COLUMNS
                ),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        warehouse.merge(LOAD_COUNTS, counts_df, days=affected_days, check_keys=False)

    return start_foreach_batch(null_flags_df, upsert_load_counts, checkpoint, every)


def start_station_tracker(
    climate: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks each station's first and last day, day count and longest gap.

    The streaming state is each station's set of reported days, so it is bounded by the number of
    calendar days. Duplicates are removed before the shuffle, and late data just closes or splits a
    gap. Each micro-batch appends its updated states to ``STATION_STATES`` without rewriting existing
    rows; a station's current state is the row with the highest ``reported_days``.
    """
    reports_df = climate.select(
        F.col("indicativo").alias("estacion_id"),
        written_date(F.col("fecha")).alias("day"),
    ).dropna()
    days = F.col("days")
    gaps = F.zip_with(
        F.slice(days, 2, F.size(days)),
        days,
        lambda next_day, day: F.date_diff(next_day, day) - 1,
    )
    states_df = (
        reports_df.groupBy("estacion_id")
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
        .select(
            "estacion_id",
            F.array_min(days).alias("first_day"),
            F.array_max(days).alias("last_day"),
            F.size(days).alias("reported_days"),
            F.coalesce(F.array_max(gaps), F.lit(0)).alias("longest_gap_days"),
        )
    )

    def append_updated_states(batch_df: DataFrame) -> None:
        warehouse.append_new(STATION_STATES, materialize(batch_df))

    return start_foreach_batch(states_df, append_updated_states, checkpoint, every)


def flag_silent_stations(
    states_df: DataFrame, threshold_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each station's latest state, flagging those inactive for at least ``threshold_days``.

    Inactivity is measured against the latest day reported by any station.
    """
    return (
        dedupe(states_df, ["estacion_id"], ["reported_days"])
        .withColumn(
            "silent_days",
            F.date_diff(states_df.agg(F.max("last_day")).scalar(), "last_day"),
        )
        .withColumn("is_silent", F.col("silent_days") >= threshold_days)
    )
