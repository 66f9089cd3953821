"""Queries that replay snapshot rows through the streaming jobs in arrival order.

Rows are delivered in batches. After each batch the stream processes all available data and stops,
then resumes from its checkpoint for the next batch, just as it does under a scheduler.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridweather import schemas
from gridweather.runtime import run_concurrently, create_scratch_dir
from gridweather.sources.raw_zone import RawZone
from gridweather.sources.snapshot import Snapshot
from gridweather.sources.warehouse import Warehouse
from gridweather.streaming import landing, merges, monitors
from gridweather.streaming.catalog import STREAMS
from gridweather.streaming.inbox import stream_in_batches

NUM_REPLAY_BATCHES = 3

_ARRIVAL_TIME_COLUMNS = {
    "feed_payloads": "downloaded_at",
    "bronze_balance": "loaded_at",
    "bronze_climate": "loaded_at",
}


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payloads into the raw zone and return each feed's progress."""
    return landing.get_feed_progress(_replay_stream("raw-landing", spark, data_dir))


def stream_balance_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert balance payloads into bronze as they arrive, so that revisions are applied."""
    bronze = _replay_stream("balance-bronze", spark, data_dir).read(merges.LIVE_BALANCE)
    return bronze.select(
        *merges.LIVE_BALANCE.keys,
        "group_id",
        "technology_title",
        "is_composite",
        "value",
        "percentage",
        "payload_id",
        "loaded_at",
    )


def stream_climate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station records into the weather fact table, handling duplicates and corrections."""
    weather = _replay_stream("climate-silver", spark, data_dir).read(
        merges.LIVE_WEATHER
    )
    return weather.select(*schemas.WEATHER.names)


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from both bronze streams."""
    return _replay_stream("daily-mart", spark, data_dir).read(merges.LIVE_MART)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming climate rows and their nulls per zone and load date."""
    return _replay_stream("load-monitor", spark, data_dir).read(monitors.LOAD_COUNTS)


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track station activity and flag stations that have stopped reporting."""
    states = _replay_stream("station-tracker", spark, data_dir).read(
        monitors.STATION_STATES
    )
    return monitors.flag_silent_stations(states)


def _replay_stream(
    name: str, spark: SparkSession, data_dir: str
) -> RawZone | Warehouse:
    """Replay snapshot inputs through the named stream into a new target and return that target."""
    stream = STREAMS[name]
    snapshot = Snapshot(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, name)
    target = stream.target(spark, f"{scratch_dir}/target")
    inbox_dirs = {table: f"{scratch_dir}/inbox/{table}" for table in stream.inputs}

    def prepare_batches(table: str) -> Iterator[DataFrame]:
        schema = stream.inputs[table]
        return stream_in_batches(
            snapshot[table],
            schema,
            _ARRIVAL_TIME_COLUMNS[table],
            inbox_dirs[table],
            NUM_REPLAY_BATCHES,
        )

    batch_iterators = run_concurrently(
        spark, *(partial(prepare_batches, table) for table in stream.inputs)
    )
    for sources in zip(*batch_iterators):
        stream.start(*sources, target, f"{scratch_dir}/checkpoint").awaitTermination()
    return target
