"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridweather import schemas
from gridweather.sources.raw_zone import RawZone
from gridweather.sources.snapshot import TABLE_SCHEMAS
from gridweather.sources.warehouse import Warehouse
from gridweather.streaming import landing, merges, monitors


class StreamingJob(NamedTuple):
    """A streaming job, started with ``start(*input_streams, target, checkpoint, every)``.

    ``inputs`` maps each input table to the schema used to read its files.
    """

    start: Callable[..., StreamingQuery]
    inputs: dict[str, StructType]
    target: type[RawZone] | type[Warehouse] = Warehouse


def _project_schema(table: str, *columns: str) -> dict[str, StructType]:
    return {table: StructType([TABLE_SCHEMAS[table][name] for name in columns])}


_LINEAGE_COLUMNS = ("row_id", "source_file")
_STATION_DAY_KEYS = ("indicativo", "fecha")
_ENERGY_COLUMNS = (
    "technology_id",
    "datetime",
    "is_composite",
    "group_id",
    "technology_title",
    "value",
)
_WEATHER_COLUMNS = ("tmed", "tmin", "tmax", "prec", "velmedia", "racha", "sol")

STREAMS = {
    "raw-landing": StreamingJob(
        landing.start_raw_landing, {"feed_payloads": schemas.PAYLOADS}, RawZone
    ),
    "balance-bronze": StreamingJob(
        merges.start_balance_bronze, {"feed_payloads": schemas.PAYLOADS}
    ),
    "climate-silver": StreamingJob(
        merges.start_climate_silver, {"bronze_climate": schemas.BRONZE_CLIMATE}
    ),
    "daily-mart": StreamingJob(
        merges.start_daily_mart,
        _project_schema("bronze_balance", *_LINEAGE_COLUMNS, *_ENERGY_COLUMNS)
        | _project_schema(
            "bronze_climate", *_LINEAGE_COLUMNS, *_STATION_DAY_KEYS, *_WEATHER_COLUMNS
        ),
    ),
    "load-monitor": StreamingJob(
        monitors.start_load_monitor,
        _project_schema(
            "bronze_climate",
            *_LINEAGE_COLUMNS,
            *monitors.MONITORED_COLUMNS,
            "loaded_at"
        ),
    ),
    "station-tracker": StreamingJob(
        monitors.start_station_tracker,
        _project_schema("bronze_climate", *_STATION_DAY_KEYS),
    ),
}
