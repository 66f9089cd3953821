"""Warehouse table definitions: locations, keys and partitioning."""

from dataclasses import dataclass

from gridweather.schemas import FEED_DAY_KEYS

# The partition column of every table, as YYYYMM or YYYYMMDD. Hidden from readers.
PARTITION_COLUMN = "period"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Rows are partitioned by ``date_column``: a date, a timestamp or a string starting with a date.
    The key determines that column, so a merge never moves a row between partitions. A merge does
    not update the ``preserve`` columns of matched rows. If ``keeps_repeats`` is set, the table
    retains duplicate keys from a full load.
    """

    name: str
    folder: str
    keys: tuple[str, ...]
    date_column: str | None = None
    preserve: tuple[str, ...] = ()
    keeps_repeats: bool = False

    @property
    def quarantine(self) -> "Table":
        """The table where a rebuild may quarantine this table's rows with null keys."""
        return Table(
            f"{self.name}_quarantine", f"quarantine/{self.folder}_cuarentena", self.keys
        )


BRONZE_BALANCE = Table(
    "bronze_balance",
    "bronze/balance_electrico",
    keys=("source_file", "technology_id", "datetime"),
    date_column="datetime",
    preserve=("loaded_at",),
    keeps_repeats=True,
)
BRONZE_CLIMATE = Table(
    "bronze_climate",
    "bronze/climatologia_diaria",
    keys=("indicativo", "fecha"),
    date_column="fecha",
    preserve=("loaded_at",),
    keeps_repeats=True,
)

TECHNOLOGIES = Table(
    "technologies", "silver/dim_tecnologia_energia", keys=("tecnologia_id",)
)
GENERATION = Table(
    "generation",
    "silver/fct_generacion_energia_diaria",
    keys=("fecha", "tecnologia_id"),
    date_column="fecha",
    preserve=("loaded_at",),
)
STATIONS = Table("stations", "silver/dim_estacion_meteorologica", keys=("estacion_id",))
WEATHER = Table(
    "weather",
    "silver/fct_climatologia_diaria",
    keys=("fecha", "estacion_id"),
    date_column="fecha",
    preserve=("loaded_at",),
)

MART = Table("mart", "gold/mart_energia_clima_diario", keys=("fecha",))
CALENDAR = Table("calendar", "gold/dim_fecha", keys=("fecha",))
ZONE_MART = Table(
    "zone_mart", "gold/mart_zona_diario", keys=("zone_id", "fecha"), date_column="fecha"
)
STATION_SKETCHES = Table(
    "station_sketches", "gold/resumen_estaciones_diario", keys=("fecha",)
)

# Raw days that a daily run stored but did not merge because they predate its lookback window. Each
# dataset has its own table so that the two can be loaded concurrently.
UNMERGED_BALANCE = Table(
    "unmerged_balance", "audit/unmerged_balance_days", keys=FEED_DAY_KEYS
)
UNMERGED_CLIMATE = Table(
    "unmerged_climate", "audit/unmerged_climate_days", keys=FEED_DAY_KEYS
)

SILVER_TABLES = (TECHNOLOGIES, GENERATION, STATIONS, WEATHER)
DAILY_RUN_TABLES = (BRONZE_BALANCE, BRONZE_CLIMATE, *SILVER_TABLES, MART, CALENDAR)
ALL_TABLES = (
    *DAILY_RUN_TABLES,
    ZONE_MART,
    UNMERGED_BALANCE,
    UNMERGED_CLIMATE,
    *(table.quarantine for table in SILVER_TABLES),
)
