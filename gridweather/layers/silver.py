"""Bronze to silver: build two typed daily fact tables and their dimensions, deduplicated by key.

Deduplication keeps the row from the latest file, breaking ties by the greatest date string and then
the highest row ID. Dimensions take their attributes from the latest observation.
Rows with a null key are kept so that the key checks can report them.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather import schemas
from gridweather.functions.parsing import written_date
from gridweather.operators.casting import cast_columns
from gridweather.operators.dedupe import dedupe

# Energy group IDs in the balance feed. "Demanda" holds the exchanges with other grids.
RENEWABLE = "Renovable"
NON_RENEWABLE = "No-Renovable"
STORAGE = "Almacenamiento"
EXCHANGES = "Demanda"

DEDUP_ORDER = ("source_file", "date_text", "row_id")
TECHNOLOGY_DAY_KEY = ("fecha", "tecnologia_id")
STATION_DAY_KEY = ("fecha", "estacion_id")

# Mappings from silver columns to their bronze source columns.
GENERATION_MEASURES = {"generacion_mwh": "value", "porcentaje_grupo": "percentage"}
TECHNOLOGY_ATTRIBUTES = {
    "tecnologia_nombre": "technology_title",
    "grupo_energia_id": "group_id",
    "grupo_energia_nombre": "group_title",
}
STATION_ATTRIBUTES = {
    "estacion_nombre": "nombre",
    "provincia": "provincia",
    "altitud_metros": "altitud",
}
WEATHER_MEASURES = {
    "temperatura_media_c": "tmed",
    "temperatura_minima_c": "tmin",
    "temperatura_maxima_c": "tmax",
    "precipitacion_mm": "prec",
    "velocidad_media_viento": "velmedia",
    "racha_maxima_viento": "racha",
    "direccion_viento": "dir",
    "humedad_media_pct": "hrmedia",
    "humedad_minima_pct": "hrmin",
    "humedad_maxima_pct": "hrmax",
    "horas_sol": "sol",
}

# Target types for the bronze climate columns that are not strings in silver.
CLIMATE_TYPES = {
    "fecha": "date",
    **dict.fromkeys(
        ["tmed", "tmin", "tmax", "prec", "velmedia", "racha", "sol"], "double"
    ),
    **dict.fromkeys(["altitud", "hrmedia", "hrmin", "hrmax"], "int"),
}

_LINEAGE_COLUMNS = ("source_file", "row_id", "loaded_at")


class SilverTables(NamedTuple):
    """The four silver tables."""

    technologies: DataFrame
    generation: DataFrame
    stations: DataFrame
    weather: DataFrame


def filter_leaf_technologies(bronze: DataFrame) -> DataFrame:
    """Drop subtotal rows, and rows with a null ``is_composite``, to avoid double-counting."""
    return bronze.filter(~F.col("is_composite"))


def stage_generation_records(bronze: DataFrame) -> DataFrame:
    """Map leaf rows to silver column names, including the key and ``DEDUP_ORDER`` columns."""
    return filter_leaf_technologies(bronze).select(
        written_date(F.col("datetime")).alias("fecha"),
        F.col("technology_id").alias("tecnologia_id"),
        F.col("datetime").alias("date_text"),
        *_LINEAGE_COLUMNS,
        *_alias_columns(GENERATION_MEASURES | TECHNOLOGY_ATTRIBUTES),
    )


def stage_climate_records(bronze: DataFrame) -> DataFrame:
    """Map climate records to silver column names, including the key and ``DEDUP_ORDER`` columns.

    Numeric columns remain strings. Casting them is the most expensive step of a load, so
    :func:`cast_numeric_columns` is deferred until after deduplication.
    """
    return bronze.select(
        written_date(F.col("fecha")).alias("fecha"),
        F.col("indicativo").alias("estacion_id"),
        F.col("fecha").alias("date_text"),
        *_LINEAGE_COLUMNS,
        *_alias_columns(WEATHER_MEASURES | STATION_ATTRIBUTES),
    )


def cast_numeric_columns(staged: DataFrame) -> DataFrame:
    """Cast any numeric reading and altitude columns from :func:`stage_climate_records`."""
    column_mapping = WEATHER_MEASURES | STATION_ATTRIBUTES
    target_types = {
        name: CLIMATE_TYPES.get(column_mapping.get(name)) for name in staged.columns
    }
    return cast_columns(
        staged, {name: dtype for name, dtype in target_types.items() if dtype}
    )


def generation_fact(bronze: DataFrame) -> DataFrame:
    """Return one row per day and technology. Duplicates are dropped, not summed."""
    deduped = dedupe(stage_generation_records(bronze), TECHNOLOGY_DAY_KEY, DEDUP_ORDER)
    return deduped.select(*schemas.GENERATION.names)


def technology_dim(bronze: DataFrame) -> DataFrame:
    """Return one row per technology, with the parent group of its series in the source document."""
    group_id = F.col("grupo_energia_id")
    return (
        dedupe(
            stage_generation_records(bronze), ["tecnologia_id"], ["fecha", *DEDUP_ORDER]
        )
        .withColumns(
            {
                "es_renovable": group_id == RENEWABLE,
                "es_almacenamiento": group_id == STORAGE,
            }
        )
        .select(*schemas.TECHNOLOGIES.names)
    )


def climate_fact(bronze: DataFrame) -> DataFrame:
    """Return one row per day and station. Unparseable readings become null."""
    deduped = dedupe(stage_climate_records(bronze), STATION_DAY_KEY, DEDUP_ORDER)
    return cast_numeric_columns(deduped).select(*schemas.WEATHER.names)


def station_dim(bronze: DataFrame) -> DataFrame:
    """Return one row per station, with its latest reported name, province and altitude."""
    deduped = dedupe(
        stage_climate_records(bronze), ["estacion_id"], ["fecha", *DEDUP_ORDER]
    )
    return cast_numeric_columns(deduped.select(*schemas.STATIONS.names))


def _alias_columns(column_mapping: Mapping[str, str]) -> list[Column]:
    return [F.col(source).alias(target) for target, source in column_mapping.items()]
