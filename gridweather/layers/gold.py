"""Silver to gold: join generation and weather aggregates at daily and zone-day grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather import schemas
from gridweather.functions.paths import extract_zone_id
from gridweather.functions.stats import sum_where
from gridweather.functions.times import to_date_key
from gridweather.layers.silver import (
    EXCHANGES,
    NON_RENEWABLE,
    RENEWABLE,
    STORAGE,
    SilverTables,
)

# Technology names for wind and photovoltaic generation in the balance feed.
WIND = "Eólica"
SOLAR = "Solar fotovoltaica"

# Maps each weather column in the mart to the station reading it averages.
WEATHER_MEANS = {
    "temperatura_media_espana_c": "temperatura_media_c",
    "temperatura_minima_media_espana_c": "temperatura_minima_c",
    "temperatura_maxima_media_espana_c": "temperatura_maxima_c",
    "precipitacion_media_mm": "precipitacion_mm",
    "velocidad_media_viento": "velocidad_media_viento",
    "racha_maxima_media_viento": "racha_maxima_viento",
    "horas_sol_media": "horas_sol",
}

ZONE_DAY_KEY = ("zone_id", "fecha")


def enrich_generation(generation: DataFrame, technologies: DataFrame) -> DataFrame:
    """Left join the technology name, group and flags onto each fact, keeping unmatched rows.

    The dimension grows with the number of zones, so Spark decides whether to broadcast it by size.
    """
    return generation.join(technologies, "tecnologia_id", "left")


def aggregate_daily_energy(
    enriched: DataFrame, by: Sequence[Column | str] = ("fecha",)
) -> DataFrame:
    """Sum generation by category. The renewable share is a fraction, or null with no generation."""
    group_id = F.col("grupo_energia_id")
    technology_name = F.col("tecnologia_nombre")
    conditions = {
        "generacion_pura_mwh": group_id.isin(RENEWABLE, NON_RENEWABLE),
        "generacion_renovable_mwh": group_id == RENEWABLE,
        "generacion_no_renovable_mwh": group_id == NON_RENEWABLE,
        "saldo_almacenamiento_mwh": group_id == STORAGE,
        "saldo_intercambios_mwh": group_id == EXCHANGES,
        "generacion_eolica_mwh": technology_name == WIND,
        "generacion_solar_fotovoltaica_mwh": technology_name == SOLAR,
    }
    sums = [
        sum_where(condition, F.col("generacion_mwh")).alias(name)
        for name, condition in conditions.items()
    ]
    renewable_share = F.try_divide("generacion_renovable_mwh", "generacion_pura_mwh")
    return (
        enriched.groupBy(*by)
        .agg(*sums)
        .withColumn("porcentaje_renovable", renewable_share)
    )


def aggregate_daily_weather(
    weather: DataFrame, by: Sequence[Column | str] = ("fecha",)
) -> DataFrame:
    """Compute the unweighted mean of each reading across stations, and the station count.

    The fact table has one row per day and station, so a plain count equals the distinct count and
    only partial aggregates are shuffled.
    """
    means = [F.avg(reading).alias(name) for name, reading in WEATHER_MEANS.items()]
    return weather.groupBy(*by).agg(
        *means, F.count("estacion_id").alias("num_estaciones")
    )


def join_energy_and_weather(energy: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join daily energy and weather on date, dropping days missing from either feed."""
    return energy.join(weather, "fecha")


def build_daily_mart(silver: SilverTables) -> DataFrame:
    """Return daily generation by category, renewable share and mean weather across all zones."""
    energy = aggregate_daily_energy(
        enrich_generation(silver.generation, silver.technologies)
    )
    return join_energy_and_weather(energy, aggregate_daily_weather(silver.weather))


def get_mart_dates(generation: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the dates the mart covers, reading only the date columns of the fact tables."""
    return join_energy_and_weather(
        generation.select("fecha").distinct(), weather.select("fecha").distinct()
    )


def aggregate_zone_weather(weather: DataFrame) -> DataFrame:
    """Average station readings per zone and day."""
    return aggregate_daily_weather(weather, by=[extract_zone_id(), "fecha"]).select(
        *ZONE_DAY_KEY,
        F.col("temperatura_media_espana_c").alias("temperatura_media_c"),
        "precipitacion_media_mm",
        "velocidad_media_viento",
        "horas_sol_media",
        "num_estaciones",
    )


def aggregate_zone_energy(generation: DataFrame, technologies: DataFrame) -> DataFrame:
    """Aggregate generation per zone and day."""
    with_zone = generation.select(
        extract_zone_id(), "fecha", "tecnologia_id", "generacion_mwh"
    )
    return aggregate_daily_energy(
        enrich_generation(with_zone, technologies), by=ZONE_DAY_KEY
    ).select(
        *ZONE_DAY_KEY,
        "generacion_pura_mwh",
        "generacion_renovable_mwh",
        "generacion_eolica_mwh",
        "generacion_solar_fotovoltaica_mwh",
        "porcentaje_renovable",
    )


def build_zone_mart(silver: SilverTables) -> DataFrame:
    """Return one row per zone and day present in both feeds.

    Each zone has at most one row per calendar day, regardless of its row count in silver, so
    per-zone windows and arrays over this table stay small at any scale.
    """
    energy = aggregate_zone_energy(silver.generation, silver.technologies)
    return energy.join(aggregate_zone_weather(silver.weather), list(ZONE_DAY_KEY))


def build_calendar_dim(df: DataFrame, date_column: str = "fecha") -> DataFrame:
    """Build a calendar dimension from the distinct dates, with ISO weeks and Sunday as weekday 1."""
    day = F.col("fecha")
    return (
        df.select(F.col(date_column).alias("fecha"))
        .distinct()
        .select(
            to_date_key(day).alias("fecha_id"),
            day,
            F.year(day).alias("anio"),
            F.month(day).alias("mes"),
            F.day(day).alias("dia"),
            F.quarter(day).alias("trimestre"),
            F.weekofyear(day).alias("semana_anio"),
            F.dayofweek(day).alias("dia_semana_num"),
            F.dayofweek(day).isin(1, 7).alias("es_fin_de_semana"),
        )
    )


def register_staging_views(silver: SilverTables) -> dict[str, DataFrame]:
    """Register the silver tables (declared columns only) and both daily aggregates as temp views."""
    technologies = silver.technologies.select(*schemas.TECHNOLOGIES.names)
    generation = silver.generation.select(*schemas.GENERATION.names)
    weather = silver.weather.select(*schemas.WEATHER.names)
    views = {
        "stg_dim_tecnologia_energia": technologies,
        "stg_fct_generacion_energia_diaria": generation,
        "stg_dim_estacion_meteorologica": silver.stations.select(
            *schemas.STATIONS.names
        ),
        "stg_fct_climatologia_diaria": weather,
        "int_energia_diaria": aggregate_daily_energy(
            enrich_generation(generation, technologies)
        ),
        "int_clima_diario": aggregate_daily_weather(weather),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views
