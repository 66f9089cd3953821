"""Audits of the silver tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.layers.silver import SilverTables
from gridweather.operators.checks import orphans
from gridweather.operators.profile import count_nulls
from gridweather.operators.reshape import explode_matching_records, union_with_label
from gridweather.operators.rollup import roll_up_days

MAX_SUN_HOURS = 24


class _ValidationRule(NamedTuple):
    name: str
    readings: list[str]
    broken: Column


def orphan_keys(silver: SilverTables) -> DataFrame:
    """Find fact keys missing from their dimension and fact dates missing from the calendar."""
    relations = {
        "generation_technology": (
            silver.generation,
            silver.technologies,
            "tecnologia_id",
        ),
        "weather_station": (silver.weather, silver.stations, "estacion_id"),
        # The calendar only has dates present in both facts, so check each against the other.
        "generation_calendar": (silver.generation, silver.weather, "fecha"),
        "weather_calendar": (silver.weather, silver.generation, "fecha"),
    }

    def summarise_orphans(
        child_df: DataFrame, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        date_bounds = F.min("fecha").alias("fecha_min"), F.max("fecha").alias(
            "fecha_max"
        )
        return orphans(child_df, parent_df, join_key, *date_bounds).select(
            F.col(join_key).cast("string").alias("orphan_key"),
            "filas",
            "fecha_min",
            "fecha_max",
        )

    return union_with_label(
        "relation",
        {name: summarise_orphans(*relation) for name, relation in relations.items()},
    )


def implausible_readings(weather: DataFrame) -> DataFrame:
    """Return one row per station, day and violated plausibility rule; nulls are not violations."""
    checks = [
        (rule.broken, {"rule_name": F.lit(rule.name)})
        for rule in _build_plausibility_rules()
    ]
    violations_df = explode_matching_records(
        weather, ["fecha", "estacion_id", "source_file"], checks
    )
    return violations_df.select("fecha", "estacion_id", "rule_name", "source_file")


def nullify_implausible_readings(weather: DataFrame) -> DataFrame:
    """Set the readings covered by a violated rule to null, keeping all rows and other readings."""
    return weather.withColumns(
        {
            name: F.when(rule.broken, None).otherwise(F.col(name))
            for rule in _build_plausibility_rules()
            for name in rule.readings
        }
    )


def count_missing_readings(weather: DataFrame) -> DataFrame:
    """Count null mean temperature and precipitation readings per day, per year and overall."""
    readings_df = weather.select(
        "fecha",
        F.col("temperatura_media_c").alias("temperatura_media"),
        F.col("precipitacion_mm").alias("precipitacion"),
    )
    measures = readings_df.columns[1:]
    daily_counts_df = count_nulls(readings_df, measures, by=["fecha"])
    rollup_df = roll_up_days(
        daily_counts_df,
        ["day", "year"],
        *map(_sum_or_zero, daily_counts_df.columns[1:]),
    )
    return rollup_df.withColumns(
        {
            f"{name}_null_ratio": F.try_divide(f"{name}_nulls", "filas")
            for name in measures
        }
    )


def _build_plausibility_rules() -> list[_ValidationRule]:
    temp_columns = [f"temperatura_{stat}_c" for stat in ("minima", "media", "maxima")]
    humidity_columns = [f"humedad_{stat}_pct" for stat in ("minima", "media", "maxima")]
    wind_columns = ["velocidad_media_viento", "racha_maxima_viento"]
    (low, mean, high), (wind, gust) = map(F.col, temp_columns), map(F.col, wind_columns)
    min_humidity = F.least(*humidity_columns)
    max_humidity = F.greatest(*humidity_columns)
    return [
        _ValidationRule(
            "temperature_order",
            temp_columns,
            (low > mean) | (low > high) | (mean > high),
        ),
        _ValidationRule(
            "negative_rain", ["precipitacion_mm"], F.col("precipitacion_mm") < 0
        ),
        _ValidationRule("gust_below_mean", wind_columns, gust < wind),
        _ValidationRule(
            "humidity_range",
            humidity_columns,
            (min_humidity < 0) | (max_humidity > 100),
        ),
        _ValidationRule(
            "sun_range", ["horas_sol"], ~F.col("horas_sol").between(0, MAX_SUN_HOURS)
        ),
    ]


def _sum_or_zero(count: str) -> Column:
    return F.coalesce(F.sum(count), F.lit(0)).alias(count)
