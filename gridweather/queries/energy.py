"""Queries on electricity generation and its relationship to weather."""

from pyspark.sql import DataFrame, SparkSession

from gridweather.analysis import generation, weather_effects
from gridweather.layers.gold import build_daily_mart, build_zone_mart
from gridweather.queries.workspace import read_silver_tables


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind, solar and total generation with wind speed, sunshine and temperature."""
    return weather_effects.compute_weather_correlations(
        build_daily_mart(read_silver_tables(spark, data_dir))
    )


def weather_generation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of renewable share, wind and solar output, and weather."""
    return weather_effects.select_generation_series(
        build_daily_mart(read_silver_tables(spark, data_dir))
    )


def lagged_zone_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each zone's generation with weather lagged by up to a week."""
    return weather_effects.compute_lagged_correlations(
        build_zone_mart(read_silver_tables(spark, data_dir))
    )


def weather_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's output by wind speed (m/s), sunshine (hours) and temperature (degrees)."""
    return weather_effects.compute_response_curves(
        build_zone_mart(read_silver_tables(spark, data_dir))
    )


def degree_days_and_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly heating and cooling degree days with its generation."""
    return weather_effects.compute_degree_days(read_silver_tables(spark, data_dir))


def generation_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly generation mix by technology and group, with subtotals and shares."""
    silver = read_silver_tables(spark, data_dir)
    return generation.compute_generation_mix(silver.generation, silver.technologies)


def year_over_year_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each technology's monthly generation with the same month of the previous year."""
    silver = read_silver_tables(spark, data_dir)
    return generation.compare_year_over_year(silver.generation, silver.technologies)


def technology_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each renewable technology's top three days by output per year, with their weather."""
    return generation.find_peak_days(read_silver_tables(spark, data_dir))


def rolling_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's rolling 30-day and year-to-date renewable share."""
    return generation.compute_rolling_renewable_share(
        build_zone_mart(read_silver_tables(spark, data_dir))
    )


def renewable_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of low wind and solar output and the energy deficit of each."""
    return generation.find_renewable_droughts(
        build_zone_mart(read_silver_tables(spark, data_dir))
    )
