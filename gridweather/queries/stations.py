"""Queries on weather stations and their observations."""

from pyspark.sql import DataFrame, SparkSession

from gridweather.analysis import provinces, sensor_faults, station_records
from gridweather.analysis.adjusted_temperature import compute_adjusted_temperature
from gridweather.analysis.station_similarity import cluster_similar_stations
from gridweather.sources.snapshot import Snapshot


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each station's name, province and altitude with its validity period."""
    return station_records.build_station_history(
        Snapshot(spark, data_dir)["bronze_climate"]
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's reporting outages and how much they overlap with feed-wide outages."""
    return station_records.find_outages(Snapshot(spark, data_dir)["silver_weather"])


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing mean temperatures within each station's time series."""
    return station_records.fill_temperature_gaps(
        Snapshot(spark, data_dir)["silver_weather"]
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers relative to the zone's daily temperature plus the station's typical offset."""
    return sensor_faults.detect_temperature_spikes(
        Snapshot(spark, data_dir)["silver_weather"]
    )


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts in a station's temperature, e.g. after a relocation or sensor change."""
    return sensor_faults.detect_level_shifts(
        Snapshot(spark, data_dir)["silver_weather"]
    )


def station_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations that are similar enough to substitute for each other."""
    return cluster_similar_stations(Snapshot(spark, data_dir)["silver_weather"])


def station_adjusted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean temperature, adjusted for which stations reported."""
    return compute_adjusted_temperature(Snapshot(spark, data_dir)["silver_weather"])


def province_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by province and month, including the hottest station and day."""
    snapshot = Snapshot(spark, data_dir)
    return provinces.aggregate_monthly_climate(
        snapshot["silver_weather"], snapshot["silver_stations"]
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of temperature, precipitation, wind and sunshine per province."""
    snapshot = Snapshot(spark, data_dir)
    return provinces.estimate_weather_quantiles(
        snapshot["silver_weather"], snapshot["silver_stations"]
    )
