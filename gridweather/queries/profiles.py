"""Data profiling queries: row counts, date coverage, null counts and value listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.analysis import sketches
from gridweather.audits import bronze as bronze_audits
from gridweather.audits.silver import count_missing_readings
from gridweather.layers import gold
from gridweather.operators import profile
from gridweather.operators.reshape import union_with_label
from gridweather.queries.workspace import (
    Workspace,
    query_bronze_tables,
    read_silver_tables,
)
from gridweather.sources import tables
from gridweather.sources.snapshot import WAREHOUSE_TABLES, Snapshot

# Groupings whose row counts should be stable across loads, as (table, column).
_LOAD_UNITS = {
    "balance_file": ("bronze_balance", "source_file"),
    "climate_file": ("bronze_climate", "source_file"),
    "generation_day": ("silver_generation", "fecha"),
    "weather_day": ("silver_weather", "fecha"),
}
_CATEGORIES = {
    "composite_flag": ("bronze_balance", "is_composite"),
    "energy_group": ("silver_technologies", "grupo_energia_nombre"),
}


def layer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, day count and date range of each bronze and silver table and the mart."""
    snapshot = Snapshot(spark, data_dir)
    layers = {
        name: (snapshot[name], table.date_column)
        for name, table in WAREHOUSE_TABLES.items()
    }
    mart_dates = gold.get_mart_dates(
        snapshot["silver_generation"], snapshot["silver_weather"]
    )
    return profile.table_coverage({**layers, "mart": (mart_dates, "fecha")})


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source file, day, composite flag and energy group."""
    snapshot = Snapshot(spark, data_dir)
    counts = {
        breakdown: profile.group_counts(snapshot[table], column).select(
            F.col(column).cast("string").alias("group_value"), "filas"
        )
        for breakdown, (table, column) in (_LOAD_UNITS | _CATEGORIES).items()
    }
    return union_with_label("breakdown", counts)


def group_size_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of rows per file and per day to reveal incomplete and duplicate loads."""
    snapshot = Snapshot(spark, data_dir)
    histograms = {
        breakdown: profile.group_size_histogram(snapshot[table], column)
        for breakdown, (table, column) in _LOAD_UNITS.items()
    }
    return union_with_label("breakdown", histograms)


def technology_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every combination of group, technology, title and composite flag in bronze."""
    return bronze_audits.technology_catalog(Snapshot(spark, data_dir)["bronze_balance"])


def mart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and value range of each measure in the daily mart."""
    measures = gold.build_daily_mart(read_silver_tables(spark, data_dir)).drop("fecha")
    return profile.profile_value_ranges(measures, measures.columns)


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null fraction of each bronze column."""
    return query_bronze_tables(
        spark, data_dir, lambda _, bronze: profile.profile_nulls(bronze)
    )


def weather_nulls_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing temperature and precipitation readings per day, per year and overall."""
    return count_missing_readings(Snapshot(spark, data_dir)["silver_weather"])


def dimension_listings(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """List the first ``limit`` technologies by group and name, and stations by province and name."""
    snapshot = Snapshot(spark, data_dir)
    sort_columns = {
        "technologies": ("grupo_energia_nombre", "tecnologia_nombre", "tecnologia_id"),
        "stations": ("provincia", "estacion_nombre", "estacion_id"),
    }

    def build_listing(dimension: str) -> DataFrame:
        items = snapshot[f"silver_{dimension}"].select(*sort_columns[dimension])
        return profile.take_ordered(
            items.toDF("group_name", "item_name", "item_id"), limit
        )

    return union_with_label(
        "listing", {dimension: build_listing(dimension) for dimension in sort_columns}
    )


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily station sketches and estimate distinct stations per day, per month and overall."""
    workspace = Workspace(spark, data_dir)
    daily_sketches = sketches.build_daily_station_sketches(
        workspace.snapshot["bronze_climate"]
    )
    return sketches.estimate_distinct_stations(
        workspace.warehouse.replace(tables.STATION_SKETCHES, daily_sketches)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed station IDs, sentinel codes and other frequent raw values in climate bronze."""
    fields = ["indicativo", "provincia", "tmed", "prec", "velmedia", "dir", "sol"]
    return sketches.find_frequent_values(
        Snapshot(spark, data_dir)["bronze_climate"], fields
    )
