"""Full and incremental loads of the bronze and silver layers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.layers import inventory, silver
from gridweather.layers.bronze import get_field_column_mapping, collect_field_names
from gridweather.layers.datasets import BALANCE, CLIMATE, Dataset
from gridweather.operators.casting import cast_columns
from gridweather.operators.joins import join_lookup
from gridweather.operators.ranges import (
    filter_by_date_range,
    get_event_date,
    get_bounding_range,
)
from gridweather.operators.reshape import explode_records
from gridweather.periods import DateRange, parse_date
from gridweather.plans import refresh, update
from gridweather.queries.workspace import (
    TODAY,
    Workspace,
    query_bronze_tables,
    get_scheduled_load_time,
)
from gridweather.runtime import run_concurrently, materialize
from gridweather.sources.snapshot import Snapshot

WEEKLY_RUN_DATES = (date(2025, 1, 3), TODAY)


def load_balance_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the December 2024 balance documents into bronze."""
    return _load_month(spark, data_dir, BALANCE)


def load_climate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the December 2024 climate documents into bronze."""
    return _load_month(spark, data_dir, CLIMATE)


def refresh_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the balance tables from all raw files; return the fact table joined to technologies."""
    return _refresh(spark, data_dir, BALANCE)


def refresh_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the climate tables from all raw files; return the fact table joined to stations."""
    return _refresh(spark, data_dir, CLIMATE)


def build_generation_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the generation fact and technology dimension from bronze; return the fact table."""
    workspace = Workspace(spark, data_dir)
    return refresh.build_silver(
        BALANCE, workspace.snapshot["bronze_balance"], workspace.warehouse
    ).table


def build_climate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather fact and station dimension from bronze; return the fact table."""
    workspace = Workspace(spark, data_dir)
    return refresh.build_silver(
        CLIMATE, workspace.snapshot["bronze_climate"], workspace.warehouse
    ).table


def technology_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's current name, group and flags."""
    return silver.technology_dim(Snapshot(spark, data_dir)["bronze_balance"])


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current name, province and altitude."""
    return silver.station_dim(Snapshot(spark, data_dir)["bronze_climate"])


def typed_climate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all bronze climate rows, keeping the duplicates and corrections that silver drops."""
    return cast_columns(
        Snapshot(spark, data_dir)["bronze_climate"], silver.CLIMATE_TYPES
    )


def strict_typing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load of the weather fact table and return the rejected values."""
    workspace = Workspace(spark, data_dir)
    return refresh.load_weather_strictly(
        workspace.snapshot["bronze_climate"], workspace.warehouse
    ).rejects


def update_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping balance windows into the stored tables; return the full fact table."""
    return _update(spark, data_dir, BALANCE, WEEKLY_RUN_DATES)


def update_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping climate windows into the stored tables; return the full fact table."""
    return _update(spark, data_dir, CLIMATE, WEEKLY_RUN_DATES)


def lookback_rows(
    spark: SparkSession, data_dir: str, run_date: date | str = WEEKLY_RUN_DATES[0]
) -> DataFrame:
    """List the bronze rows that a run would reprocess, each with its feed's lookback window."""
    windows = inventory.compute_lookback_windows(
        Snapshot(spark, data_dir)["feeds"], parse_date(run_date)
    )
    date_range = get_bounding_range(
        windows, "window_start", "window_end"
    ) or DateRange.day(run_date)

    def select_lookback_rows(dataset: Dataset, bronze: DataFrame) -> DataFrame:
        date_column = dataset.bronze.date_column
        event_date = get_event_date(bronze, date_column).alias("fecha")
        rows = inventory.lookback_rows(
            filter_by_date_range(bronze, date_column, date_range), date_column, windows
        )
        projected = rows.select(
            "source_file", "row_id", "source", event_date, "window_start", "window_end"
        )
        return projected.distinct().drop("source_file")

    return query_bronze_tables(spark, data_dir, select_lookback_rows)


def merge_weather_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all bronze climate data into the weather fact table and report each row's merge action."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_silver(CLIMATE.fact)
    batch = silver.climate_fact(workspace.snapshot["bronze_climate"])
    return update.merge_with_actions(CLIMATE.fact, batch, workspace.warehouse)


def climate_schema_growth(
    spark: SparkSession, data_dir: str, second_load_from: date | str = "2025-01-01"
) -> DataFrame:
    """Report schema evolution: load climate bronze in two batches and flag the fields the second adds."""
    workspace = Workspace(spark, data_dir)
    workspace.land(CLIMATE)
    documents = workspace.raw.scan(CLIMATE.name)
    in_first_batch = F.col("raw_date") < parse_date(second_load_from)

    def load_batch(batch: DataFrame, run_date: date | str) -> list[str]:
        entries = materialize(CLIMATE.entries(batch))
        fields, _ = run_concurrently(
            spark,
            lambda: collect_field_names(entries),
            lambda: update.merge_bronze(
                CLIMATE, entries, workspace.warehouse, get_scheduled_load_time(run_date)
            ),
        )
        return fields

    first_batch_fields = load_batch(documents.filter(in_first_batch), second_load_from)
    second_batch_fields = load_batch(documents.filter(~in_first_batch), TODAY)

    bronze = workspace.warehouse.read(CLIMATE.bronze)
    field_to_column = get_field_column_mapping(
        workspace.warehouse.schema(CLIMATE.bronze)
    )
    non_null_counts = [
        F.count(column).alias(column) for column in field_to_column.values()
    ]
    counts = bronze.agg(F.count("*").alias("_rows"), *non_null_counts)
    report = explode_records(
        {
            "field_name": F.lit(field),
            "added": F.lit(field not in first_batch_fields),
            "filled_rows": F.col(column),
            "total_rows": F.col("_rows"),
        }
        for field, column in field_to_column.items()
    )
    return counts.select(report).filter(
        F.col("field_name").isin([*first_batch_fields, *second_batch_fields])
    )


def _load_month(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    year: int = 2024,
    month: int = 12,
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    workspace.land(dataset)
    loaded_at = get_scheduled_load_time(TODAY)
    result = refresh.load_month(
        dataset, workspace.raw, workspace.warehouse, year, month, loaded_at
    )
    return result.table.select(*workspace.snapshot[dataset.bronze.name].columns).drop(
        "row_id"
    )


def _refresh(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    workspace.land(dataset)
    refresh.refresh(
        dataset, workspace.raw, workspace.warehouse, get_scheduled_load_time(TODAY)
    )
    return _join_fact_with_dimension(dataset, workspace)


def _update(
    spark: SparkSession, data_dir: str, dataset: Dataset, run_dates: Sequence[date]
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    run_concurrently(
        spark,
        lambda: workspace.land(dataset),
        lambda: workspace.restore_bronze(dataset),
        lambda: workspace.restore_silver(dataset.dimension),
        lambda: workspace.restore_silver(dataset.fact),
    )
    for run_date in run_dates:
        window = DateRange.lookback(run_date, dataset.default_lag_days)
        update.update(
            dataset,
            workspace.raw,
            workspace.warehouse,
            window,
            get_scheduled_load_time(run_date),
        )
    return _join_fact_with_dimension(dataset, workspace)


def _join_fact_with_dimension(dataset: Dataset, workspace: Workspace) -> DataFrame:
    fact = workspace.warehouse.read(dataset.fact)
    dimension = workspace.warehouse.read(dataset.dimension)
    return join_lookup(fact, dimension, dataset.dimension.keys)
