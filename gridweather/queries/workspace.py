"""A temporary raw zone and warehouse for running jobs against a snapshot."""

from collections.abc import Callable
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.layers.datasets import BALANCE, CLIMATE, Dataset
from gridweather.layers.silver import SilverTables
from gridweather.operators.reshape import union_with_label
from gridweather.periods import parse_date
from gridweather.plans.ingest import land_raw
from gridweather.runtime import create_scratch_dir, estimate_partition_count
from gridweather.sources.raw_zone import RawZone
from gridweather.sources.snapshot import Snapshot
from gridweather.sources.tables import Table
from gridweather.sources.warehouse import Warehouse

# Default processing date for queries that run against a snapshot.
TODAY = date(2025, 1, 10)


def get_scheduled_load_time(run_date: date | str, hour: int = 7) -> datetime:
    """Return the UTC load timestamp of the scheduled run on ``run_date``."""
    return datetime.combine(parse_date(run_date, "run date"), time(hour), UTC)


def read_silver_tables(spark: SparkSession, data_dir: str) -> SilverTables:
    """Read the four silver tables from a snapshot."""
    snapshot = Snapshot(spark, data_dir)
    return SilverTables(*(snapshot[f"silver_{name}"] for name in SilverTables._fields))


def query_bronze_tables(
    spark: SparkSession, data_dir: str, query: Callable[[Dataset, DataFrame], DataFrame]
) -> DataFrame:
    """Apply a query to both bronze tables and union the results, labelled by ``table_name``."""
    snapshot = Snapshot(spark, data_dir)
    results = {
        d.bronze.name: query(d, snapshot[d.bronze.name]) for d in (BALANCE, CLIMATE)
    }
    return union_with_label("table_name", results)


class Workspace:
    """An input snapshot plus a fresh raw zone and warehouse that are deleted on application exit."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.snapshot = Snapshot(spark, data_dir)
        self.folder = create_scratch_dir(spark, "workspace")
        self.raw = RawZone(spark, f"{self.folder}/raw")
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse")

    def land(self, dataset: Dataset | None = None) -> DataFrame:
        """Land the snapshot's payloads, optionally filtered by dataset, and return the manifest."""
        payloads = self.snapshot["feed_payloads"]
        if dataset:
            payloads = payloads.filter(F.col("dataset") == dataset.name)
        return land_raw(payloads, self.raw)

    def restore_silver(self, table: Table) -> None:
        """Restore a silver table from its snapshot export."""
        self.warehouse.merge(
            table, self.snapshot[f"silver_{table.name}"], check_keys=False
        )

    def restore_bronze(self, dataset: Dataset) -> None:
        """Restore a bronze table from its snapshot export, deduplicated by merge key."""
        table = dataset.bronze
        df = self.snapshot[dataset.bronze.name]
        if "source_file" in table.keys:
            # Each key is confined to one document, so deduplication can wait until after the shuffle.
            df = df.repartitionByRange(
                estimate_partition_count(df), table.date_column, "source_file"
            )
        self.warehouse.merge(
            table, dataset.latest_deliveries(df), check_keys=False, gather_months=False
        )
