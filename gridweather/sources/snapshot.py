"""Input tables for the built-in queries: a folder of ``<table>.parquet`` exports, or a warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridweather import schemas
from gridweather.sources import tables
from gridweather.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "feeds": schemas.FEEDS,
    "backfill_requests": schemas.BACKFILL_REQUESTS,
    "raw_listing": schemas.RAW_LISTING,
    "feed_payloads": schemas.PAYLOADS,
    "bronze_balance": schemas.BRONZE_BALANCE,
    "bronze_climate": schemas.BRONZE_CLIMATE,
    "silver_technologies": schemas.TECHNOLOGIES,
    "silver_generation": schemas.GENERATION,
    "silver_stations": schemas.STATIONS,
    "silver_weather": schemas.WEATHER,
}

WAREHOUSE_TABLES = {
    "bronze_balance": tables.BRONZE_BALANCE,
    "bronze_climate": tables.BRONZE_CLIMATE,
    **{f"silver_{table.name}": table for table in tables.SILVER_TABLES},
}


@dataclass(frozen=True)
class Snapshot:
    """Reads tables by name, e.g. ``snapshot["feeds"]``, with their declared schemas."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        warehouse = Warehouse(self.spark, self.folder)
        if name in WAREHOUSE_TABLES and not warehouse.root.holds(f"{name}.parquet"):
            return warehouse.read(WAREHOUSE_TABLES[name]).select(*schema.names)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
