"""Tests that a merge gives the same result when it shuffles only rows that can match existing rows."""

import pytest
from pyspark.sql import functions as F

from gridweather import schemas
from gridweather.layers.gold import build_daily_mart
from gridweather.operators.columns import conform_to_schema
from gridweather.operators.upsert import upsert
from gridweather.sources import tables
from gridweather.sources.tables import WEATHER
from gridweather.sources.warehouse import Warehouse
from tests.building import make_timestamp, day, make_df, make_weather_row
from tests.comparing import assert_same_rows

BATCH_ROWS, PATH_BYTES = 10_000, 128

STORED_ROWS = [
    *[make_weather_row("A", 1, 1.0)] * 2,
    *[make_weather_row("B", 1, 2.0)] * 2,
    make_weather_row(None, 1, 3.0),
    make_weather_row("A", 3, 4.0),
]
UNDATED = [
    make_weather_row("A", 1, 5.0, fecha=None),
    make_weather_row(None, 1, 6.0, fecha=None),
]
EXISTING_DAY_ROWS = [
    make_weather_row("A", 1),
    make_weather_row("", 1, 7.0),
    make_weather_row(None, 1, 8.0),
]
NEW_DAY_ROWS = [
    make_weather_row(station, number, 9.0)
    for station in ("A", None)
    for number in (2, 40, 70, 100)
]

parametrize_merge_edge_cases = pytest.mark.parametrize(
    "partition_by, stored, batch",
    [
        ("month", STORED_ROWS + UNDATED, EXISTING_DAY_ROWS + NEW_DAY_ROWS + UNDATED),
        ("day", STORED_ROWS, EXISTING_DAY_ROWS + NEW_DAY_ROWS + UNDATED),
        ("month", STORED_ROWS + UNDATED, EXISTING_DAY_ROWS),
        ("month", [], NEW_DAY_ROWS + UNDATED),
        ("month", STORED_ROWS, []),
    ],
    ids=["by month", "by day", "no new day", "empty table", "empty batch"],
)


def make_multi_partition_batch(spark):
    """Build readings spanning 200 days, using hashes as synthetic paths so they do not compress."""
    df = spark.range(BATCH_ROWS, numPartitions=2).select(
        F.date_add(F.lit(day(1)), (F.col("id") % 200).cast("int")).alias("fecha"),
        F.col("id").cast("string").alias("estacion_id"),
        F.sha2(F.col("id").cast("string"), 512).alias("source_file"),
    )
    return conform_to_schema(df, schemas.WEATHER)


def make_weather_dfs(spark, stored_rows, batch_rows):
    reloaded_rows = [row | {"loaded_at": make_timestamp(200)} for row in batch_rows]
    return make_df(spark, schemas.WEATHER, stored_rows), make_df(
        spark, schemas.WEATHER, reloaded_rows
    )


@parametrize_merge_edge_cases
def test_merge_with_insert_new_days_matches_full_upsert(
    spark, tmp_path, partition_by, stored, batch
):
    warehouse = Warehouse(spark, str(tmp_path), partition_by)
    stored, batch = make_weather_dfs(spark, stored, batch)
    warehouse.replace(WEATHER, stored)

    warehouse.merge(
        WEATHER, batch.select(*reversed(batch.columns)), insert_new_days=True
    )

    assert_same_rows(
        warehouse.read(WEATHER), upsert(stored, batch, WEATHER.keys, WEATHER.preserve)
    )
