"""Approximate aggregations using mergeable sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.functions.parsing import written_date
from gridweather.operators.reshape import explode_records
from gridweather.operators.rollup import roll_up_days

# A sketch keeps 2**14 hashes (128 KB): exact up to that many stations, then 0.8 % standard error.
_SKETCH_BITS = 14


def build_daily_station_sketches(climate: DataFrame) -> DataFrame:
    """Aggregate bronze climate records into a daily row count and theta sketch of station ids.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    """
    records = climate.select(
        written_date(F.col("fecha")).alias("fecha"), "indicativo"
    ).dropna()
    # Hash the ids first: sketches ignore empty strings, which count as valid ids here.
    sketch = F.theta_sketch_agg(F.xxhash64("indicativo"), _SKETCH_BITS)
    return records.groupBy("fecha").agg(
        F.count("*").alias("filas"), sketch.alias("sketch")
    )


def estimate_distinct_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct station counts per day, per month and overall from the daily sketches."""
    station_count = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return roll_up_days(
        sketches,
        ["day", "month"],
        F.coalesce(F.sum("filas"), F.lit(0)).alias("filas"),
        F.coalesce(station_count, F.lit(0)).cast("bigint").alias("stations"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.02
) -> DataFrame:
    """Find, in one pass, all values making up at least ``min_support`` of a column's non-null rows.

    The frequency error is below ``min_support / 10``; no value under ``min_support / 2`` is returned.
    """
    max_items = int(2 / min_support)
    # A frequent-items sketch that tracks m values has an error of at most 3.5 / m of the total.
    top_k = F.expr(f"approx_top_k(raw_value, {max_items}, {int(40 / min_support)})")
    field_values = explode_records(
        {"field_name": F.lit(name), "raw_value": F.col(name)} for name in columns
    )
    return (
        df.select(field_values)
        .filter(F.col("raw_value").isNotNull())
        .groupBy("field_name")
        .agg(top_k.alias("top"), F.count("*").alias("total_values"))
        .select(
            "field_name",
            F.inline("top").alias("raw_value", "estimated_count"),
            "total_values",
        )
        .filter(F.col("estimated_count") >= 0.75 * min_support * F.col("total_values"))
    )
