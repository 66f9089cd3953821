"""Consecutive-day runs and SCD Type 2 history for tables with one row per key and day.

Each key has at most one row per day, so window partitions stay small regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarise_consecutive_runs(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    same: Sequence[str] = (),
    min_days: int = 1
) -> DataFrame:
    """Summarise each key's runs of consecutive days on which the ``same`` columns do not change.

    Returns each run's ``start_date``, ``end_date``, length (``dias``) and the given aggregates.
    """
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(Window.partitionBy(key, *same).orderBy("fecha"))
    return (
        df.withColumn("_spell", F.date_sub("fecha", row_number))
        .groupBy(key, *same, "_spell")
        .agg(
            F.min("fecha").alias("start_date"),
            F.max("fecha").alias("end_date"),
            F.count("*").cast("int").alias("dias"),
            *aggregates,
        )
        .filter(F.col("dias") >= min_days)
        .drop("_spell")
    )


def build_scd2_history(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a key's attributes change.

    ``valid_to`` is exclusive and equals the next ``valid_from``, so missing days leave no gaps.
    """
    date_window = Window.partitionBy(key).orderBy("fecha")
    has_changed = ~F.struct(*attributes).eqNullSafe(
        F.lag(F.struct(*attributes)).over(date_window)
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version_no"))
    version_cols = [key, "version_no", *attributes]
    return (
        df.withColumn("_changed", has_changed)
        .withColumn("version_no", F.count_if("_changed").over(date_window).cast("int"))
        .groupBy(*version_cols)
        .agg(F.min("fecha").alias("valid_from"), F.count("*").alias("observed_days"))
        .select(
            *version_cols, "valid_from", valid_to.alias("valid_to"), "observed_days"
        )
    )
