"""Deterministic deduplication by key.

Both functions reduce to one row per key on the map side, so even a heavily skewed key shuffles
only one row per input task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the ``prefer`` columns descending with nulls last.

    Null keys are grouped like any other value. Rows that tie must be exact duplicates.

    Spark plans a filter on the first row number as a partial and a final ``WindowGroupLimit``.
    Unlike an aggregate over a struct, this still allows downstream column pruning and key filters
    to be pushed down to the scan.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*map(F.desc, prefer))
    ranked_df = df.withColumn("_rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def dedupe_with_earliest(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str], earliest: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`dedupe`, setting each ``earliest`` column to its minimum per key."""
    if not earliest:
        return dedupe(df, keys, prefer)
    other_cols = [
        name for name in df.columns if name not in (*keys, *prefer, *earliest)
    ]
    preferred_row = F.max(F.struct(*prefer, *other_cols)).alias("_survivor")
    return (
        df.groupBy(*keys)
        .agg(preferred_row, *(F.min(name).alias(name) for name in earliest))
        .select(*keys, *earliest, "_survivor.*")
        .select(*df.columns)
    )
