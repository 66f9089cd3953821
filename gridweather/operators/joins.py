"""Joins against lookup tables that have one row per join key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.runtime import get_parallelism

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 5_000


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``rows`` with a null-safe left join."""
    lookup_cols = [f"lookup.{name}" for name in lookup_df.columns if name not in keys]
    return (
        rows.alias("rows")
        .join(
            lookup_df.alias("lookup"),
            null_safe_join_condition("rows", "lookup", keys),
            "left",
        )
        .select("rows.*", *lookup_cols)
    )


def with_match_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row's key exists in ``other``."""
    return rows.join(build_key_flags(other, keys, name), list(keys), "left").fillna(
        {name: False}
    )


def build_key_flags(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the distinct keys with a flag column ``name`` set to true."""
    return rows.select(*keys).distinct().withColumn(name, F.lit(True))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an 'inner' or 'left' join, salting hot keys to spread their rows across tasks.

    Adaptive query execution handles skewed joins, but not when the lookup is aggregated by the join
    key. ``sizes`` holds the row count per key in ``filas``; it is computed if omitted.

    The number of salted keys is capped at the parallelism, which bounds the data collected and
    broadcast. Any key beyond that cap has less than one task's share of the rows.
    """
    spark, keys = rows.sparkSession, list(keys)
    parallelism = get_parallelism(spark)
    if sizes is None:
        sizes = rows.groupBy(*keys).agg(F.count("*").alias("filas"))
    large_keys_df = sizes.select(*keys, "filas").filter(F.col("filas") >= MIN_HOT_ROWS)
    hot_keys = large_keys_df.orderBy(F.desc("filas")).take(parallelism)
    if not hot_keys:
        return rows.join(lookup_df, keys, how)

    rows_per_bucket = sum(key.filas for key in hot_keys) / (4 * parallelism)
    bucket_counts = [
        (*key, math.ceil(size / rows_per_bucket)) for *key, size in hot_keys
    ]
    bucket_counts_df = F.broadcast(
        spark.createDataFrame(bucket_counts, large_keys_df.schema).toDF(*keys, "_parts")
    )
    num_buckets = F.coalesce("_parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(bucket_counts_df, keys, "left").select(
            *df.columns, salt.alias("_salt")
        )

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_buckets))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")


def null_safe_join_condition(
    left: str, right: str, keys: Sequence[str]
) -> list[Column]:
    """Build null-safe equality conditions on the join keys of two aliased DataFrames."""
    return [F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in keys]
