"""Key-based upsert of a batch into a target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.errors import DuplicateKey
from gridweather.operators.joins import null_safe_join_condition


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    action_column: str | None = None,
    target_repeats: bool = False,
) -> DataFrame:
    """Upsert ``batch``, whose keys must be unique, into ``target``. No rows are deleted.

    Matched rows take the batch's values, including nulls, except in the ``preserve`` columns. Key
    matching is null-safe, so replaying a batch is idempotent. ``action_column`` names an extra
    column that marks each row as 'updated', 'inserted' or 'kept'.

    Set ``target_repeats`` if a key may have many rows in the target. Spark cannot split a skewed key
    in a full outer join, so this uses a left join and an anti join, both of which it can split.
    """
    target_df = target.withColumn("_present", F.lit(True)).alias("old")
    batch_df = batch.withColumn("_present", F.lit(True)).alias("new")
    in_target = F.col("old._present").isNotNull()
    in_batch = F.col("new._present").isNotNull()

    def merge_column(name: str) -> Column:
        use_target = in_target if name in preserve else ~in_batch
        return (
            F.when(use_target, F.col(f"old.{name}"))
            .otherwise(F.col(f"new.{name}"))
            .alias(name)
        )

    columns = [merge_column(name) for name in target.columns]
    if action_column:
        action = (
            F.when(~in_batch, "kept").when(in_target, "updated").otherwise("inserted")
        )
        columns.append(action.alias(action_column))
    join_condition = null_safe_join_condition("old", "new", keys)
    if not target_repeats:
        return target_df.join(batch_df, join_condition, "full").select(*columns)

    inserted = batch_df.join(
        target.select(*keys).distinct().alias("old"), join_condition, "left_anti"
    )
    inserted = inserted.select(
        *target.columns, *([F.lit("inserted")] if action_column else [])
    )
    return (
        target_df.join(batch_df, join_condition, "left")
        .select(*columns)
        .union(inserted)
    )


def require_unique(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKey`, with an example key, if the batch has duplicate keys."""
    key_counts = batch.groupBy(*keys).agg(F.count("*").alias("_rows"))
    duplicate = key_counts.filter(F.col("_rows") > 1).select(*keys).first()
    if duplicate is not None:
        raise DuplicateKey(f"the batch repeats the key {duplicate.asDict()}")
