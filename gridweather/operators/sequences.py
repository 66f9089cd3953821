"""Order-dependent operations per key that tolerate heavy key skew.

A plain window processes each key in a single task. Here the rows are range-partitioned into evenly
sized slices. The window runs within each slice, and one summary row per key and slice carries
state over from the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridweather.operators.joins import join_lookup
from gridweather.runtime import materialize, get_parallelism


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each key's previous ``value_col`` as ``output_col``. ``order_by`` must have no ties."""
    last_value = F.max_by(value_col, F.struct(*order_by))
    sliced_df, slice_window = _slice_with_carry(
        df, keys, order_by, last_value, lambda window: F.lag("_summary").over(window)
    )
    lagged_value = F.when(
        F.row_number().over(slice_window) > 1, F.lag(value_col).over(slice_window)
    )
    return sliced_df.select(
        *df.columns, lagged_value.otherwise(F.col("_carried")).alias(output_col)
    )


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``median`` and non-null count (``filas``) for each key.

    Rows are pre-aggregated to counts per key and value, as sensor readings have low cardinality.
    The counts are then ranked in slices, so no single task has to hold all values of a key.
    """
    value_counts_df = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )

    def compute_offset_and_total(window: WindowSpec) -> Column:
        offset = F.sum("_summary").over(window) - F.col("_summary")
        total = F.sum("_summary").over(Window.partitionBy(*keys))
        return F.struct(offset.alias("before"), total.alias("filas"))

    sliced_df, slice_window = _slice_with_carry(
        value_counts_df, keys, [value_col], F.sum("_copies"), compute_offset_and_total
    )
    cumulative_count = F.col("_carried.before") + F.sum("_copies").over(slice_window)
    return (
        sliced_df.select(
            *keys,
            value_col,
            "_copies",
            "_carried.filas",
            cumulative_count.alias("_up_to")
        )
        .filter("filas BETWEEN 2 * (_up_to - _copies) AND 2 * _up_to")
        .groupBy(*keys, "filas")
        .agg(F.avg(value_col).alias("median"))
    )


def _slice_with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summary_expr: Column,
    carry_fn: Callable[[WindowSpec], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Return the range-partitioned rows with their ``_carried`` state, and the per-slice window.

    ``carry_fn`` derives that state from ``_summary``, given a window over a key's slices.
    """
    partitioned_df = materialize(df).repartitionByRange(
        get_parallelism(df.sparkSession), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize to ensure both uses see the same slices.
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(summary_expr.alias("_summary"))
        .select(
            *slice_keys,
            carry_fn(Window.partitionBy(*keys).orderBy("_slice")).alias("_carried")
        )
    )
    return join_lookup(sliced_df, carry_df, slice_keys), Window.partitionBy(
        *slice_keys
    ).orderBy(*order_by)
