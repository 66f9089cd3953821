"""Aggregates that return null instead of an error or NaN when a statistic is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with the order of addition. A range this small, relative to
# the magnitude of the values, is treated as rounding error.
RELATIVE_TOLERANCE = 1e-12


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` where the condition holds and 0 elsewhere, so a missing category sums to 0."""
    return F.sum(F.when(condition, value).otherwise(0.0))


def has_variance(value: Column, magnitude: Column | None = None) -> Column:
    """Check whether a group's values differ by more than floating-point rounding error.

    If the values are differences, pass the original values as ``magnitude`` to scale the tolerance.
    """
    scale = F.max(F.abs(value if magnitude is None else magnitude))
    return F.max(value) - F.min(value) > RELATIVE_TOLERANCE * scale


def pearson(
    x: Column,
    y: Column,
    min_pairs: int = 2,
    magnitudes: tuple[Column | None, Column | None] = (None, None),
) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null if there are fewer than ``min_pairs`` such rows or either column is constant.
    """
    both_not_null = x.isNotNull() & y.isNotNull()
    x = F.when(both_not_null, x)
    y = F.when(both_not_null, y)
    is_defined = (
        (F.count(x) >= min_pairs)
        & has_variance(x, magnitudes[0])
        & has_variance(y, magnitudes[1])
    )
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_defined, clip(correlation, -1.0, 1.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )
