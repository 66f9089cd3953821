"""Rollups of daily aggregates to coarser time grains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.operators.reshape import explode_records

# Length of the YYYY-MM-DD prefix used as the period label for each grain.
_LABEL_LENGTHS = {"day": 10, "month": 7, "year": 4}


def roll_up_days(
    daily_df: DataFrame,
    grains: Sequence[str],
    *aggregates: Column,
    date_column: str = "fecha"
) -> DataFrame:
    """Aggregate one-row-per-day summaries by (grain, period_label).

    Always includes a grand total row with grain and period 'all', even for empty input.
    """
    date_str = F.col(date_column).cast("string")
    periods = explode_records(
        {
            "grain": F.lit(grain),
            "period_label": F.substring(date_str, 1, _LABEL_LENGTHS[grain]),
        }
        for grain in grains
    )
    by_period_df = (
        daily_df.select("*", periods).groupBy("grain", "period_label").agg(*aggregates)
    )
    total_labels = {"grain": F.lit("all"), "period_label": F.lit("all")}
    return by_period_df.unionByName(daily_df.agg(*aggregates).withColumns(total_labels))
