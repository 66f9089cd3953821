"""Date range filters and date spines."""

from collections.abc import Set
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from gridweather.functions.parsing import written_date
from gridweather.functions.times import utc_date
from gridweather.periods import DateRange
from gridweather.runtime import get_parallelism

# Distinct dates, which are inherently low-cardinality. None represents rows without a date.
DateSet = Set[date | None]


def get_event_date(df: DataFrame, date_col: str) -> Column:
    """Return a timestamp column's UTC date, a string's date prefix, or a date column unchanged."""
    if isinstance(df.schema[date_col].dataType, TimestampType):
        return utc_date(F.col(date_col))
    return (
        written_date(F.col(date_col))
        if _is_string_column(df, date_col)
        else F.col(date_col)
    )


def filter_by_date_range(
    df: DataFrame, date_col: str, date_range: DateRange
) -> DataFrame:
    """Keep rows whose event date is within ``date_range``, regardless of their source file."""
    if _is_string_column(df, date_col):
        # ISO dates sort lexicographically, and only plain comparisons are pushed down to Parquet.
        end_exclusive = date_range.end + timedelta(days=1)
        df = df.filter(
            (F.col(date_col) >= str(date_range.start))
            & (F.col(date_col) < str(end_exclusive))
        )
    return df.filter(
        get_event_date(df, date_col).between(date_range.start, date_range.end)
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> DateSet:
    """Collect the distinct event dates to the driver."""
    return {
        day for (day,) in df.select(get_event_date(df, date_col)).distinct().collect()
    }


def is_in_days(date_col: str, days: DateSet) -> Column:
    """Return a predicate testing whether the date is in ``days``. It never evaluates to null."""
    # Build a SQL string so that hundreds of dates need only one JVM call.
    literals = ", ".join(f"DATE'{day}'" for day in sorted(filter(None, days)))
    predicate = (
        f"{date_col} IS NOT NULL AND {date_col} IN ({literals})"
        if literals
        else "false"
    )
    return F.expr(f"{predicate} OR {date_col} IS NULL" if None in days else predicate)


def filter_by_days(df: DataFrame, date_col: str, days: DateSet) -> DataFrame:
    """Keep rows whose event date is in ``days``."""
    dated_df = df.withColumn("_own_date", get_event_date(df, date_col))
    return dated_df.filter(is_in_days("_own_date", days)).drop("_own_date")


def get_bounding_range(
    ranges_df: DataFrame, start_col: str = "start_date", end_col: str = "end_date"
) -> DateRange | None:
    """Return the smallest date range covering all input ranges, for file and partition pruning."""
    min_date, max_date = ranges_df.agg(F.min(start_col), F.max(end_col)).first()
    return DateRange(min_date, max_date) if min_date else None


def build_date_spine(
    ranges_df: DataFrame,
    start_col: str = "start_date",
    end_col: str = "end_date",
    output_col: str = "raw_date",
) -> DataFrame:
    """Expand each inclusive range to one row per day.

    A range with a null bound produces no rows. A reversed range raises an error, since ``sequence``
    would otherwise count down. The input is repartitioned first because of the high fan-out.
    """
    start, end = F.col(start_col), F.col(end_col)
    reversed_range_error = F.raise_error(
        F.concat_ws(" ", F.lit("reversed date range:"), start, end)
    )
    days = F.when(start > end, reversed_range_error).otherwise(F.sequence(start, end))
    return ranges_df.repartition(get_parallelism(ranges_df.sparkSession)).withColumn(
        output_col, F.explode(days)
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)
