"""Date and time expressions whose results do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_text(instant: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SSZ, dropping fractional seconds."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(_SECONDS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        utc_date(instant).cast("string"),
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def to_date_key(day: Column) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")
