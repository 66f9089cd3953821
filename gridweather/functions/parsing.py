"""Parsers that convert feed strings to typed values. Unparseable strings become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that stations report for precipitation too small to measure.
TRACE_PRECIPITATION = "Ip"

# Validate the format first: Spark's casts also accept "NaN", "1d", "0x1p3" or a bare year.
_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def decimal_reading(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point; trace precipitation becomes 0."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    number = (
        F.when(text.rlike(_DECIMAL_PATTERN), normalized)
        .when(text == TRACE_PRECIPITATION, "0")
        .cast("double")
    )
    # 0 * infinity is NaN, so nanvl maps infinities to null. A conditional would parse twice.
    return F.nanvl(number + 0.0 * number, F.lit(None))


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, allowing an optional sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def written_date(text: Column) -> Column:
    """Parse the YYYY-MM-DD prefix of a string as a date.

    Any time and offset after it are ignored: local midnight of 1 July is 1 July, although it is
    still 30 June in UTC.
    """
    return F.when(
        text.rlike(_DATE_PREFIX_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


PARSERS = {"double": decimal_reading, "int": whole_number, "date": written_date}

# Common formats for each type. Any matching value is guaranteed to parse.
COMMON_FORMAT_PATTERNS = {
    "double": rf"-?[0-9]{{1,9}}+,?+[0-9]*+|{TRACE_PRECIPITATION}",
    "int": r"-?[0-9]{1,9}+",
    "date": r"2[0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}
