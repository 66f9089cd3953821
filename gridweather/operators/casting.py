"""Casting string columns and reporting cast failures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.functions.parsing import PARSERS, COMMON_FORMAT_PATTERNS
from gridweather.operators.reshape import explode_matching_records


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to 'double', 'int' or 'date' using the source feeds' formats.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """

    def cast_column(name: str, dtype: str) -> Column:
        parsed = PARSERS[dtype](F.col(name))
        if not strict:
            return parsed
        error = F.raise_error(F.concat(F.lit(f"{name} is no {dtype}: "), F.col(name)))
        return F.when(_is_unparseable(name, dtype), error).otherwise(parsed)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in column_types.items()}
    )


def find_cast_failures(
    df: DataFrame, column_types: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and (field_name, target_type, raw_value) for each failed cast."""
    checks = [
        (
            _is_unparseable(name, dtype),
            {
                "field_name": F.lit(name),
                "target_type": F.lit(dtype),
                "raw_value": F.col(name),
            },
        )
        for name, dtype in column_types.items()
    ]
    return explode_matching_records(
        df.filter(~_all_standard_format(column_types)), keep, checks
    )


def _all_standard_format(column_types: Mapping[str, str]) -> Column:
    """Check that every value is null or in the standard format for its type.

    A single regex match per row lets most rows skip parsing.
    """
    prefixed_values = [
        F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))
        for name in column_types
    ]
    pattern = ";".join(
        f"(?:=(?:{COMMON_FORMAT_PATTERNS[dtype]}))?" for dtype in column_types.values()
    )
    return F.concat_ws(";", *prefixed_values).rlike(rf"\A{pattern}\z")


def _is_unparseable(name: str, dtype: str) -> Column:
    return F.col(name).isNotNull() & PARSERS[dtype](F.col(name)).isNull()
