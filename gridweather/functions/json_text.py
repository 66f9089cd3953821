"""Predicates on JSON strings that stream tokens without materializing the document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_parseable_json(text: Column) -> Column:
    """Check whether the text parses as JSON through to the end, which a truncated file does not."""
    wrapped_in_object = F.concat(F.lit('{"value":'), text, F.lit(',"reached":true}'))
    return F.from_json(wrapped_in_object, "reached boolean", _STRICT_JSON_OPTIONS)[
        "reached"
    ]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value; never returns null.

    Spark's parsers stop after the first value and ignore trailing content. Requiring the text to
    be valid both as an object member and as an array's only element rules out trailing content.
    """
    wrapped_in_array = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(
        is_parseable_json(text) & (F.json_array_length(wrapped_in_array) == 1),
        F.lit(False),
    )


def is_array(text: Column) -> Column:
    """Check whether valid JSON text is an array."""
    return text.rlike(r"\A\s*\[")


def is_object(text: Column) -> Column:
    """Check whether the text starts like a JSON object; conclusive only for valid JSON."""
    return text.rlike(r'\A\s*\{\s*["}]')


def has_keys(text: Column, *keys: str) -> Column:
    """Check whether valid JSON text is an object with all top-level ``keys``, even if null-valued."""
    missing_keys = F.array_except(F.lit(list(keys)), F.json_object_keys(text))
    return F.array_size(missing_keys).eqNullSafe(0)
