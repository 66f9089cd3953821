"""Flatten raw documents into bronze: one row per entry, with values unchanged.

Arrays are exploded and each element is parsed independently, so a non-object element does not
affect the others. It is flagged with ``usable`` set to false, and loads count and drop it.

Each row gets a ``row_id`` that increases with its position in the document, so a correction later
in a file takes precedence over the original entry. It is unique only within a ``source_file``.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gridweather import schemas
from gridweather.functions.json_text import is_object
from gridweather.schemas import BRONZE_CLIMATE, CLIMATE_FIELDS
from gridweather.sources.tables import PARTITION_COLUMN

_POSITION_BITS = 21
_FIELD_METADATA = "field"

# Mappings from bronze column to source field for each nesting level of a balance document.
_DOCUMENT_COLUMNS = {
    "dataset_type": "data.type",
    "dataset_id": "data.id",
    "dataset_title": "data.attributes.title",
    "dataset_last_update": "data.attributes.last-update",
}
_GROUP_COLUMNS = {
    "group_id": "id",
    "group_type": "type",
    "group_title": "attributes.title",
}
_SERIES_COLUMNS = {
    "technology_id": "id",
    "technology_type": "type",
    "technology_group_id": "groupId",
    "technology_title": "attributes.title",
    "is_composite": "attributes.composite",
    "total": "attributes.total",
    "total_percentage": "attributes.total-percentage",
}
_BALANCE_LEVELS = (
    (schemas.BALANCE_DOCUMENT, _DOCUMENT_COLUMNS, "included"),
    (schemas.BALANCE_GROUP, _GROUP_COLUMNS, "attributes.content"),
    (schemas.BALANCE_SERIES, _SERIES_COLUMNS, "attributes.values"),
)


def with_lineage(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the run's ``loaded_at`` timestamp to rows that already have a ``source_file``."""
    return df.withColumn("loaded_at", F.lit(loaded_at))


def flatten_balance(
    documents: DataFrame, keep: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Flatten balance documents to one row per energy group, series and measurement."""
    return filter_usable_entries(balance_entries(documents, keep))


def flatten_climate(
    documents: DataFrame, keep: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Return one row per station record, with a string column per declared or discovered field."""
    entries = climate_entries(documents, keep)
    return with_field_columns(
        filter_usable_entries(entries), collect_field_names(entries)
    )


def filter_usable_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("usable").drop("usable")


def balance_entries(
    documents: DataFrame, keep: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Explode energy groups, their series and each series' measurements.

    An empty or missing array produces no rows, and a field of an unexpected type becomes null.
    """
    df = documents.select(
        F.expr("0L AS row_id"), *keep, F.col("document").alias("element")
    )
    parent_columns = keep
    for schema, column_mapping, array_path in _BALANCE_LEVELS:
        fields = (
            F.col(f"element.{path}").alias(name)
            for name, path in column_mapping.items()
        )
        # Propagate a non-object element as a single null so it yields exactly one unusable entry.
        children = F.expr(
            f"posexplode(if(usable, element.{array_path}, array(NULL))) AS (position, child)"
        )
        df = _parse_json_elements(df, parent_columns, schema).select(
            "row_id", *parent_columns, *fields, children
        )
        parent_columns = [*parent_columns, *column_mapping]
        row_id = F.expr(f"shiftleft(row_id, {_POSITION_BITS}) + position AS row_id")
        df = df.select(row_id, *parent_columns, F.col("child").alias("element"))
    return _parse_json_elements(df, parent_columns, schemas.BALANCE_MEASUREMENT).select(
        "row_id", *parent_columns, "element.*", "usable"
    )


def climate_entries(
    documents: DataFrame, keep: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Explode station records, parsing each into a ``record`` map of arbitrary keys to strings."""
    elements = F.from_json("document", schemas.CLIMATE_DOCUMENT)["data"]
    exploded_df = documents.select(
        *keep, F.posexplode(elements).alias("row_id", "element")
    )
    return _parse_json_elements(exploded_df, keep, "map<string, string>").select(
        F.col("row_id").cast("bigint"),
        *keep,
        F.col("element").alias("record"),
        "usable",
    )


def collect_field_names(entries: DataFrame) -> list[str]:
    """Collect the sorted, distinct keys of the climate entries, for expansion into columns."""
    names_df = entries.select(F.explode(F.map_keys("record"))).distinct()
    return sorted(name for (name,) in names_df.collect())


def with_field_columns(
    df: DataFrame, extra_fields: Iterable[str], target_schema: StructType | None = None
) -> DataFrame:
    """Replace the climate ``record`` map with one column per declared or extra field.

    ``target_schema`` is the schema of the target table, if it already exists.
    """
    columns = (
        F.col("record")[field].alias(name, metadata={_FIELD_METADATA: field})
        for field, name in _resolve_column_names(extra_fields, target_schema).items()
    )
    return df.select(*df.drop("record").columns, *columns)


def explode_climate_fields(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a (field_name, value) row for every key of every station record, declared or not."""
    pairs = F.explode("record").alias("field_name", "value")
    return climate_entries(documents, keep).select(*keep, pairs)


def get_field_column_mapping(schema: StructType) -> dict[str, str]:
    """Map each source field name to its column name in a climate bronze table."""
    return {
        c.metadata[_FIELD_METADATA]: c.name
        for c in schema
        if _FIELD_METADATA in c.metadata
    }


def _parse_json_elements(
    df: DataFrame, keep: Sequence[str], schema: DataType | str
) -> DataFrame:
    """Parse the JSON text in ``element`` and flag JSON objects as ``usable``."""
    is_usable = is_object(F.col("element")).eqNullSafe(True)
    parsed = F.when(is_usable, F.from_json("element", schema))
    return df.select(
        "row_id", *keep, parsed.alias("element"), is_usable.alias("usable")
    )


def _resolve_column_names(
    extra_fields: Iterable[str], target_schema: StructType | None
) -> dict[str, str]:
    """Map each field to its existing column name, or to a sanitized, unique name if it is new."""
    field_to_column = {field: field.lower() for field in CLIMATE_FIELDS}
    field_to_column |= get_field_column_mapping(target_schema or StructType())
    used_names = {
        *map(str.lower, field_to_column.values()),
        *BRONZE_CLIMATE.names,
        PARTITION_COLUMN,
    }
    for field in sorted(set(extra_fields) - set(field_to_column)):
        name = re.sub(r"\W", "_", field, flags=re.ASCII)
        name = name if name[:1].isalpha() else f"field_{name}"
        while name.lower() in used_names:
            name += "_"
        field_to_column[field] = name
        used_names.add(name.lower())
    return field_to_column
