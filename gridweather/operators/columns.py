"""Schema validation and alignment between a target table and an incoming batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridweather.errors import SchemaMismatch


def require_same_columns(
    table_schema: StructType, batch_schema: StructType, table_name: str
) -> None:
    """Raise :class:`SchemaMismatch` unless column names and types match, ignoring order."""
    mismatched_cols = {
        name
        for name, _ in _get_column_types(table_schema) ^ _get_column_types(batch_schema)
    }
    if mismatched_cols:
        raise SchemaMismatch(
            f"{table_name} would change in columns {sorted(mismatched_cols)}"
        )


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` with the fields found only in ``other`` appended."""
    return StructType(
        [*schema, *(field for field in other if field.name not in schema.names)]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns with their metadata, filling missing columns with nulls."""
    existing_cols = set(df.columns)

    def build_column(field: StructField) -> Column:
        value = (
            F.col(field.name)
            if field.name in existing_cols
            else F.lit(None).cast(field.dataType)
        )
        return value.alias(field.name, metadata=field.metadata)

    if [(c.name, c.metadata) for c in df.schema] == [
        (c.name, c.metadata) for c in schema
    ]:
        return df
    return df.select(*map(build_column, schema))


def _get_column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(field.name, field.dataType.simpleString()) for field in schema}
