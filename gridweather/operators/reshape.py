"""Helpers for unpivoting columns and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Record = Mapping[str, Column]


def alias_columns(columns: Record) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending a ``label_col`` column with each table's name."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def explode_records(records: Iterable[Record]) -> Column:
    """Return a generator column that explodes each input row into one row per record."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def explode_matching_records(
    df: DataFrame, keep: Sequence[str], checks: Iterable[tuple[Column, Record]]
) -> DataFrame:
    """Emit the ``keep`` columns and the record for each condition a row meets, in a single pass."""
    matches = F.array(
        *(
            F.when(condition, F.struct(*alias_columns(record)))
            for condition, record in checks
        )
    )
    return (
        df.select(*keep, F.explode(matches).alias("_finding"))
        .filter(F.col("_finding").isNotNull())
        .select(*keep, "_finding.*")
    )
