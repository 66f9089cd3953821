"""Synthetic test documents and pure-Python helpers for the brute-force reference implementations."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyarrow import Table
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import collect_sorted_rows, snapshot_dir

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "version",
    "spans",
    "start",
    "end",
    "size",
    "key",
    "group",
    "length",
    "doc",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words, seed, per_line=12):
    """Generate ``num_words`` random lowercase words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdeéfghijklmnñop", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words and rejoin the text with single spaces."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, schema, partitions=3):
    schema = StructType.fromDDL(schema)
    data = Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(data, schema).repartition(partitions)


def documents(spark, rows, partitions=3):
    return table(spark, rows, "doc_id long, text string", partitions)


def with_clashing_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def read_snapshot_rows(table_name, *columns, scale="sf0.01"):
    arrow_table = pq.read_table(
        f"{snapshot_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def query_snapshot(statement, table_name):
    """Run DuckDB SQL against one snapshot table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{snapshot_dir('sf0.01')}/{table_name}.parquet"
        ).create_view(table_name)
        return collect_sorted_rows(connection.sql(statement).to_arrow_table())


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
