"""Tests that duplicate keys are counted in tasks whose size does not grow with the table."""

import re

import pytest
from gridweather.operators.profile import may_be_frequent


def bronze(spark, dataset, size, key="id"):
    return spark.range(size).selectExpr(
        f"string({key}) AS {dataset.id_column}",
        f"string(date_add('2024-01-01', int(id DIV 1000))) AS {dataset.bronze.date_column}",
        "id DIV 2 AS row_id",
        "string(id DIV 10) AS source_file",
    )


def test_may_be_frequent_detects_null_hot_key(spark):
    df = spark.range(10_000).selectExpr("if(id % 20 = 0, NULL, id) AS key")

    flagged_keys = [
        key for (key,) in df.filter(may_be_frequent(df, ["key"], share=0.04)).collect()
    ]

    assert flagged_keys.count(None) == 500 and len(set(flagged_keys)) <= 25
