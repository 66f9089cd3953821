"""Tests for the generic operators on small DataFrames with nulls, duplicates and key skew."""

import random
import statistics
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gridweather.errors import InvalidArgument, DuplicateKey
from gridweather.operators import profile
from gridweather.operators.casting import cast_columns
from gridweather.operators.components import connected_components
from gridweather.operators.dedupe import dedupe, dedupe_with_earliest
from gridweather.operators.joins import salted_join
from gridweather.operators.ranges import filter_by_date_range, build_date_spine
from gridweather.operators.sequences import compute_group_medians, with_lag
from gridweather.operators.upsert import require_unique, upsert
from gridweather.periods import DateRange, parse_date, resolve_load_time
from tests.building import day, make_df
from tests.comparing import collect_sorted_rows

VERSIONED_SCHEMA = "key string, value int, loaded int"


@pytest.mark.parametrize(
    "text", [None, "", "2024-02-30", "2024-1-5", "20240105", "05/01/2024"]
)
def test_parse_date_rejects_malformed_dates(text):
    with pytest.raises(InvalidArgument):
        parse_date(text)


def test_date_range_bounds_are_inclusive_and_ordered():
    window = DateRange.lookback("2025-01-10", lag_days=3)

    assert window == DateRange("2024-12-25", "2025-01-07")
    assert window.months() == [(2024, 12), (2025, 1)]
    assert DateRange.month(2024, 2).end == date(2024, 2, 29)
    with pytest.raises(InvalidArgument, match="after"):
        DateRange("2024-01-02", "2024-01-01")


def test_naive_load_time_defaults_to_utc():
    assert resolve_load_time("2025-01-10T07:00") == datetime(2025, 1, 10, 7, tzinfo=UTC)


def test_dedupe_keeps_one_whole_row_per_key_including_null(spark):
    rows = [("a", 1, 1), ("a", None, 2), ("a", None, 2), (None, 3, None), (None, 4, 0)]

    deduped_df = dedupe(
        make_df(spark, VERSIONED_SCHEMA, rows), ["key"], prefer=["loaded"]
    )

    assert collect_sorted_rows(deduped_df) == [(None, 4, 0), ("a", None, 2)]


def test_dedupe_with_earliest_keeps_first_load_time_across_duplicates(spark):
    df = make_df(spark, VERSIONED_SCHEMA, [("a", 1, 5), ("a", 2, 7), (None, 3, 9)])

    deduped_df = dedupe_with_earliest(
        df, ["key"], prefer=["value"], earliest=["loaded"]
    )

    assert collect_sorted_rows(deduped_df) == [(None, 3, 9), ("a", 2, 5)]


@pytest.mark.parametrize("target_repeats", [False, True])
def test_upsert_overwrites_with_nulls_matches_null_keys_and_deletes_nothing(
    spark, target_repeats
):
    target_df = make_df(
        spark, VERSIONED_SCHEMA, [("a", 1, 0), ("b", 2, 0), ("c", 3, 0), (None, 5, 0)]
    )
    batch_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("a", 9, 1), ("b", None, 1), ("d", 4, 1), (None, 6, 1)],
    )

    merged_df = upsert(
        target_df, batch_df, ["key"], ["loaded"], "action", target_repeats
    )

    assert collect_sorted_rows(merged_df) == [
        (None, 6, 0, "updated"),
        ("a", 9, 0, "updated"),
        ("b", None, 0, "updated"),
        ("c", 3, 0, "kept"),
        ("d", 4, 1, "inserted"),
    ]


def test_require_unique_rejects_duplicate_null_keys(spark):
    with pytest.raises(DuplicateKey, match="None"):
        require_unique(
            make_df(spark, VERSIONED_SCHEMA, [(None, 1, 1), (None, 2, 2), ("a", 1, 1)]),
            ["key"],
        )


def test_invalid_value_is_null_in_lenient_cast_and_raises_in_strict_cast(spark):
    df = make_df(spark, "tmed string", [("8,4",), (None,), ("Acum",)])

    assert collect_sorted_rows(cast_columns(df, {"tmed": "double"})) == [
        (None,),
        (None,),
        (8.4,),
    ]
    with pytest.raises(SparkRuntimeException, match="tmed is no double: Acum"):
        cast_columns(df, {"tmed": "double"}, strict=True).collect()


def test_date_filter_includes_full_end_date_and_drops_invalid_dates(spark):
    included = ["2024-01-02", "2024-02-01T23:30:00.000-08:00"]
    excluded = ["2024-01-01T23:59", "2024-02-02", "2024-01-32", "2024-01-3", None]
    df = make_df(spark, "text string", [(text,) for text in included + excluded])

    assert collect_sorted_rows(
        filter_by_date_range(df, "text", DateRange(day(2), day(32)))
    ) == list(zip(included))


def test_date_spine_includes_both_bounds_and_rejects_reversed_range(spark):
    def collect_spine_dates(*ranges):
        spine_df = build_date_spine(
            make_df(spark, "start_date date, end_date date", ranges)
        )
        return sorted(row.raw_date for row in spine_df.collect())

    assert collect_spine_dates((day(1), day(3)), (day(9), day(9)), (None, day(5))) == [
        *map(day, (1, 2, 3, 9))
    ]
    with pytest.raises(SparkRuntimeException, match="reversed date range"):
        collect_spine_dates((day(2), day(1)))


def test_take_ordered_sorts_nulls_first_and_strings_by_code_point(spark):
    names_df = make_df(spark, "name string", [("á",), ("b",), (None,), ("Z",), ("a",)])

    assert collect_sorted_rows(profile.take_ordered(names_df, 4)) == [
        (1, None),
        (2, "Z"),
        (3, "a"),
        (4, "b"),
    ]


@pytest.fixture(scope="module")
def skewed():
    """Return ordered values per key: a hot key with about 50% duplicates, and many small keys."""
    rng = random.Random(1)
    values_by_key = defaultdict(list)
    for _ in range(900):
        key = rng.choice(["hot", "hot", None, f"k{rng.randrange(99)}"])
        values_by_key[key].append(rng.choice([0.25, rng.random()]))
    return values_by_key


def create_series_df(spark, values_by_key):
    rows = [
        (key, *entry)
        for key in values_by_key
        for entry in enumerate(values_by_key[key])
    ]
    return make_df(spark, "key string, position int, value double", rows)


def test_lag_carries_values_across_hot_key_partitions(spark, skewed):
    result_df = with_lag(
        create_series_df(spark, skewed), ["key"], ["position"], "value", "previous"
    )

    expected = {key: [None, *values[:-1]] for key, values in skewed.items()}
    assert collect_sorted_rows(
        result_df, "key", "position", "previous"
    ) == collect_sorted_rows(create_series_df(spark, expected))


def test_medians_are_exact_across_hot_key_partitions(spark, skewed):
    df = create_series_df(
        spark, {**skewed, "hot": [*skewed["hot"], None], "empty": [None]}
    )

    medians_df = compute_group_medians(df, ["key"], "value")

    assert {
        key: (count, median) for key, count, median in collect_sorted_rows(medians_df)
    } == {
        key: (len(values), pytest.approx(statistics.median(values)))
        for key, values in skewed.items()
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    join_key = F.expr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 > 0 THEN id % 500 END"
    ).alias("key")
    skewed_df = spark.range(40_000).select(join_key, "id")
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")

    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 10_000


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (999, 999),
    ]

    components = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, "a int, b int", edges * 2))
        )
    )

    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 151), 100
    )
