"""Tests that sketches and approximate nearest neighbour search stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridweather import schemas
from gridweather.analysis import sketches
from gridweather.analysis.provinces import estimate_weather_quantiles
from gridweather.operators.neighbours import nearest_neighbours
from gridweather.queries import profiles, sql, stations
from tests.building import climate_row, day, make_df, make_weather_row
from tests.comparing import collect_sorted_rows, run_sql, snapshot_dir


def test_station_counts_match_exact_counts_on_snapshot(spark):
    data_dir = snapshot_dir("sf0.01")
    exact = run_sql(
        f"""
        SELECT coalesce(fecha, mes, 'all') AS period_label, count(*), count(DISTINCT key_id)
        FROM (SELECT key_id, own_date::VARCHAR AS fecha, strftime(own_date, '%Y-%m') AS mes
              FROM ({sql.statement("bronze_keys")})
              WHERE table_name = 'bronze_climate' AND own_date IS NOT NULL AND key_id IS NOT NULL)
        GROUP BY ROLLUP (mes, fecha)
        """,
        data_dir,
    )

    counts = profiles.approx_station_counts(spark, data_dir)

    assert collect_sorted_rows(
        counts, "period_label", "filas", "stations"
    ) == collect_sorted_rows(exact)


def test_station_counts_include_empty_ids_and_skip_invalid_keys(spark):
    rows = [
        climate_row(1, "", 1),
        climate_row(2, "A", 1, fecha="2024-01-01T00:00:00"),
        *[climate_row(3, "A", 32)] * 2,
        climate_row(4, None, 1),
        climate_row(5, "B", 1, fecha="2024-02-30"),
    ]

    daily_sketches = sketches.build_daily_station_sketches(
        make_df(spark, schemas.BRONZE_CLIMATE, rows)
    )

    assert collect_sorted_rows(sketches.estimate_distinct_stations(daily_sketches)) == [
        ("all", "all", 4, 2),
        ("day", "2024-01-01", 2, 2),
        ("day", "2024-02-01", 2, 1),
        ("month", "2024-01", 2, 2),
        ("month", "2024-02", 2, 1),
    ]


def test_station_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    readings = spark.range(400_000).select(
        F.date_add(F.lit(day(1)), (F.col("id") % 2).cast("int"))
        .cast("string")
        .alias("fecha"),
        (F.col("id") % 300_001).cast("string").alias("indicativo"),
    )

    def estimate_counts(df):
        counts = sketches.estimate_distinct_stations(
            sketches.build_daily_station_sketches(df)
        )
        return dict(collect_sorted_rows(counts, "period_label", "stations"))

    exact = {
        "2024-01-01": 200_000,
        "2024-01-02": 200_000,
        "2024-01": 300_001,
        "all": 300_001,
    }
    assert estimate_counts(readings) == pytest.approx(exact, rel=0.03)
    assert estimate_counts(readings) == estimate_counts(
        readings.union(readings).repartition(3)
    )
    assert (
        sketches.build_daily_station_sketches(readings)
        .where(F.length("sketch") > 140_000)
        .isEmpty()
    )


def assert_frequent_values(result, exact_counts):
    """Check estimates against ``exact_counts``, which maps each field to a Series of value counts."""
    assert set(result["field_name"]) <= set(exact_counts)
    for field, counts in exact_counts.items():
        estimates = result[result["field_name"] == field].set_index("raw_value")
        total = counts.sum()
        assert set(counts[counts >= 0.02 * total].index) <= set(estimates.index)
        assert (counts[estimates.index] >= 0.01 * total).all()
        assert (
            (estimates["estimated_count"] - counts[estimates.index]).abs()
            <= 0.002 * total
        ).all()
        assert (estimates["total_values"] == total).all()


def test_finds_frequent_values_in_long_tailed_data(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN '' ELSE string(id) END AS tail",
        "if(id % 1000 = 0, string(id % 7), NULL) AS sparse",
        "string(id % 50) AS even",
        "string(NULL) AS unused",
    )
    pdf = df.toPandas()

    result = sketches.find_frequent_values(df, df.columns).toPandas()

    assert_frequent_values(
        result, {name: pdf[name].value_counts() for name in df.columns[:3]}
    )


def test_frequent_values_are_within_error_bounds_on_snapshot(spark):
    data_dir = snapshot_dir("sf0.01")
    fields = "indicativo, provincia, tmed, prec, velmedia, dir, sol"
    pdf = run_sql(f"SELECT {fields} FROM bronze_climate", data_dir).to_pandas()

    result = profiles.approx_frequent_values(spark, data_dir).toPandas()

    assert_frequent_values(result, {name: pdf[name].value_counts() for name in pdf})


def test_quantiles_are_observed_values_within_rank_error_on_snapshot(spark):
    data_dir = snapshot_dir("sf0.01")
    exact = run_sql(
        """
        SELECT provincia, measure, list(value ORDER BY value)
        FROM (FROM silver_weather LEFT JOIN silver_stations USING (estacion_id))
        UNPIVOT (value FOR measure IN (
            temperatura_media_c, precipitacion_mm, velocidad_media_viento, horas_sol))
        GROUP BY ALL
        """,
        data_dir,
    )

    estimated = collect_sorted_rows(stations.approx_weather_quantiles(spark, data_dir))

    for (*group, values), row in zip(
        collect_sorted_rows(exact), estimated, strict=True
    ):
        assert row[:3] == (*group, len(values))
        for probability, estimate in zip([0.05, 0.5, 0.95, 0.99], row[3:]):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert np.abs(ranks - probability * len(values)).min() <= 1 + 0.002 * len(
                values
            )


def test_quantiles_group_unknown_stations_under_null_province(spark):
    weather_rows = [
        make_weather_row("known", 1, 1.0),
        make_weather_row("unknown", 1, 3.0),
        make_weather_row("mute", 1),
    ]
    station_rows = [("known", None, None, None), ("mute", None, "León", None)]

    quantiles = estimate_weather_quantiles(
        make_df(spark, schemas.WEATHER, weather_rows),
        make_df(spark, schemas.STATIONS, station_rows),
    )

    assert collect_sorted_rows(quantiles) == [
        (None, "temperatura_media_c", 2, 1.0, 1.0, 3.0, 3.0)
    ]


def run_neighbour_search(spark, targets, candidates):
    def make_points_df(points):
        rows = [(index, *point) for index, point in enumerate(points)]
        return make_df(spark, "id int, x double, y double, z double", rows)

    neighbours = nearest_neighbours(
        make_points_df(targets), make_points_df(candidates), ["x", "y", "z"], 5, 0.005
    )
    columns = F.col("target.id").alias("target"), "rank", "candidate.id", "distance"
    return neighbours.select(*columns).toPandas().sort_values(["target", "rank"])


def test_neighbour_search_handles_dense_clusters_duplicates_and_outliers(spark):
    rng = np.random.default_rng(4)
    duplicates = np.full((300, 3), 0.5)
    cluster = rng.normal(-1, 0.01, (300, 3))
    candidates = np.vstack(
        [rng.normal(size=(1_500, 3)), duplicates, cluster, [[40, 0, 0]]]
    )
    targets = np.vstack(
        [
            rng.normal(size=(200, 3)),
            duplicates[:2],
            cluster[:9],
            [[39, 1, 0], [-90, 5, 5]],
        ]
    )
    distances = np.linalg.norm(targets[:, None] - candidates, axis=2)

    result = run_neighbour_search(spark, targets, candidates)

    assert list(result["rank"]) == [1, 2, 3, 4, 5] * len(targets)
    assert not result.duplicated(["target", "id"]).any()
    assert result["distance"].to_numpy() == pytest.approx(
        distances[result["target"], result["id"]]
    )
    assert (result["distance"] <= np.sort(distances)[:, :5].ravel() + 0.005).all()


def test_neighbour_search_returns_all_candidates_when_fewer_than_k(spark):
    result = run_neighbour_search(
        spark, [[0.0, 0.0, 0.0]], [[9.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, -2.0, 0.0]]
    )

    assert list(result["id"]) == [1, 2, 0]
