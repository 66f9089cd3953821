"""Tests that the iterative station analyses match brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridweather import schemas
from gridweather.analysis.adjusted_temperature import compute_adjusted_temperature
from gridweather.analysis.sensor_faults import detect_level_shifts
from gridweather.analysis.station_similarity import cluster_similar_stations
from gridweather.queries import stations as queries
from gridweather.sources.snapshot import Snapshot
from tests.building import day, make_df, make_weather_row
from tests.comparing import assert_same_rows, collect_sorted_rows, snapshot_dir


def compute_zone_anomalies(weather_df):
    readings_pdf = (
        weather_df.toPandas().dropna(subset="temperatura_media_c").sort_values("fecha")
    )
    readings_pdf["zone"] = readings_pdf["source_file"].str.split("/").str[0]
    zone_mean = readings_pdf.groupby(["zone", "fecha"])[
        "temperatura_media_c"
    ].transform("mean")
    return readings_pdf.assign(
        departure=readings_pdf["temperatura_media_c"] - zone_mean
    )


def table(columns, rows):
    return pa.table(list(zip(*rows)), names=columns)


def brute_force_station_groups(weather_df):
    anomalies_pdf = compute_zone_anomalies(weather_df).pivot(
        index=["zone", "fecha"], columns="estacion_id", values="departure"
    )
    adjacency = {
        row.estacion_id: set() for row in weather_df.select("estacion_id").collect()
    }
    for a, b in combinations(anomalies_pdf.columns, 2):
        overlap_pdf = anomalies_pdf[[a, b]].dropna()
        if len(overlap_pdf) >= 60 and overlap_pdf.std().min() > 1e-9:
            if round(overlap_pdf[a].corr(overlap_pdf[b]), 6) >= 0.7:
                adjacency[a].add(b)
                adjacency[b].add(a)
    for station, neighbours in adjacency.items():
        component = {station}
        while (
            expanded := component.union(*(adjacency[member] for member in component))
        ) != component:
            component = expanded
        yield station, min(component), len(component), len(neighbours)


def brute_force_mean_shifts(station, dates, values):
    def compute_sse(split_idx):
        return round(
            sum(
                segment.var() * len(segment)
                for segment in np.split(values, [split_idx])
            ),
            6,
        )

    split_idx = min(range(30, len(values) - 29), key=compute_sse, default=None)
    if (
        split_idx
        and abs(
            round(
                shift := float(values[split_idx:].mean() - values[:split_idx].mean()), 6
            )
        )
        >= 1.5
    ):
        yield station, dates[split_idx], shift, split_idx, len(values) - split_idx
        yield from brute_force_mean_shifts(
            station, dates[:split_idx], values[:split_idx]
        )
        yield from brute_force_mean_shifts(
            station, dates[split_idx:], values[split_idx:]
        )


def compute_expected_shifts(weather_df):
    return [
        shift
        for station, station_pdf in compute_zone_anomalies(weather_df).groupby(
            "estacion_id"
        )
        for shift in brute_force_mean_shifts(
            station, list(station_pdf["fecha"]), station_pdf["departure"].to_numpy()
        )
    ]


def fit_day_fixed_effects(readings_pdf):
    """Fit day fixed effects for one connected component using day and station dummy variables."""
    day_dummies = pd.get_dummies(readings_pdf["fecha"])
    station_dummies = pd.get_dummies(readings_pdf["estacion_id"])
    design = np.hstack([day_dummies, station_dummies]).astype(float)
    normal_equations = (
        design.T @ design,
        design.T @ readings_pdf["temperatura_media_c"].to_numpy(),
    )
    day_effects, station_effects = np.split(
        np.linalg.lstsq(*normal_equations, rcond=1e-10)[0], [day_dummies.shape[1]]
    )
    return dict(zip(day_dummies.columns, day_effects + station_effects.mean()))


@pytest.fixture(scope="module")
def network(spark):
    """Build weather data with clustered, chained, multi-zone, constant-offset and all-null stations."""
    rng = np.random.default_rng(5)
    signals = rng.normal(size=(30, 150))
    rows = []

    def add_station(station, values, zones="z1"):
        zones = [zones] * len(values) if isinstance(zones, str) else zones
        for day_num, (value, zone) in enumerate(zip(values, zones), start=1):
            if rng.random() < 0.92:
                rows.append(make_weather_row(station, day_num, value, source=zone))

    for n in range(24):
        add_station(
            f"cluster{n}",
            signals[n % 8] + rng.normal(0, 0.5, 150),
            "z1" if n % 8 < 5 else "z2",
        )
    for n in range(12):
        add_station(
            f"chain{n * 5 % 12}", signals[10 + n : 17 + n].sum(axis=0) / 4 * (n % 2 + 1)
        )
    for n in range(3):
        add_station(
            f"roaming{n}",
            3 * signals[9] + rng.normal(0, 0.3, 150),
            ["z1", "z2", "z3"] * 50,
        )
    add_station("roaming_alone", 3 * signals[9], ["z2", "z3", "z1"] * 50)
    add_station("brief", signals[0][:50])
    add_station("twin_low", signals[8].round(1), "z4")
    add_station("twin_high", signals[8].round(1) + 0.3, "z4")
    add_station("mute", [None] * 150)
    return make_df(spark, schemas.WEATHER, rows)


@pytest.mark.parametrize("block_size", [4, 1_000])
def test_similarity_groups_are_independent_of_block_size(network, block_size):
    groups_df = cluster_similar_stations(network, block_size=block_size)
    expected = sorted(brute_force_station_groups(network))

    assert collect_sorted_rows(groups_df) == expected
    assert ("roaming1", "roaming0", 3, 2) in expected
    assert any(group_size > degree + 2 for _, _, group_size, degree in expected)


def test_stations_with_constant_temperature_offset_are_not_linked(spark):
    temperatures = np.random.default_rng(1).normal(15, 5, 80).round(1)
    rows = [
        make_weather_row(station, day_num, temperature + offset)
        for station, offset in {"A": 0.0, "B": 0.1, "C": 0.7}.items()
        for day_num, temperature in enumerate(temperatures)
    ]

    groups_df = cluster_similar_stations(make_df(spark, schemas.WEATHER, rows))

    assert collect_sorted_rows(groups_df) == [
        ("A", "A", 1, 0),
        ("B", "B", 1, 0),
        ("C", "C", 1, 0),
    ]


def test_similarity_groups_match_reference_on_snapshot(spark):
    data_dir = snapshot_dir("sf0.01")
    expected = sorted(
        brute_force_station_groups(Snapshot(spark, data_dir)["silver_weather"])
    )

    assert (
        collect_sorted_rows(queries.station_similarity_groups(spark, data_dir))
        == expected
    )


def test_detect_level_shifts_finds_upward_and_downward_shifts(spark):
    rng = np.random.default_rng(2)
    rows = [
        make_weather_row(
            f"S{n}", day_num, rng.normal(12, 0.3) + 8 * (n == 0 and 50 <= day_num < 120)
        )
        for n in range(12)
        for day_num in range(1, 171)
        if day_num % 17
    ]
    rows += [
        make_weather_row("brief", day_num, 9.0 * (day_num > 29))
        for day_num in range(1, 60)
    ]
    rows.append(make_weather_row("mute", 1))
    weather_df = make_df(spark, schemas.WEATHER, rows)

    shifts_df = detect_level_shifts(weather_df)

    assert collect_sorted_rows(shifts_df, "estacion_id", "shift_date") == [
        ("S0", day(50)),
        ("S0", day(120)),
    ]
    assert_same_rows(
        shifts_df, table(shifts_df.columns, compute_expected_shifts(weather_df))
    )


def test_level_shifts_match_reference_on_snapshot(spark):
    data_dir = snapshot_dir("sf0.01")
    expected = compute_expected_shifts(Snapshot(spark, data_dir)["silver_weather"])

    shifts_df = queries.station_level_shifts(spark, data_dir)

    assert_same_rows(shifts_df, table(shifts_df.columns, expected))


def test_adjusted_temperature_centres_each_connected_component(spark):
    rng = np.random.default_rng(3)
    components = [
        {"A": range(1, 5), "B": range(4, 7), "C": range(6, 9), "D": [2]},
        {"E": [20, 21, 22], "F": [20, 22]},
        {"G": [40]},
    ]
    rows_by_component = [
        [
            make_weather_row(station, n, rng.normal(ord(station) - 55, 2))
            for station in component
            for n in component[station]
        ]
        for component in components
    ]
    weather_df = make_df(
        spark, schemas.WEATHER, [*sum(rows_by_component, []), make_weather_row("A", 40)]
    )

    adjusted_df = compute_adjusted_temperature(weather_df)

    expected = {}
    for rows in rows_by_component:
        expected |= fit_day_fixed_effects(pd.DataFrame(rows))
    assert dict(
        collect_sorted_rows(adjusted_df, "fecha", "adjusted_mean_c")
    ) == pytest.approx(expected, abs=1e-9)


def test_adjusted_temperature_equals_plain_mean_without_missing_readings(spark):
    rows = [
        make_weather_row(f"S{n}", day_num, n * day_num / 7)
        for n in range(4)
        for day_num in range(9)
    ]

    adjusted_df = compute_adjusted_temperature(make_df(spark, schemas.WEATHER, rows))

    assert adjusted_df.where(
        F.abs(F.col("plain_mean_c") - F.col("adjusted_mean_c")) > 1e-9
    ).isEmpty()
    assert collect_sorted_rows(adjusted_df, "readings") == [(4,)] * 9


def test_adjusted_temperature_matches_reference_on_snapshot(spark):
    data_dir = snapshot_dir("sf0.01")
    expected = fit_day_fixed_effects(
        compute_zone_anomalies(Snapshot(spark, data_dir)["silver_weather"])
    )

    adjusted_df = queries.station_adjusted_temperature(spark, data_dir)

    assert dict(
        collect_sorted_rows(adjusted_df, "fecha", "adjusted_mean_c")
    ) == pytest.approx(expected, abs=1e-8)
