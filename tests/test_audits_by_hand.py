"""Test audit and profiling queries on synthetic boundary cases with hand-computed expected results."""

from tests.building import (
    make_timestamp,
    make_balance_payload,
    balance_row,
    make_climate_payload,
    climate_row,
    day,
    make_raw_path,
    make_generation_row,
    assign_payload_ids,
    make_climate_record,
    make_balance_series,
    make_technology_row,
    make_weather_row,
)

BALANCE = "balance-electrico"
CLIMATE = "climatologia-diaria"
MIDNIGHT = "2024-01-01T00:00:00.000+01:00"
BALANCE_FILE = make_raw_path("z1", BALANCE, 1)
CLIMATE_FILE = make_raw_path("z1", CLIMATE, 1)

LAYER_TABLES = {
    "bronze_balance": [
        *[balance_row(1, "wind", 1, 5.0)] * 2,
        balance_row(2, "wind", 2, None, technology_title="wind ", is_composite=None),
        balance_row(3, "sum", 2, 5.0, is_composite=True, datetime="2024-02-30"),
    ],
    "bronze_climate": [climate_row(1, "A", 1, fecha="", tmed=" ")],
    "silver_technologies": [
        make_technology_row("wind", "Eólica"),
        make_technology_row("coal", None, None),
    ],
    "silver_generation": [
        make_generation_row("wind", 0, 6.0),
        make_generation_row("wind", 1, 2.0),
        make_generation_row("Wind", 1, 9.0),
        make_generation_row("Wind", 3, 9.0),
    ],
    "silver_stations": [("A", None, None, None)],
    "silver_weather": [
        make_weather_row("A", 0, None, precipitacion_mm=0.0),
        make_weather_row("A", 1, 0.0),
        make_weather_row("A ", 1, -3.0),
        make_weather_row("A", 2, None),
    ],
}


def test_revisions_compare_consecutive_valid_downloads(answer):
    def make_download(hour, *values):
        return make_balance_payload(
            1,
            *(make_balance_series(n, 1, v) for n, v in values),
            downloaded_at=make_timestamp(2, hour),
        )

    downloads = assign_payload_ids(
        make_download(9, ("same", 1), ("twice", 2), ("new", 4), ("nulled", None)),
        make_download(
            7, ("same", 1.0), ("twice", 9), ("twice", 2), ("gone", 3), ("nulled", 5)
        ),
        make_download(8) | {"body": "<html>"},
        make_download(9, ("same", 1), ("twice", 2), ("new", 4.5), ("nulled", None)),
    )

    assert answer("balance_revisions", feed_payloads=downloads) == {
        (1, 2, "z1", day(1), "new", MIDNIGHT, "added", None, 4),
        (1, 2, "z1", day(1), "gone", MIDNIGHT, "removed", 3, None),
        (1, 2, "z1", day(1), "nulled", MIDNIGHT, "changed", 5, None),
        (4, 1, "z1", day(1), "new", MIDNIGHT, "changed", 4, 4.5),
    }


def test_subtotal_reconciliation_applies_tolerance_and_deduplicates_redeliveries(
    answer,
):
    def make_row(row_id, group_id, value, is_composite=False):
        return balance_row(
            row_id, "t", 1, value, group_id=group_id, is_composite=is_composite
        )

    rows = [
        *[
            make_row(1, "redelivered", 5.0),
            make_row(1, "redelivered", 5.0),
            make_row(2, "redelivered", 5.0, True),
        ],
        *[
            make_row(3, "corrected", 5.0),
            make_row(4, "corrected", 5.0),
            make_row(5, "corrected", 5.0, True),
        ],
        *[
            make_row(6, "at the limit", 0.001, True),
            make_row(7, "at the limit", 9.0, None),
        ],
        *[
            make_row(8, "beyond", 0.002, True),
            make_row(9, "beyond", None),
            make_row(10, "no subtotal", 1.0),
        ],
    ]

    assert answer("composite_reconciliation", bronze_balance=rows) == {
        (BALANCE_FILE, "corrected", MIDNIGHT, 1, 2, 5, 10, -5),
        (BALANCE_FILE, "beyond", MIDNIGHT, 1, 0, 0.002, 0, 0.002),
    }


def test_rebuild_diff_compares_overlapping_days_with_null_safe_equality(answer):
    silver_rows = [
        ("nulls", 1, None),
        ("filled", 1, None),
        ("up", 1, 1.0),
        ("old", 1, 2.0),
        ("a", 2, 1.0),
    ]
    bronze_rows = [
        ("nulls", 1, None),
        ("filled", 1, 3.0),
        ("up", 1, 1.5),
        (None, 1, 4.0),
        ("a", 3, 1.0),
    ]

    assert answer(
        "generation_rebuild_diff",
        silver_generation=[make_generation_row(*row) for row in silver_rows],
        bronze_balance=[
            balance_row(row_id, *row) for row_id, row in enumerate(bronze_rows)
        ],
    ) == {
        (day(1), "filled", "changed", None, 3, None),
        (day(1), "up", "changed", 1, 1.5, 0.5),
        (day(1), "old", "only_stored", 2, None, None),
        (day(1), None, "only_rebuilt", None, 4, None),
    }


def test_lookback_covers_delays_up_to_14_days_for_balance_and_16_for_climate(answer):
    load_times = {
        delay: {"loaded_at": make_timestamp(1 + delay, 23)} for delay in range(-1, 18)
    }

    assert answer(
        "late_arrivals",
        bronze_balance=[
            balance_row(n, "t", 1, 0.0, **load_times[n]) for n in (14, 14, 15)
        ],
        bronze_climate=[
            *(climate_row(n, "A", 1, **load_times[n]) for n in (-1, 15, 16, 17)),
            climate_row(99, "A", 1, fecha="soon"),
        ],
    ) == {
        ("bronze_balance", 14, 1, 0.5, False),
        ("bronze_balance", 15, 1, 1, True),
        ("bronze_climate", -1, 1, 0.25, False),
        ("bronze_climate", 15, 1, 0.5, False),
        ("bronze_climate", 16, 1, 0.75, False),
        ("bronze_climate", 17, 1, 1, True),
        ("bronze_climate", None, 1, None, None),
    }


def test_reading_is_on_time_if_loaded_within_three_calendar_days(answer):
    on_time = {"loaded_at": make_timestamp(4, 23)}
    late = {"loaded_at": make_timestamp(5, 0)}
    rows = [
        *[
            climate_row(1, "A", 1, tmed="10", **on_time),
            climate_row(2, "A", 1, tmed="Acum", **late),
        ],
        *[
            climate_row(3, "B", 1, tmed="2,0", **on_time),
            climate_row(4, "B", 1, tmed="2", **late),
        ],
        *[climate_row(5, "C", 1, tmed="4", **late), climate_row(6, None, 1, tmed="99")],
        climate_row(7, "A", 0, tmed="7", **late),
    ]

    assert answer("weather_restatements", bronze_climate=rows) == {
        (day(1), 2, 3, 1, 6, 3),
        (day(0), 0, 1, 0, None, 7),
    }


def test_null_key_check_allows_blank_ids_and_flags_invalid_dates(answer):
    assert answer(
        "null_key_rows",
        bronze_balance=[balance_row(1, None, 1, 0.0, is_composite=True, datetime=None)]
        * 2,
        bronze_climate=[
            climate_row(1, " ", 1, fecha="2024-02-29T00"),
            climate_row(2, "", 1, fecha=""),
            climate_row(3, "A", 1, fecha="2023-02-29"),
        ],
    ) == {
        ("bronze_balance", 1, "technology_id", "missing", BALANCE_FILE),
        ("bronze_balance", 1, "datetime", "missing", BALANCE_FILE),
        ("bronze_climate", 2, "fecha", "unreadable_date", CLIMATE_FILE),
        ("bronze_climate", 3, "fecha", "unreadable_date", CLIMATE_FILE),
    }


def test_duplicate_keys_match_exactly_and_include_source_file_only_for_balance(answer):
    assert answer(
        "repeated_keys",
        bronze_balance=[
            *[balance_row(1, None, 1, 0.0)] * 2,
            balance_row(2, None, 1, 0.0, "z2"),
        ],
        bronze_climate=[
            *[climate_row(1, "A", 1)] * 2,
            climate_row(2, "A", 1, "z2"),
            climate_row(3, "A", 1, fecha="2024-01-01 "),
        ],
    ) == {
        ("bronze_balance", BALANCE_FILE, None, MIDNIGHT, 2, 1, 1),
        ("bronze_climate", None, "A", "2024-01-01", 3, 2, 2),
    }


def test_file_with_exactly_21_rows_is_complete_despite_duplicates(answer):
    rows = [
        balance_row(100 * row_count + n, f"t{n % 19}" if n else None, row_count, 0.0)
        for row_count in (20, 21, 22)
        for n in range(row_count)
    ]

    assert answer("incomplete_balance_files", bronze_balance=rows) == {
        (make_raw_path("z1", BALANCE, 20), 20, 19),
        (make_raw_path("z1", BALANCE, 22), 22, 19),
    }


def test_reading_bounds_are_inclusive_and_nulls_do_not_mask_violations(answer):
    readings = {
        "low": {"precipitacion_mm": 0.0, "humedad_minima_pct": 0, "horas_sol": 0.0},
        "high": {"humedad_maxima_pct": 100, "horas_sol": 24.0},
        "calm": {"velocidad_media_viento": 2.0, "racha_maxima_viento": 2.0},
        "even": dict.fromkeys(["temperatura_minima_c", "temperatura_maxima_c"], 5.0),
        "order": {"temperatura_minima_c": 5.1, "temperatura_maxima_c": 5.0},
        "mean": {"temperatura_media_c": 5.1, "temperatura_maxima_c": 5.0},
        "under": {"precipitacion_mm": -0.1, "humedad_media_pct": -1, "horas_sol": -0.1},
        "over": {"humedad_minima_pct": 101, "horas_sol": 24.1},
        "gust": {"velocidad_media_viento": 2.0, "racha_maxima_viento": 1.9},
    }
    rows = [
        make_weather_row(station, 1, **values) for station, values in readings.items()
    ]

    assert {
        row[1:3] for row in answer("implausible_readings", silver_weather=rows)
    } == {
        *((station, "temperature_order") for station in ("order", "mean")),
        *(("under", rule) for rule in ("negative_rain", "humidity_range", "sun_range")),
        *(("over", rule) for rule in ("humidity_range", "sun_range")),
        ("gust", "gust_below_mean"),
    }


def test_orphan_key_check_matches_ids_exactly_and_requires_dates_in_both_fact_tables(
    answer,
):
    assert answer("orphan_keys", **LAYER_TABLES) == {
        ("generation_technology", "Wind", 2, day(1), day(3)),
        ("weather_station", "A ", 1, day(1), day(1)),
        ("generation_calendar", "2024-01-03", 1, day(3), day(3)),
        ("weather_calendar", "2024-01-02", 1, day(2), day(2)),
    }


def test_coverage_includes_undated_rows_in_row_count_but_not_day_count(answer):
    assert answer("layer_coverage", **LAYER_TABLES) == {
        ("bronze_balance", 4, 2, day(1), day(2)),
        ("bronze_climate", 1, 0, None, None),
        ("silver_technologies", 2, None, None, None),
        ("silver_generation", 4, 3, day(0), day(3)),
        ("silver_stations", 1, None, None, None),
        ("silver_weather", 4, 3, day(0), day(2)),
        ("mart", 2, 2, day(0), day(1)),
    }


def test_group_counts_include_duplicates_and_nulls(answer):
    counts = answer("group_counts", **LAYER_TABLES)

    assert {
        row
        for row in counts
        if row[0] in ("composite_flag", "energy_group", "weather_day")
    } == {
        *[
            ("composite_flag", "false", 2),
            ("composite_flag", "true", 1),
            ("composite_flag", None, 1),
        ],
        *[("energy_group", "Renovable", 1), ("energy_group", None, 1)],
        *(
            ("weather_day", str(day(day_number)), row_count)
            for day_number, row_count in enumerate([1, 2, 1])
        ),
    }
    assert answer("group_size_histograms", **LAYER_TABLES) == {
        *[("balance_file", 2, 2), ("climate_file", 1, 1)],
        *[("generation_day", 1, 2), ("generation_day", 2, 1)],
        *[("weather_day", 1, 2), ("weather_day", 2, 1)],
    }
    assert answer("technology_catalog", **LAYER_TABLES) == {
        (None, "wind", "wind", False),
        (None, "wind", "wind ", None),
        (None, "sum", "sum", True),
    }


def test_blank_text_and_zero_are_not_null(answer):
    assert answer("bronze_null_profile", **LAYER_TABLES) >= {
        ("bronze_balance", "value", 4, 1, 0.25),
        ("bronze_climate", "fecha", 1, 0, 0),
        ("bronze_climate", "tmed", 1, 0, 0),
        ("bronze_climate", "hrmedia", 1, 1, 1),
    }
    assert answer("mart_profile", **LAYER_TABLES) >= {
        ("generacion_eolica_mwh", 2, 0, 2, 6),
        ("temperatura_media_espana_c", 2, 1, -1.5, -1.5),
        ("horas_sol_media", 2, 2, None, None),
        ("num_estaciones", 2, 0, 1, 2),
    }
    assert answer("weather_nulls_by_period", **LAYER_TABLES) == {
        ("day", "2023-12-31", 1, 1, 0, 1, 0),
        ("day", "2024-01-01", 2, 0, 2, 0, 1),
        ("day", "2024-01-02", 1, 1, 1, 1, 1),
        ("year", "2023", 1, 1, 0, 1, 0),
        ("year", "2024", 3, 1, 3, 0.333333, 1),
        ("all", "all", 4, 2, 3, 0.5, 0.75),
    }


def test_each_dimension_listing_is_limited_to_50_rows(answer):
    stations = [(f"s{i:02d}", "x", "Ávila" if i else "Zamora", 0) for i in range(51)]

    result = answer(
        "dimension_listings", **LAYER_TABLES | {"silver_stations": stations}
    )

    assert len(result) == 52
    assert result >= {
        ("technologies", 1, None, None, "coal"),
        ("stations", 1, "Zamora", "x", "s00"),
        ("stations", 50, "Ávila", "x", "s49"),
    }


def test_schema_inference_handles_deep_nesting_and_widens_mixed_types_to_string(answer):
    nested_array = "[" * 25 + "1.5" + "]" * 25
    first_record = (
        '{"n": "twice", "n": 1, "quoted": "1", "mixed": 1, "flag": true, "none": null}'
    )
    body = f'[{first_record}, {{"n": 2e3, "mixed": false, "empty": [{{}}], "a": {{"b": {nested_array}}}}}, 7]'
    responses = assign_payload_ids(
        make_climate_payload(368, body=body), make_climate_payload(369, {"later": 1})
    )

    assert answer("infer_day_schema", feed_payloads=responses) == {
        (CLIMATE, "data[]", "number", 1),
        (CLIMATE, "data[].n", "number", 2),
        (CLIMATE, "data[].quoted", "string", 1),
        (CLIMATE, "data[].mixed", "string", 2),
        (CLIMATE, "data[].flag", "boolean", 1),
        (CLIMATE, "data[].a.b" + "[]" * 25, "number", 1),
    }


def test_null_field_counts_as_sampled_but_not_as_a_value(answer):
    responses = assign_payload_ids(
        make_climate_payload(364, {"sol": "1", "Sol": None}),
        make_climate_payload(365, {"sol": None}, source="z2"),
        make_climate_payload(366, {"Sol": "2"}, "stray", {"Sol": "2", "nieve": None}),
    )

    assert answer("sample_schema_losses", feed_payloads=responses) == {
        ("sol", True, 1, day(364), day(364), 0),
        ("Sol", False, 2, day(366), day(366), 2),
        ("nieve", False, 0, None, None, 0),
    }


def test_day_is_late_only_if_first_valid_download_exceeds_feed_lag(answer):
    responses = assign_payload_ids(
        make_climate_payload(1, downloaded_at=make_timestamp(4, 23)),
        make_climate_payload(1, downloaded_at=make_timestamp(9)),
        make_climate_payload(2, body=None),
        make_climate_payload(2, downloaded_at=make_timestamp(6, 0)),
        make_climate_payload(3, body="{}"),
    )
    feeds = [("z1", CLIMATE, 3, None), ("z1", BALANCE, 1, None)]

    assert answer("feed_reliability", feed_payloads=responses, feeds=feeds) == {
        ("z1", CLIMATE, 3, 3, 5, 2, 2, 1, 4),
        ("z1", BALANCE, 1, 0, 0, 0, 0, 0, None),
    }


def test_zone_is_missing_only_between_its_first_and_last_report(answer):
    reports = [("z1", 1), ("z1", 4), ("z2", 2), ("z3", 5)]
    rows = [
        make_generation_row(zone, day_number, 1.0, zone) for zone, day_number in reports
    ]

    assert answer("days_with_missing_zones", silver_generation=rows) == {
        (day(2), 1, 1),
        (day(3), 0, 1),
    }


def test_flags_nonzero_generation_unchanged_for_three_consecutive_days(answer):
    outputs = {
        "stuck": (-2.0, [1, 2, 3]),
        "gap": (2.0, [1, 2, 4, 5]),
        "off": (0.0, [1, 2, 3]),
    }
    rows = [
        make_generation_row(name, n, mwh)
        for name, (mwh, days) in outputs.items()
        for n in days
    ]

    assert answer("stuck_generation_values", silver_generation=rows) == {
        ("stuck", -2, day(1), day(3), 3)
    }


def test_misspelling_check_flags_only_case_accent_or_padding_differences(answer):
    names = {"right": "Eólica", "near": "eolica ", "other": "Eólica marina"}

    assert answer(
        "misspelt_technologies",
        silver_technologies=[
            make_technology_row(*id_and_name) for id_and_name in names.items()
        ],
        silver_generation=[
            make_generation_row(technology_id, n, 2.0 * n)
            for technology_id in names
            for n in (1, 2)
        ],
    ) == {("near", "eolica ", "Eólica", 2, 6)}


def test_technology_history_adds_version_when_name_or_group_changes(answer):
    rows = [
        *[balance_row(1, "t", 1, 0.0), balance_row(2, "t", 3, 0.0)],
        balance_row(3, "t", 4, 0.0, group_id="Demanda"),
        balance_row(4, "t", 5, 0.0, technology_title="subtotal", is_composite=True),
    ]

    assert {
        row[:4] + row[-3:] for row in answer("technology_history", bronze_balance=rows)
    } == {
        ("t", 1, "t", "Renovable", day(1), day(4), 2),
        ("t", 2, "t", "Demanda", day(4), None, 1),
    }


def test_lookback_keeps_rows_with_same_id_from_different_files(answer):
    rows = [
        climate_row(0, station, 360, source_file=make_raw_path("z1", CLIMATE, file_day))
        for station, file_day in [("A", 360), ("A", 360), ("B", 361)]
    ]

    result = answer(
        "lookback_rows", list, bronze_climate=rows, feeds=[("z1", CLIMATE, 3, None)]
    )

    assert result == [("bronze_climate", 0, "z1", day(360), day(353), day(366))] * 2


def test_lineage_uses_partition_date_from_padded_or_unpadded_paths(answer):
    unpadded_path = f"z1/{CLIMATE}/year=2024/month=1/day=1/data.json"
    raw_paths = [
        CLIMATE_FILE,
        unpadded_path,
        f"{unpadded_path}.tmp",
        *(make_raw_path("z1", CLIMATE, n) for n in (359, 360)),
    ]

    assert answer(
        "lineage_reconciliation",
        feeds=[("z1", CLIMATE, 3, None), ("z1", BALANCE, -1, None)],
        raw_listing=[(path, 0, make_timestamp(1), None) for path in raw_paths],
        bronze_climate=[
            *[climate_row(1, "A", 9, source_file=unpadded_path)] * 2,
            climate_row(2, "A", 359),
            climate_row(3, "A", 1, source_file="by hand"),
        ],
        bronze_balance=[balance_row(1, "sum", 1, 0.0, is_composite=True)],
        silver_weather=[
            make_weather_row("A", 1),
            make_weather_row("A", 2, source_file=f"old/{unpadded_path}"),
        ],
        silver_generation=[make_generation_row("t", 1, 0.0, "Z1")],
    ) == {
        ("z1", CLIMATE, day(1), 2, 1, 1, "in_silver", True),
        ("z1", CLIMATE, day(359), 1, 1, 0, "bronze_only", True),
        ("z1", CLIMATE, day(360), 1, 0, 0, "not_loaded", False),
        ("z1", BALANCE, day(1), 0, 1, 0, "no_raw_file", None),
        ("Z1", BALANCE, day(1), 0, 0, 1, "no_raw_file", None),
        (None, None, None, 0, 1, 1, "no_raw_file", None),
    }


def test_daily_record_count_excludes_non_object_elements(answer):
    response = make_climate_payload(
        362, make_climate_record("A", 362), "x", None, make_climate_record("B", 362)
    )

    days = answer(
        "scan_date_range",
        feed_payloads=assign_payload_ids(response),
        feeds=[("z1", CLIMATE, 3, None)],
    )

    assert {row for row in days if row[3]} == {("z1", CLIMATE, day(362), True, 2)}
