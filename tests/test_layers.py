"""Tests for each layer from API responses to the mart, using small inputs and hand-computed results."""

import json
from datetime import date
from itertools import product

import pytest

from gridweather import schemas
from gridweather.layers import bronze, gold, inventory, silver
from gridweather.layers.payloads import validate_payloads
from gridweather.schemas import BALANCE_DATASET, CLIMATE_DATASET
from tests.building import (
    make_timestamp,
    balance_body,
    balance_row,
    climate_row,
    day,
    make_raw_path,
    make_df,
    payloads,
    make_climate_record,
    make_balance_series,
)
from tests.comparing import collect_sorted_rows


def documents(spark, *texts):
    return make_df(
        spark, "source_file string, document string", [("z1/f", text) for text in texts]
    )


def make_climate_document(*records):
    return json.dumps({"data": records})


@pytest.fixture(scope="module")
def three_days(spark):
    balance = balance_body(
        make_balance_series("wind", 1, 100, title="Eólica"),
        make_balance_series("solar", 1, 50, title="Solar fotovoltaica"),
        make_balance_series("subtotal", 1, 150, composite=True),
        make_balance_series("unflagged", 1, 999, composite=None),
        make_balance_series("nuclear", 1, 50, group="No-Renovable"),
        make_balance_series("pumps", 1, -10, group="Almacenamiento"),
        make_balance_series("exchange", 1, -5, group="Demanda"),
        make_balance_series("pumps", 2, 4, group="Almacenamiento"),
        make_balance_series("wind", 3, 70, title="Eólica"),
    )
    climate = make_climate_document(
        make_climate_record("A", 1, tmed="8,5", prec="Ip"),
        make_climate_record("B", 1, tmed="11,5", prec="3,0"),
        make_climate_record("C", 1, prec="Acum"),
        make_climate_record("A", 2, tmed="7,0"),
    )
    balance = bronze.with_lineage(
        bronze.flatten_balance(documents(spark, balance)), make_timestamp(4)
    )
    climate = bronze.with_lineage(
        bronze.flatten_climate(documents(spark, climate)), make_timestamp(4)
    )
    return silver.SilverTables(
        silver.technology_dim(balance),
        silver.generation_fact(balance),
        silver.station_dim(climate),
        silver.climate_fact(climate),
    )


def test_mart_keeps_dates_in_both_feeds_and_excludes_subtotals(three_days):
    energy = {1: (200, 150, 50, -10, -5, 100, 50, 0.75), 2: (0, 0, 0, 4, 0, 0, 0, None)}

    assert collect_sorted_rows(gold.build_daily_mart(three_days)) == [
        (day(1), *energy[1], 10.0, None, None, 1.5, None, None, None, 3),
        (day(2), *energy[2], 7.0, None, None, None, None, None, None, 1),
    ]


def test_validate_payloads_checks_top_level_structure(spark):
    # The malformed responses are synthetic.
    cases = [
        (BALANCE_DATASET, '{"data": {"type": "Balance"}, "included": []}', "ok"),
        (BALANCE_DATASET, '{"data": null, "included": null}', "ok"),
        (BALANCE_DATASET, '{"message": "busy"}', "unexpected_structure"),
        (BALANCE_DATASET, '{"data": {}, "included": [', "invalid_json"),
        (CLIMATE_DATASET, " []\n", "ok"),
        (CLIMATE_DATASET, '{"data": []}', "unexpected_structure"),
        (CLIMATE_DATASET, "<html>", "invalid_json"),
        (CLIMATE_DATASET, None, "invalid_json"),
        ("precios", "[]", "unsupported_dataset"),
    ]
    responses = payloads(
        spark, *({"dataset": name, "body": body} for name, body, _ in cases)
    )

    statuses = collect_sorted_rows(validate_payloads(responses), "payload_id", "status")

    assert [status for _, status in statuses] == [status for _, _, status in cases]


def test_flatten_returns_no_rows_for_empty_null_or_missing_arrays(spark):
    contents = [None, [], [{"attributes": {"values": []}}, {"attributes": {}}, {}]]
    groups = [{"attributes": {"content": content}} for content in contents]
    bodies = [
        json.dumps({"data": None, "included": included})
        for included in (None, [], groups)
    ]

    assert bronze.flatten_balance(documents(spark, *bodies)).isEmpty()
    assert bronze.flatten_climate(documents(spark, make_climate_document())).isEmpty()


def test_invalid_or_colliding_field_names_map_to_distinct_columns(spark):
    fields = {"TMED": "1", "pres max": "2", "loaded_at": "3", "2m.x": "4"}
    documents_df = documents(
        spark, make_climate_document(make_climate_record("A", 1, tmed="0", **fields))
    )

    flattened_df = bronze.flatten_climate(documents_df)

    column_mapping = bronze.get_field_column_mapping(flattened_df.schema)
    row = flattened_df.first()
    assert {field: row[column_mapping[field]] for field in [*fields, "tmed"]} == {
        **fields,
        "tmed": "0",
    }


@pytest.mark.parametrize(
    "stray", ["x", "{x}", "", 7, True, None, [], [{"id": "nested"}]]
)
def test_non_object_element_at_any_depth_does_not_affect_siblings(spark, stray):
    def make_mixed_array(make_element):
        return [make_element(1), stray, make_element(2)]

    values = make_mixed_array(lambda n: {"value": n})
    content = make_mixed_array(
        lambda n: {"id": f"t{n}", "attributes": {"values": values}}
    )
    included = make_mixed_array(
        lambda n: {"id": f"g{n}", "attributes": {"content": content}}
    )
    balance = documents(spark, json.dumps({"included": included, "data": {"id": "d"}}))
    climate = documents(
        spark,
        make_climate_document(
            *make_mixed_array(lambda n: make_climate_record(f"s{n}", 1))
        ),
    )

    measurements = bronze.flatten_balance(balance).orderBy("row_id")
    assert measurements.select(
        "dataset_id", "group_id", "technology_id", "value"
    ).collect() == [
        ("d", f"g{group}", f"t{series}", value)
        for group, series, value in product([1, 2], repeat=3)
    ]
    assert collect_sorted_rows(
        bronze.flatten_climate(climate), "row_id", "indicativo"
    ) == [(0, "s1"), (2, "s2")]
    assert bronze.balance_entries(balance).filter("NOT usable").count() == 1 + 2 + 4
    assert bronze.climate_entries(climate).filter("NOT usable").count() == 1


def test_type_mismatch_does_not_affect_other_fields(spark):
    values = [{"value": {"a": [1]}, "datetime": "kept"}]
    content = [
        {"attributes": 5},
        {"attributes": {"total": [], "values": values}, "id": "t"},
    ]
    groups = [{"attributes": {"content": "none"}}, {"attributes": {"content": content}}]

    flattened_df = bronze.flatten_balance(
        documents(spark, json.dumps({"data": [1], "included": groups}))
    )

    assert collect_sorted_rows(flattened_df, "technology_id", "datetime", "value") == [
        ("t", "kept", None)
    ]


def test_generation_fact_deduplicates_and_prefers_latest_file(spark):
    correction = balance_row(
        1, "wind", 1, None, source_file=make_raw_path("z1", BALANCE_DATASET, 5)
    )
    rows = [
        balance_row(7, "wind", 1, 10.0),
        correction,
        *[balance_row(8, "wind", 2, 3.0)] * 2,
    ]

    fact = silver.generation_fact(make_df(spark, schemas.BRONZE_BALANCE, rows))

    assert collect_sorted_rows(fact, "fecha", "generacion_mwh") == [
        (day(1), None),
        (day(2), 3.0),
    ]


def test_station_dim_prefers_latest_event_date_over_latest_file(spark):
    later_file = {"source_file": make_raw_path("z1", CLIMATE_DATASET, 9)}
    rows = [
        climate_row(1, "A", 2, nombre="NEW", altitud="58.0"),
        climate_row(2, "A", 1, nombre="OLD", altitud="12", **later_file),
        climate_row(3, "A", 3, nombre="UNDATED", fecha="sin fecha", **later_file),
    ]

    stations = silver.station_dim(make_df(spark, schemas.BRONZE_CLIMATE, rows))

    assert collect_sorted_rows(stations) == [("A", "NEW", None, None)]


def test_calendar_dim_uses_iso_weeks_with_calendar_years(spark):
    sunday = date(2023, 1, 1)
    monday = date(2024, 12, 30)

    calendar = gold.build_calendar_dim(
        make_df(spark, "fecha date", [(sunday,), (monday,), (monday,)])
    )

    assert collect_sorted_rows(calendar) == [
        (20230101, sunday, 2023, 1, 1, 1, 52, 1, True),
        (20241230, monday, 2024, 12, 30, 4, 1, 2, False),
    ]


def test_pending_ranges_respect_watermark_lag_and_bootstrap_date(spark):
    watermarks = make_df(
        spark,
        "source string, dataset string, lag_days int, latest_day date, bootstrap_date date",
        [
            ("a", "d", 1, day(20), day(1)),
            ("b", "d", 3, day(19), None),
            ("c", "d", 1, day(22), None),
            ("d", "d", 1, None, None),
            ("e", "d", 1, None, day(1)),
            ("f", "d", -1, day(20), None),
        ],
    )

    ranges = inventory.compute_pending_ranges(watermarks, today=day(23))

    assert collect_sorted_rows(
        ranges, "source", "status", "start_date", "end_date"
    ) == [
        ("a", "pending", day(21), day(22)),
        ("b", "pending", day(20), day(20)),
        ("c", "up_to_date", None, None),
        ("d", "no_bootstrap", None, None),
        ("e", "pending", day(1), day(22)),
        ("f", "invalid_lag", None, None),
    ]
