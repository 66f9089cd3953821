"""Tests for the bronze, silver and gold load jobs: output tables, reports, failures and restarts."""

from functools import partial

import pytest

from gridweather import schemas
from gridweather.errors import (
    ChecksFailed,
    LoadFailed,
)
from gridweather.layers.datasets import BALANCE, CLIMATE
from gridweather.layers.gold import build_daily_mart
from gridweather.plans.daily import Stage, run_daily
from gridweather.plans.ingest import land_raw
from gridweather.sources import tables
from gridweather.sources.raw_zone import RawZone
from gridweather.sources.warehouse import Warehouse
from tests.building import (
    make_timestamp,
    make_balance_payload,
    make_climate_payload,
    climate_row,
    day,
    feeds,
    make_raw_path,
    get_file_mtimes,
    make_df,
    payloads,
    write_raw_file,
    make_climate_record,
    make_balance_series,
    make_weather_row,
)
from tests.comparing import collect_sorted_rows

# 29 January to 3 February. Each document also includes a correction for the previous day.
DAYS = range(29, 35)
RESPONSES = [
    response
    for n in DAYS
    for response in (
        make_balance_payload(
            n,
            make_balance_series("wind", n, 0, title="Eólica"),
            make_balance_series("wind", n, n, title="Eólica"),
            make_balance_series("coal", n, 10, group="No-Renovable"),
            make_balance_series("coal", max(n - 1, DAYS[0]), 20, group="No-Renovable"),
            make_balance_series("total", n, 999, composite=True),
        ),
        make_climate_payload(
            n,
            make_climate_record("A", n, tmed=f"{n},5", nombre=f"name {n}"),
            make_climate_record("B", n, tmed="Acum"),
            make_climate_record(
                "B",
                max(n - 1, DAYS[0]),
                tmed="1,5",
                **({"nieve": "2"} if n > 32 else {}),
            ),
        ),
    )
]
parametrize_datasets = pytest.mark.parametrize(
    "dataset", [BALANCE, CLIMATE], ids=["balance", "climate"]
)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    raw = RawZone(spark, str(tmp_path_factory.mktemp("raw")))
    land_raw(payloads(spark, *RESPONSES), raw)
    return raw


def make_daily_runner(spark, raw, warehouse, *extra_responses):
    inputs = payloads(spark, *RESPONSES, *extra_responses), feeds(
        spark, "z1", bootstrap=day(29)
    )
    return partial(
        run_daily,
        *inputs,
        raw,
        warehouse,
        run_date=day(35),
        loaded_at=make_timestamp(35),
    )


def read_stored_tables(warehouse, table_specs=tables.DAILY_RUN_TABLES):
    return {
        table.name: collect_sorted_rows(warehouse.read(table)) for table in table_specs
    }


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    """Return a warehouse populated by one uninterrupted daily run."""
    base_dir = tmp_path_factory.mktemp("unbroken")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    make_daily_runner(
        spark, RawZone(spark, str(base_dir / "raw")), warehouse
    )().raise_for_failures()
    return warehouse


def test_daily_run_publishes_days_available_in_both_feeds_after_lag(unbroken):
    mart = unbroken.read(tables.MART)

    assert collect_sorted_rows(
        mart, "fecha", "generacion_pura_mwh", "temperatura_media_espana_c"
    ) == [
        (day(29), 49, 15.5),
        (day(30), 50, 16.0),
        (day(31), 51, 16.5),
        (day(32), 52, 32.5),
    ]
    assert collect_sorted_rows(
        unbroken.read(tables.CALENDAR), "fecha"
    ) == collect_sorted_rows(mart, "fecha")


@pytest.mark.parametrize("stop_after", [Stage.BRONZE, Stage.DIMENSIONS, Stage.GOLD])
def test_restarted_daily_run_matches_uninterrupted_run(
    spark, raw, warehouse, unbroken, stop_after
):
    run = make_daily_runner(spark, raw, warehouse)
    run(stop_after=stop_after)
    mtimes_before = get_file_mtimes(raw.root.path, "z1/**/*")
    assert warehouse.exists(tables.WEATHER) == (stop_after >= Stage.FACTS)

    assert run(loaded_at=make_timestamp(35, hour=9)).ok

    assert read_stored_tables(warehouse) == read_stored_tables(unbroken)
    assert get_file_mtimes(raw.root.path, "z1/**/*") == mtimes_before


def test_restarted_daily_run_still_reports_missing_days(spark, raw, warehouse):
    payloads_without_day_30_balance = payloads(spark, *RESPONSES[:2], *RESPONSES[3:])
    feeds_df = feeds(spark, "z1", bootstrap=day(29))
    run = partial(
        run_daily, payloads_without_day_30_balance, feeds_df, raw, warehouse, day(35)
    )

    interrupted = run(stop_after=Stage.RAW)
    restarted = run()

    for result in (interrupted, restarted):
        assert collect_sorted_rows(result.missing_days) == [
            ("absent", "z1", BALANCE.name, day(30))
        ]
    assert collect_sorted_rows(restarted.mart, "generacion_eolica_mwh") == [
        (0,),
        (29,),
        (31,),
        (32,),
    ]
    with pytest.raises(LoadFailed, match="1 feed days are absent"):
        restarted.raise_for_failures()


def test_long_lag_does_not_widen_other_feed_reads_or_rewrite_extra_partitions(
    spark, raw, warehouse
):
    slow_feed = make_df(spark, schemas.FEEDS, [("slow", CLIMATE.name, 100, day(-65))])
    feeds_df = feeds(spark, "z1", bootstrap=day(29)).union(slow_feed)
    responses = payloads(
        spark,
        *RESPONSES,
        make_climate_payload(-65, make_climate_record("S", -65), source="slow"),
    )
    warehouse.replace(
        tables.WEATHER, make_df(spark, schemas.WEATHER, [make_weather_row("A", -10)])
    )
    december_mtimes = get_file_mtimes(warehouse.root.path, "silver/*/period=202312/*")
    # The truncated documents are synthetic.
    for source, day_number in [("z1", -65), ("slow", -80), ("not_a_feed", 30)]:
        write_raw_file(
            raw, make_raw_path(source, CLIMATE.name, day_number), '{"data": ['
        )

    run_daily(responses, feeds_df, raw, warehouse, day(35), stop_after=Stage.FACTS)

    loaded_dates = {
        event_date
        for (event_date,) in collect_sorted_rows(
            warehouse.read(tables.WEATHER), "fecha"
        )
    }
    assert loaded_dates == set(map(day, [-65, -10, 29, 30, 31, 32]))
    assert (
        december_mtimes
        and get_file_mtimes(warehouse.root.path, "silver/*/period=202312/*")
        == december_mtimes
    )


def test_null_key_fails_daily_run_before_gold(spark, raw, warehouse):
    result = make_daily_runner(
        spark, raw, warehouse, make_climate_payload(30, make_climate_record(None, 30))
    )()

    assert result.mart is None and not warehouse.exists(tables.MART)
    with pytest.raises(ChecksFailed, match="weather.not_null_estacion_id"):
        result.raise_for_failures()
