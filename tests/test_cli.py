"""Tests for end-to-end CLI workflows and the exit codes reported to a scheduler."""

import re
import shlex
from pathlib import Path

import pytest

from gridweather import cli
from gridweather.queries.catalog import QUERIES
from gridweather.schemas import BALANCE_DATASET, CLIMATE_DATASET
from gridweather.sources import tables
from tests.building import (
    make_balance_payload,
    make_climate_payload,
    day,
    feeds,
    payloads,
    make_climate_record,
    make_balance_series,
)
from tests.comparing import collect_sorted_rows

INGEST_ARGS = "--payloads @payloads --feeds @feeds --raw-root @raw"
LOAD_ARGS = "--raw-root @raw --warehouse @warehouse"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner with three days of payloads; ``@name`` expands to ``tmp_path/name``."""
    responses = [
        *(
            make_balance_payload(n, make_balance_series("wind", n, 10 * n))
            for n in (1, 2, 3)
        ),
        *(
            make_climate_payload(n, make_climate_record("A", n, tmed="5", prec="Acum"))
            for n in (1, 2, 3)
        ),
    ]
    payloads(spark, *responses).write.parquet(str(tmp_path / "payloads"))
    feeds(spark, "z1", bootstrap=day(1)).write.parquet(str(tmp_path / "feeds"))
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0

    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(text.endswith(".") for text in descriptions.values())


def test_documented_queries_match_catalog():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")

    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(QUERIES)


def test_individual_commands_build_mart(run, warehouse):
    initial_range = "--start 2024-01-01 --end 2024-01-02"

    assert run(f"ingest-day {INGEST_ARGS} --day 2024-01-01") == 0
    assert run(f"backfill {INGEST_ARGS} {initial_range}") == 0
    assert (
        run(f"catch-up {INGEST_ARGS} --run-date 2024-01-04 --dataset {BALANCE_DATASET}")
        == 0
    )
    assert run(f"refresh {LOAD_ARGS} --dataset {BALANCE_DATASET}") == 0
    assert (
        run(
            f"update {LOAD_ARGS} --dataset {CLIMATE_DATASET} {initial_range} --feeds @feeds"
        )
        == 0
    )
    assert run("gold --warehouse @warehouse") == 0

    for table in (tables.MART, tables.ZONE_MART):
        assert collect_sorted_rows(warehouse.read(table), "generacion_pura_mwh") == [
            (10,),
            (20,),
        ]

    incremental_range = "--start 2024-01-03 --end 2024-01-03"
    assert run(f"backfill {INGEST_ARGS} {incremental_range}") == 0
    assert (
        run(f"update {LOAD_ARGS} --dataset {CLIMATE_DATASET} {incremental_range}") == 0
    )
    assert run(f"gold --warehouse @warehouse {incremental_range}") == 0

    for table in (tables.MART, tables.CALENDAR):
        assert collect_sorted_rows(warehouse.read(table), "fecha") == [
            (day(1),),
            (day(2),),
            (day(3),),
        ]


def test_silver_rebuilds_from_bronze_unless_strict_validation_fails(run, warehouse):
    silver_command = f"silver --warehouse @warehouse --dataset {CLIMATE_DATASET}"
    assert run(f"ingest-day {INGEST_ARGS} --day 2024-01-01") == 0
    assert (
        run(f"load-month {LOAD_ARGS} --dataset {CLIMATE_DATASET} --year 2024 --month 1")
        == 0
    )

    assert run(f"{silver_command} --strict") == 1
    assert not warehouse.exists(tables.WEATHER)
    assert run(silver_command) == 0
    assert warehouse.read(tables.WEATHER).count() == 1


def test_query_and_sql_commands_read_daily_run_output(spark, run, tmp_path):
    daily_command = f"daily {INGEST_ARGS} --warehouse @warehouse --run-date 2024-01-04"
    total_sql = "'SELECT sum(generacion_mwh) AS mwh FROM fct_generacion_energia_diaria'"

    assert run(f"--partition-by day {daily_command}") == 0
    assert run(f"sql --warehouse @warehouse --output @total {total_sql}") == 0
    assert run("query layer_coverage --data-dir @warehouse --output @result") == 0

    counts = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "result")), "table_name", "filas"
        )
    )
    assert (counts["silver_generation"], counts["silver_weather"], counts["mart"]) == (
        3,
        1,
        1,
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "total"))) == [(60,)]
    assert (tmp_path / "warehouse" / tables.WEATHER.folder / "period=20240101").is_dir()


def test_daily_command_reports_unmerged_days_until_rebuild(run, warehouse, capsys):
    daily_command = f"daily {INGEST_ARGS} --warehouse @warehouse --run-date 2024-01-04 --lookback-days 2"

    assert run(f"{daily_command} --stop-after raw") == 1
    assert re.search(
        rf"unmerged\|z1 *\|{BALANCE_DATASET}\|2024-01-01", capsys.readouterr().out
    )

    assert run(f"rebuild {LOAD_ARGS} --quarantine") == 0
    assert run(f"{daily_command} --stop-after raw") == 0
    assert collect_sorted_rows(warehouse.read(tables.MART), "fecha") == [(day(1),)]


def test_streamed_raw_zone_supports_listing_and_schema_inference(
    spark, run, tmp_path, capsys
):
    assert (
        run("stream raw-landing --inbox @payloads --target @raw --checkpoint @progress")
        == 0
    )
    assert run("list-raw --raw-root @raw --feeds @feeds --output @listing") == 0
    assert (
        run(
            f"infer-schema --raw-root @raw --dataset {CLIMATE_DATASET} --day 2024-01-02"
        )
        == 0
    )

    assert spark.read.parquet(str(tmp_path / "listing")).count() == 12
    assert "tmed: string" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, status",
    [
        (f"ingest-day {INGEST_ARGS} --day 2024-01-09", 1),
        ("gold --warehouse @warehouse", 1),
        (f"ingest-day {INGEST_ARGS} --day 2024-1-9", 2),
        (f"backfill {INGEST_ARGS} --start 2024-01-02 --end 2024-01-01", 2),
        (f"backfill {INGEST_ARGS} --start 2024-01-02", 2),
        (f"daily {INGEST_ARGS} --warehouse @warehouse --lookback-days 0", 2),
        (
            "stream daily-mart --inbox @payloads --target @warehouse --checkpoint @progress",
            2,
        ),
    ],
)
def test_exit_codes_for_failures_and_invalid_arguments(run, line, status):
    assert run(line) == status
