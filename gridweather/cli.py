"""Run the jobs from a shell or a scheduler.

The exit status is 0 on success, 1 if days or checks failed, and 2 for a wrong argument.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather import schemas
from gridweather.errors import GridWeatherError, InvalidArgument
from gridweather.layers.datasets import CLIMATE, DATASETS
from gridweather.periods import LOOKBACK_DAYS, DateRange
from gridweather.plans import gold, ingest, refresh, update
from gridweather.plans.daily import Stage, run_daily
from gridweather.plans.rebuild import rebuild
from gridweather.plans.reports import LoadResult
from gridweather.queries.catalog import QUERIES
from gridweather.session import build_session
from gridweather.sources import tables
from gridweather.sources.raw_zone import RawZone
from gridweather.sources.warehouse import PARTITION_DIVISORS, Warehouse
from gridweather.streaming.catalog import STREAMS
from gridweather.streaming.inbox import read_inbox

logger = logging.getLogger("gridweather")

_BOOLEAN_FLAG = {"action": "store_true"}
_OPTIONS = {
    "payloads": {"help": "Parquet table of fetched responses"},
    "feeds": {"help": "Parquet table of feeds, with their lags and bootstrap dates"},
    "requests": {
        "help": "Parquet table of backfill requests, in place of --start and --end"
    },
    "listing": {"help": "Parquet inventory report of files that count as stored"},
    "raw-root": {"help": "folder of the raw zone"},
    "warehouse": {"help": "folder of the bronze, silver and gold tables"},
    "data-dir": {"help": "a warehouse, or a folder of <table>.parquet exports"},
    "output": {
        "help": "new folder for the result as Parquet; else its first rows are shown"
    },
    "source": {"help": "work on this zone's feeds only"},
    "dataset": {"choices": list(DATASETS)},
    "day": {"help": "YYYY-MM-DD"},
    "start": {"help": "first day, YYYY-MM-DD"},
    "end": {"help": "last day, YYYY-MM-DD"},
    "year": {"type": int},
    "month": {"type": int},
    "run-date": {"help": "YYYY-MM-DD; today in UTC by default"},
    "bootstrap-date": {
        "help": "first day of feeds without files, in place of their own"
    },
    "sample-day": {"help": "take undeclared fields from this day's documents alone"},
    "loaded-at": {"help": "load time to stamp on new rows, ISO 8601; now by default"},
    "lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days to reprocess",
    },
    "stop-after": {
        "choices": [stage.name.lower() for stage in Stage],
        "default": "gold",
    },
    "overwrite": {
        **_BOOLEAN_FLAG,
        "default": None,
        "help": "replace days that are stored",
    },
    "fail-fast": {**_BOOLEAN_FLAG, "help": "stop each range at its first failed day"},
    "strict": {
        **_BOOLEAN_FLAG,
        "help": "refuse climate bronze that has a value which cannot be typed",
    },
    "quarantine": {
        **_BOOLEAN_FLAG,
        "help": "set aside silver rows with a null key, which stop gold",
    },
    "resume": {**_BOOLEAN_FLAG, "help": "continue requests that stopped"},
    "inbox": {
        "nargs": "+",
        "help": "folder in which files arrive; daily-mart: balance, climate",
    },
    "target": {"help": "the raw root for raw-landing, else the warehouse"},
    "checkpoint": {"help": "shared folder for the stream's progress"},
    "every": {
        "help": "keep running, as in '5 minutes'; without it, stop once caught up"
    },
    "max-batch-bytes": {
        "type": int,
        "help": "cut a backlog into batches of about this size",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    if options.run is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0
    try:
        options.run(build_session(options.master), options)
    except GridWeatherError as error:
        logger.error("%s", error)
        return 2 if isinstance(error, InvalidArgument) else 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridweather", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--partition-by",
        choices=list(PARTITION_DIVISORS),
        default="month",
        help="how tables that do not exist yet are partitioned; take days for large data",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    ingest_options = "payloads feeds raw-root"
    filter_options = "source dataset listing"
    load_options = "dataset raw-root warehouse"
    backfill_options = "start end requests overwrite fail-fast resume"
    daily_options = "run-date lookback-days loaded-at bootstrap-date stop-after"
    add_command("ingest-day", _ingest_day, f"{ingest_options} day", filter_options)
    add_command(
        "backfill", _backfill, ingest_options, f"{backfill_options} {filter_options}"
    )
    add_command(
        "catch-up",
        _catch_up,
        ingest_options,
        f"run-date bootstrap-date fail-fast {filter_options}",
    )
    add_command("list-raw", _list_raw, "raw-root feeds", "source output")
    add_command("infer-schema", _infer_schema, "raw-root dataset day")
    add_command("load-month", _load_month, f"{load_options} year month", "loaded-at")
    add_command("refresh", _refresh, load_options, "sample-day loaded-at")
    add_command("update", _update, f"{load_options} start end", "feeds loaded-at")
    add_command("silver", _rebuild_silver, "dataset warehouse", "strict")
    add_command("gold", _build_gold, "warehouse", "start end")
    add_command("daily", _run_daily, f"{ingest_options} warehouse", daily_options)
    add_command("rebuild", _rebuild, "raw-root warehouse", "quarantine loaded-at")
    stream_parser = add_command(
        "stream", _run_stream, "inbox target checkpoint", "every max-batch-bytes"
    )
    stream_parser.add_argument("name", choices=list(STREAMS))
    query_parser = add_command("query", _run_query, "data-dir", "output")
    query_parser.add_argument("name", choices=list(QUERIES), metavar="NAME")
    add_command("sql", _run_sql, "warehouse", "output").add_argument("statement")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def _ingest_day(spark: SparkSession, options: Namespace) -> None:
    """Store one day of every feed, replacing what is there."""
    _report_and_raise_on_failure(
        ingest.ingest_day(**_build_ingest_kwargs(spark, options), day=options.day)
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Store the missing days of a date range, or of a table of requests."""
    ingest_kwargs = _build_ingest_kwargs(spark, options)
    if options.requests:
        requests = spark.read.schema(schemas.BACKFILL_REQUESTS).parquet(
            options.requests
        )
    else:
        requests = ingest.build_backfill_requests(
            ingest_kwargs["feeds"], DateRange(options.start, options.end)
        )
    if options.resume:
        _report_and_raise_on_failure(
            ingest.resume_backfill(**ingest_kwargs, requests=requests)
        )
    else:
        flags = {"overwrite": options.overwrite, "fail_fast": options.fail_fast}
        _report_and_raise_on_failure(
            ingest.backfill(**ingest_kwargs, requests=requests, **flags)
        )


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Store what each feed has published since its latest stored day."""
    result = ingest.catch_up(
        **_build_ingest_kwargs(spark, options),
        today=options.run_date or datetime.now(UTC).date(),
        bootstrap_date=options.bootstrap_date,
        fail_fast=options.fail_fast,
    )
    _report_and_raise_on_failure(result)


def _list_raw(spark: SparkSession, options: Namespace) -> None:
    """List the files of the feeds' zones with their sidecars, as the raw audits expect them."""
    _write_or_show(
        RawZone(spark, options.raw_root).listing(_load_feeds(spark, options)), options
    )


def _infer_schema(spark: SparkSession, options: Namespace) -> None:
    """Print the schema that Spark infers from one day's raw documents."""
    print(
        RawZone(spark, options.raw_root)
        .infer_schema(options.dataset, options.day)
        .treeString()
    )


def _load_month(spark: SparkSession, options: Namespace) -> None:
    """Replace a bronze table with one month of raw files."""
    load_args = _build_load_args(spark, options)
    _show_reports(
        refresh.load_month(*load_args, options.year, options.month, options.loaded_at)
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a dataset's bronze and silver tables from all its raw files."""
    load_args = _build_load_args(spark, options)
    _show_reports(
        refresh.refresh(*load_args, options.loaded_at, sample_day=options.sample_day)
    )


def _update(spark: SparkSession, options: Namespace) -> None:
    """Merge a window of raw files into bronze and silver; with --feeds an absent day fails it."""
    date_range = DateRange(options.start, options.end)
    feeds = _load_feeds(spark, options) if options.feeds else None
    load_args = _build_load_args(spark, options)
    _show_reports(
        update.update(*load_args, date_range, options.loaded_at, required_feeds=feeds)
    )


def _rebuild_silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a dataset's dimension and fact from its stored bronze table."""
    dataset = DATASETS[options.dataset]
    warehouse = _open_warehouse(spark, options)
    bronze_df = warehouse.read(dataset.bronze)
    if options.strict and dataset is CLIMATE:
        refresh.load_weather_strictly(bronze_df, warehouse).raise_for_failures()
    else:
        _show_reports(refresh.build_silver(dataset, bronze_df, warehouse))


def _build_gold(spark: SparkSession, options: Namespace) -> None:
    """Check silver and replace all gold tables, or recompute only a range of the daily mart."""
    warehouse = _open_warehouse(spark, options)
    if options.start or options.end:
        result = gold.rebuild_mart_days(
            warehouse, DateRange(options.start, options.end).days()
        )
    else:
        result = gold.build_gold(warehouse)
        gold.build_zone_mart(warehouse)
    gold.build_calendar(warehouse)
    result.raise_for_failures()


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    """Catch up the raw zone, merge each feed's window, and rebuild gold."""
    result = run_daily(
        spark.read.schema(schemas.PAYLOADS).parquet(options.payloads),
        _load_feeds(spark, options),
        RawZone(spark, options.raw_root),
        _open_warehouse(spark, options),
        options.run_date or datetime.now(UTC).date(),
        lookback_days=options.lookback_days,
        loaded_at=options.loaded_at,
        bootstrap_date=options.bootstrap_date,
        stop_after=Stage[options.stop_after.upper()],
    )
    _show_ingest_result(result.ingest)
    print("days that the tables lack")
    result.missing_days.orderBy(*result.missing_days.columns).show(truncate=False)
    result.raise_for_failures()


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Replace bronze, silver and gold from all raw files of both datasets."""
    raw_zone = RawZone(spark, options.raw_root)
    warehouse = _open_warehouse(spark, options)
    result = rebuild(
        raw_zone, warehouse, options.loaded_at, quarantine=options.quarantine
    )
    logger.info("rows in quarantine: %s", result.quarantined)
    result.raise_for_failures()


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    stream = STREAMS[options.name]
    if len(options.inbox) != len(stream.inputs):
        raise InvalidArgument(
            f"{options.name} needs an inbox for each of {list(stream.inputs)}"
        )
    sources = [
        read_inbox(spark, inbox, schema, options.max_batch_bytes)
        for inbox, schema in zip(options.inbox, stream.inputs.values())
    ]
    if stream.target is Warehouse:
        target = Warehouse(spark, options.target, options.partition_by)
    else:
        target = RawZone(spark, options.target)
    stream.start(*sources, target, options.checkpoint, options.every).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query."""
    _write_or_show(QUERIES[options.name](spark, options.data_dir), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables, which are named like their folders."""
    _open_warehouse(spark, options).register_views(tables.ALL_TABLES)
    _write_or_show(spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.partition_by)


def _load_feeds(spark: SparkSession, options: Namespace) -> DataFrame:
    feeds = spark.read.schema(schemas.FEEDS).parquet(options.feeds)
    for column in schemas.FEED_KEYS:
        if filter_value := getattr(options, column, None):
            feeds = feeds.filter(F.col(column) == filter_value)
    return feeds


def _build_ingest_kwargs(spark: SparkSession, options: Namespace) -> dict:
    listing_reader = spark.read.schema(schemas.RAW_LISTING)
    return {
        "payloads": spark.read.schema(schemas.PAYLOADS).parquet(options.payloads),
        "raw": RawZone(spark, options.raw_root),
        "feeds": _load_feeds(spark, options),
        "listing": listing_reader.parquet(options.listing) if options.listing else None,
    }


def _build_load_args(spark: SparkSession, options: Namespace) -> tuple:
    raw_zone = RawZone(spark, options.raw_root)
    warehouse = _open_warehouse(spark, options)
    return DATASETS[options.dataset], raw_zone, warehouse


def _show_reports(result: LoadResult) -> None:
    for name, report in result.reports.items():
        print(name)
        report.orderBy(report.columns[0]).show(truncate=False)


def _show_ingest_result(result: ingest.IngestResult) -> None:
    result.summary.show(truncate=False)
    if not result.ok:
        result.failed_days.orderBy(*schemas.FEED_DAY_KEYS).show(truncate=False)


def _report_and_raise_on_failure(result: ingest.IngestResult) -> None:
    _show_ingest_result(result)
    result.raise_for_failures()
