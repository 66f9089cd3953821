"""Daily pipeline: raw catch-up, lookback merges of both datasets, then the validated gold build."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from enum import IntEnum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.errors import ChecksFailed, LoadFailed
from gridweather.layers.datasets import DATASETS, Dataset
from gridweather.layers.inventory import lookback_rows, compute_lookback_windows
from gridweather.operators.checks import FailedCheck
from gridweather.operators.ranges import build_date_spine, collect_distinct_days
from gridweather.operators.reshape import union_with_label
from gridweather.periods import LOOKBACK_DAYS, parse_date, resolve_load_time
from gridweather.plans.gold import build_calendar, build_gold
from gridweather.plans.ingest import IngestResult, catch_up
from gridweather.plans.reports import entry_counts
from gridweather.plans.update import (
    merge_bronze,
    merge_dimension,
    merge_fact,
    note_merged,
)
from gridweather.runtime import run_concurrently, materialize
from gridweather.schemas import FEED_KEYS, FEED_DAY_KEYS
from gridweather.sources.raw_zone import RawZone
from gridweather.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Stage(IntEnum):
    """The stages of a daily run, in execution order."""

    RAW = 1
    BRONZE = 2
    DIMENSIONS = 3
    FACTS = 4
    GOLD = 5


@dataclass(frozen=True)
class DailyResult:
    """Result of a daily run: the ingest result, missing days, the mart if built, and failed checks.

    ``missing_days`` has columns (reason, source, dataset, raw_date). An 'absent' day is within its
    feed's lookback window, on or after the bootstrap date, and has no document. An 'unmerged' day
    predates the lookback window of the run that ingested it, and stays listed until an update or
    refresh loads it. Both are derived from persisted state, so a restarted run reports them again.
    """

    ingest: IngestResult
    missing_days: DataFrame
    mart: DataFrame | None = None
    failed_checks: tuple[FailedCheck, ...] = ()

    @property
    def ok(self) -> bool:
        return self.ingest.ok and not self.failed_checks and self.missing_days.isEmpty()

    def raise_for_failures(self) -> None:
        if self.failed_checks:
            raise ChecksFailed(self.failed_checks)
        self.ingest.raise_for_failures()
        if missing_count := self.missing_days.count():
            raise LoadFailed(
                f"{missing_count} feed days are absent or were never merged"
            )


def run_daily(
    payloads: DataFrame,
    feeds: DataFrame,
    raw: RawZone,
    warehouse: Warehouse,
    run_date: date | str,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    loaded_at: datetime | str | None = None,
    bootstrap_date: date | str | None = None,
    stop_after: Stage = Stage.GOLD,
) -> DailyResult:
    """Bring every layer up to date for ``run_date``.

    Failed days and failed mart checks are reported without aborting the run; a failed silver check
    leaves the existing gold tables unchanged. The files and tables are the only state, so a run
    interrupted at any point can simply be restarted.
    """
    run_date, loaded_at = parse_date(run_date, "run date"), resolve_load_time(loaded_at)
    if bootstrap_date is not None:
        feeds = feeds.withColumn(
            "bootstrap_date", F.lit(parse_date(bootstrap_date, "bootstrap date"))
        )
    windows = compute_lookback_windows(feeds, run_date, lookback_days)

    def for_each_dataset(step: Callable, *args) -> None:
        run_concurrently(
            raw.spark, *(partial(step, dataset, *args) for dataset in DATASETS.values())
        )

    def record_unmerged_days(dataset: Dataset, incoming_days: DataFrame) -> None:
        dataset_days = incoming_days.filter(F.col("dataset") == dataset.name).join(
            windows, list(FEED_KEYS)
        )
        days_before_window = dataset_days.filter(
            F.col("raw_date") < F.col("window_start")
        )
        warehouse.append_new(
            dataset.unmerged_days, days_before_window.select(*FEED_DAY_KEYS)
        )

    ingest = catch_up(
        payloads,
        raw,
        feeds,
        run_date,
        before_landing=partial(for_each_dataset, record_unmerged_days),
    )
    window_days = build_date_spine(windows, "window_start", "window_end").select(
        *FEED_DAY_KEYS
    )
    files = materialize(raw.locate(window_days))

    def merge_lookback_windows(dataset: Dataset) -> None:
        dataset_files = files.filter(F.col("dataset") == dataset.name)
        entries = materialize(dataset.entries(raw.read(dataset_files)))
        counts = {"entries": entries.groupBy("source_file").agg(*entry_counts())}
        days, *_ = run_concurrently(
            raw.spark,
            lambda: collect_distinct_days(dataset_files, "raw_date"),
            lambda: merge_bronze(dataset, entries, warehouse, loaded_at),
            lambda: warehouse.save_reports(f"daily/{dataset.name}", counts),
        )
        merged = warehouse.read_days(dataset.bronze, days)
        bronze = lookback_rows(merged, dataset.bronze.date_column, windows)
        steps = {
            Stage.DIMENSIONS: partial(merge_dimension, dataset, bronze, warehouse),
            Stage.FACTS: partial(merge_fact, dataset, bronze, warehouse, days),
        }
        run_concurrently(
            raw.spark, *(step for stage, step in steps.items() if stage <= stop_after)
        )

    def report_missing_days() -> DataFrame:
        if stop_after >= Stage.FACTS:
            for_each_dataset(note_merged, files, warehouse)
        return _save_missing_days(files, feeds, warehouse)

    if stop_after >= Stage.BRONZE:
        for_each_dataset(merge_lookback_windows)
    missing_days, gold_result = run_concurrently(
        raw.spark,
        report_missing_days,
        lambda: _try_build_gold(warehouse) if stop_after >= Stage.GOLD else (),
    )
    return DailyResult(ingest, missing_days, *gold_result)


def _save_missing_days(
    files: DataFrame, feeds: DataFrame, warehouse: Warehouse
) -> DataFrame:
    is_expected = F.col("raw_date") >= F.coalesce("bootstrap_date", "raw_date")
    absent = (
        files.filter(F.col("path").isNull())
        .join(feeds, list(FEED_KEYS))
        .filter(is_expected)
    )
    unmerged = reduce(
        DataFrame.union, (warehouse.read(d.unmerged_days) for d in DATASETS.values())
    )
    days = materialize(
        union_with_label(
            "reason", {"absent": absent.select(*FEED_DAY_KEYS), "unmerged": unmerged}
        )
    )
    warehouse.save_reports("daily", {"missing_days": days})
    return days


def _try_build_gold(
    warehouse: Warehouse,
) -> tuple[DataFrame | None, tuple[FailedCheck, ...]]:
    try:
        gold_result = build_gold(warehouse)
    except ChecksFailed as error:
        logger.error("gold was not built; %s", error)
        return None, error.failed
    build_calendar(warehouse)
    return gold_result.mart, gold_result.failed_checks
