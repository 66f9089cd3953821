"""Jobs that ingest fetched responses into the raw zone.

Each job expands the requested dates into feed days and classifies them all at once as skipped,
downloaded or failed. The outcomes are materialized before any write, because writing changes the
files they were derived from.

The optional ``listing`` argument is a storage inventory report. Its files are treated as stored in
addition to those found under the raw root.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.errors import LoadFailed
from gridweather.layers.inventory import (
    select_data_files,
    get_high_water_marks,
    compute_pending_ranges,
)
from gridweather.layers.payloads import (
    STATUS_OK,
    REQUEST_KEY,
    select_best_attempts,
    document_text,
    build_raw_manifest,
    validate_payloads,
)
from gridweather.operators.joins import build_key_flags, salted_join, with_match_flag
from gridweather.operators.ranges import (
    filter_by_date_range,
    build_date_spine,
    filter_by_days,
    get_bounding_range,
)
from gridweather.periods import DateRange, parse_date
from gridweather.runtime import run_concurrently, materialize, get_parallelism
from gridweather.schemas import FEED_KEYS, FEED_DAY_KEYS
from gridweather.sources.raw_zone import (
    BACKFILL_JOURNAL,
    MANIFEST,
    PENDING_MANIFEST,
    RawZone,
)
from gridweather.sources.warehouse import collect_affected_days

logger = logging.getLogger(__name__)

DOWNLOADED, SKIPPED, FAILED = OUTCOMES = ("downloaded", "skipped", "failed")


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingest job: a summary row per feed or request, and the number that failed.

    ``failed_days`` gives the reason each day failed; it is also saved under the raw zone's ``_audit``.
    ``unfinished`` counts documents left pending by an interrupted job that this run had no response for.
    """

    summary: DataFrame
    failed_days: DataFrame
    failures: int
    unfinished: int

    @property
    def ok(self) -> bool:
        return not (self.failures or self.unfinished)

    def raise_for_failures(self) -> None:
        if self.failures:
            raise LoadFailed(
                f"{self.failures} feeds or requests were not loaded in full"
            )
        if self.unfinished:
            raise LoadFailed(
                f"{self.unfinished} documents of a stopped job are still pending"
            )


def land_raw(payloads: DataFrame, raw: RawZone) -> DataFrame:
    """Store the latest valid response for each feed day and return the stored manifest."""
    store_documents(
        payloads,
        raw,
        build_raw_manifest(select_best_attempts(validate_payloads(payloads))),
    )
    return raw.audit.read(MANIFEST)


def store_documents(
    payloads: DataFrame, raw: RawZone, manifest: DataFrame
) -> DataFrame:
    """Write the documents in ``manifest`` and any left pending by an interrupted job.

    Audit records move from the pending manifest to the manifest only after their documents are
    written. Returns the records that remain pending because ``payloads`` has no matching response.
    """
    raw.audit.merge(PENDING_MANIFEST, manifest, check_keys=False)
    pending = raw.audit.read(PENDING_MANIFEST)
    join_keys = ["payload_id", *REQUEST_KEY]
    days = collect_affected_days(MANIFEST, pending)
    day = F.col("requested_date").alias("raw_date")
    document = document_text().alias("document")
    written_keys = raw.write(
        filter_by_days(payloads, "requested_date", days)
        # Shuffle the response bodies once, both for the join and to parallelize the write.
        .repartition(get_parallelism(raw.spark), *join_keys)
        .join(pending, join_keys, "left_semi")
        .select(*FEED_KEYS, day, "downloaded_at", document)
    ).toDF(*REQUEST_KEY)
    completed = pending.join(written_keys, list(REQUEST_KEY), "left_semi")
    raw.audit.merge(MANIFEST, completed, days=days, check_keys=False)
    return raw.audit.replace(
        PENDING_MANIFEST, pending.join(written_keys, list(REQUEST_KEY), "left_anti")
    )


def ingest_day(
    payloads: DataFrame,
    raw: RawZone,
    feeds: DataFrame,
    day: date | str,
    *,
    listing: DataFrame | None = None,
) -> IngestResult:
    """Ingest one day for every feed, overwriting existing files. A failed feed keeps its old file."""
    day = parse_date(day)
    requested_days = feeds.select(*FEED_KEYS, F.lit(day).alias("raw_date"))
    stored = _union_listed_days(raw.stored_days(requested_days), listing).filter(
        F.col("raw_date") == day
    )
    day_status = _build_feed_day_status(
        payloads.filter(F.col("requested_date") == day), stored=stored
    )
    days = _assign_outcomes(
        requested_days.join(day_status, list(FEED_DAY_KEYS), "left")
    )
    outcome = (
        F.when(F.col("outcome") == FAILED, FAILED)
        .when(F.col("stored"), "replaced")
        .otherwise("created")
    )
    documents = _build_manifest(days).select(
        *FEED_KEYS, "payload_id", "source_file", "content_length"
    )
    summary = days.select(*FEED_KEYS, outcome.alias("outcome")).join(
        documents, list(FEED_KEYS), "left"
    )
    return _execute_ingest(
        "ingest_day", payloads, raw, days, summary, F.col("outcome") == FAILED
    )


def backfill(
    payloads: DataFrame,
    raw: RawZone,
    feeds: DataFrame,
    requests: DataFrame,
    *,
    overwrite: bool | None = None,
    fail_fast: bool = False,
    listing: DataFrame | None = None,
) -> IngestResult:
    """Backfill date ranges, evaluating each independently against the raw zone's state at job start.

    Stored days are skipped unless the request sets ``replace_existing``; ``overwrite`` overrides
    that flag for all requests. With ``fail_fast``, a request stops at its first failed day,
    reported as ``first_failure``, and can be resumed with :func:`resume_backfill`.
    """
    requests = _validate_requests(requests, feeds)
    accepted = requests.filter("accepted")
    stored = _union_listed_days(raw.stored_days(build_date_spine(accepted)), listing)
    day_status = _build_feed_day_status(
        _filter_payloads_by_range(payloads, _get_feed_bounding_ranges(accepted)),
        stored=stored,
    )
    requested_days = salted_join(
        build_date_spine(accepted), day_status, FEED_DAY_KEYS, "left"
    )
    should_overwrite = (
        F.col("replace_existing").eqNullSafe(True)
        if overwrite is None
        else F.lit(overwrite)
    )
    stop_by = ["request_id"] if fail_fast else None
    days = _assign_outcomes(
        requested_days, skip=F.col("stored") & ~should_overwrite, stop_by=stop_by
    )
    summary = _summarise_requests(requests, days)
    result = _execute_ingest(
        "backfill", payloads, raw, days, summary, F.col("status") != STATUS_OK
    )
    if fail_fast:
        _append_to_journal(raw, days)
    return result


def build_backfill_requests(feeds: DataFrame, days: DateRange) -> DataFrame:
    """Build one backfill request per feed, with a deterministic ID based on the feed and range."""
    return feeds.select(
        F.xxhash64(*FEED_KEYS, F.lit(days.start), F.lit(days.end)).alias("request_id"),
        *FEED_KEYS,
        F.lit(days.start).alias("start_date"),
        F.lit(days.end).alias("end_date"),
        F.lit(False).alias("replace_existing"),
    )


def resume_backfill(
    payloads: DataFrame,
    raw: RawZone,
    feeds: DataFrame,
    requests: DataFrame,
    *,
    listing: DataFrame | None = None,
) -> IngestResult:
    """Resume interrupted requests without overwriting files, continuing past failures.

    A request skips the days recorded for it in the journal, plus those in its initial ``listing``
    or, if none is given, in the raw zone. Stored days are never marked as failed or rewritten.
    """
    requests = _validate_requests(requests, feeds)
    accepted = requests.filter("accepted")
    in_zone = materialize(raw.stored_days(build_date_spine(accepted)))
    initial_inventory = in_zone if listing is None else select_data_files(listing)
    responses = _filter_payloads_by_range(payloads, _get_feed_bounding_ranges(accepted))
    day_status = _build_feed_day_status(
        responses, in_zone=in_zone, began_with=initial_inventory
    )
    requested_days = salted_join(
        build_date_spine(accepted), day_status, FEED_DAY_KEYS, "left"
    )
    skip = F.col("began_with") | (
        F.col("in_zone") & ~F.col("status").eqNullSafe(STATUS_OK)
    )
    if raw.audit.exists(BACKFILL_JOURNAL):
        journal = raw.audit.read(BACKFILL_JOURNAL)
        requested_days = with_match_flag(
            requested_days, journal, BACKFILL_JOURNAL.keys, "done"
        )
        skip |= F.col("done")
    days = _assign_outcomes(requested_days, skip=skip)
    summary = _summarise_requests(requests, days)
    unstored_days = days.filter(F.col("in_zone").isNull())
    result = _execute_ingest(
        "backfill_resume",
        payloads,
        raw,
        unstored_days,
        summary,
        F.col("status") != STATUS_OK,
    )
    _append_to_journal(raw, days)
    return result


def catch_up(
    payloads: DataFrame,
    raw: RawZone,
    feeds: DataFrame,
    today: date | str,
    *,
    bootstrap_date: date | str | None = None,
    fail_fast: bool = False,
    listing: DataFrame | None = None,
    before_landing: Callable[[DataFrame], None] | None = None,
) -> IngestResult:
    """Ingest the days published since each feed's high-water mark (its latest stored day).

    A feed with no files starts at its own bootstrap date, or at ``bootstrap_date`` if given.
    With ``fail_fast``, a feed stops at its first failed day, so it never leaves a gap.
    ``before_landing`` is called with the feed days that are about to be stored.
    """
    today = parse_date(today, "today")
    if bootstrap_date is not None:
        feeds = feeds.withColumn(
            "bootstrap_date", F.lit(parse_date(bootstrap_date, "bootstrap date"))
        )
    stored = _union_listed_days(raw.latest_days(feeds), listing)
    ranges = materialize(
        compute_pending_ranges(get_high_water_marks(stored, feeds), today)
    )
    requested_days = build_date_spine(
        ranges.select(*FEED_KEYS, "start_date", "end_date")
    )
    requested_days = requested_days.join(
        _build_feed_day_status(_filter_payloads_by_range(payloads, ranges)),
        list(FEED_DAY_KEYS),
        "left",
    )
    days = _assign_outcomes(requested_days, stop_by=FEED_KEYS if fail_fast else None)
    if before_landing:
        before_landing(
            days.filter(F.col("outcome") == DOWNLOADED).select(*FEED_DAY_KEYS)
        )
    status = (
        F.when(F.col("status") != "pending", F.col("status"))
        .when(F.col(FAILED) > 0, FAILED)
        .otherwise(STATUS_OK)
    )
    summary = summarise_load(ranges, days, FEED_KEYS).select(
        *FEED_KEYS,
        status.alias("status"),
        F.col("latest_day").alias("latest_before"),
        "start_date",
        "end_date",
        DOWNLOADED,
        FAILED,
        F.greatest("latest_day", "last_download").alias("latest_after"),
    )
    failure_condition = ~F.col("status").isin(STATUS_OK, "up_to_date")
    return _execute_ingest("catch_up", payloads, raw, days, summary, failure_condition)


def summarise_load(ranges: DataFrame, days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add day counts per outcome, ``first_failure`` and ``last_download`` to each range."""
    outcome, day = F.col("outcome"), F.col("raw_date")
    counts = days.groupBy(*by).agg(
        *(F.count_if(outcome == name).alias(name) for name in OUTCOMES),
        F.min(F.when(outcome == FAILED, day)).alias("first_failure"),
        F.max(F.when(outcome == DOWNLOADED, day)).alias("last_download"),
    )
    return ranges.join(counts, list(by), "left").fillna(0, list(OUTCOMES))


def _union_listed_days(in_zone: DataFrame, listing: DataFrame | None) -> DataFrame:
    return (
        in_zone
        if listing is None
        else in_zone.union(select_data_files(listing).select(*FEED_DAY_KEYS))
    )


def _get_feed_bounding_ranges(ranges: DataFrame) -> DataFrame:
    """Return one date range per feed that covers all of that feed's ranges."""
    bounds = F.min("start_date").alias("start_date"), F.max("end_date").alias(
        "end_date"
    )
    return materialize(ranges.groupBy(*FEED_KEYS).agg(*bounds))


def _filter_payloads_by_range(payloads: DataFrame, ranges: DataFrame) -> DataFrame:
    """Drop responses outside their feed's range to avoid validating them. Expects one range per feed."""
    bounding_range = get_bounding_range(ranges)
    if bounding_range is None:
        return payloads.limit(0)
    return (
        filter_by_date_range(payloads, "requested_date", bounding_range)
        .join(ranges.select(*FEED_KEYS, "start_date", "end_date"), list(FEED_KEYS))
        .filter(F.col("requested_date").between(F.col("start_date"), F.col("end_date")))
    )


def _build_feed_day_status(payloads: DataFrame, **flags: DataFrame) -> DataFrame:
    """Return one row per feed day with its best attempt and a presence flag (true or null) per table."""
    attempts = select_best_attempts(validate_payloads(payloads))
    day_status = attempts.withColumn("raw_date", F.col("requested_date"))
    for name, days in flags.items():
        day_status = day_status.join(
            build_key_flags(days, FEED_DAY_KEYS, name), list(FEED_DAY_KEYS), "full"
        )
    return day_status


def _assign_outcomes(
    requested_days: DataFrame,
    skip: Column | None = None,
    stop_by: Sequence[str] | None = None,
) -> DataFrame:
    """Assign and materialize an ``outcome`` for feed days joined to :func:`_build_feed_day_status`.

    With ``stop_by``, days after the first failure in each range identified by those keys are dropped
    without being attempted. A range has one row per day, so its length bounds the window partition.
    """
    outcome = F.when(F.col("status") == STATUS_OK, DOWNLOADED).otherwise(FAILED)
    if skip is not None:
        outcome = F.when(skip, SKIPPED).otherwise(outcome)
    days = requested_days.withColumn("outcome", outcome)
    if stop_by:
        failed_day = F.when(F.col("outcome") == FAILED, F.col("raw_date"))
        days = days.withColumn(
            "stop", F.min(failed_day).over(Window.partitionBy(*stop_by))
        )
        days = days.filter(
            F.col("stop").isNull() | (F.col("raw_date") <= F.col("stop"))
        )
    return materialize(days)


def _execute_ingest(
    job_name: str,
    payloads: DataFrame,
    raw: RawZone,
    days: DataFrame,
    summary: DataFrame,
    failure_condition: Column,
) -> IngestResult:
    """Store the downloaded days, save a report of failed days, and count failures in the summary."""
    reason = F.coalesce("status", F.lit("no_payload")).alias("reason")
    failed_days = (
        days.filter(F.col("outcome") == FAILED)
        .select(*FEED_DAY_KEYS, reason)
        .distinct()
    )
    pending_count, reports, summary = run_concurrently(
        raw.spark,
        lambda: store_documents(payloads, raw, _build_manifest(days)).count(),
        lambda: raw.audit.save_reports(job_name, {"failed_days": failed_days}),
        lambda: materialize(summary),
    )
    failure_count = summary.filter(failure_condition).count()
    if failure_count:
        logger.warning(
            "%s: %d feeds or requests were not loaded in full", job_name, failure_count
        )
    return IngestResult(summary, reports["failed_days"], failure_count, pending_count)


def _build_manifest(days: DataFrame) -> DataFrame:
    """Build audit records for the downloaded days, deduplicated across overlapping ranges."""
    return build_raw_manifest(days.filter(F.col("outcome") == DOWNLOADED)).distinct()


def _validate_requests(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Flag requests as ``accepted`` if the feed is known and the date bounds are non-null and ordered."""
    is_accepted = F.col("accepted") & (F.col("start_date") <= F.col("end_date"))
    flagged_requests = salted_join(
        requests, build_key_flags(feeds, FEED_KEYS, "accepted"), FEED_KEYS, "left"
    )
    return materialize(
        flagged_requests.withColumn("accepted", is_accepted.eqNullSafe(True))
    )


def _summarise_requests(requests: DataFrame, days: DataFrame) -> DataFrame:
    status = (
        F.when(~F.col("accepted"), "rejected")
        .when(F.col(FAILED) > 0, FAILED)
        .otherwise(STATUS_OK)
    )
    return summarise_load(requests, days, ["request_id"]).select(
        "request_id", *FEED_KEYS, status.alias("status"), *OUTCOMES, "first_failure"
    )


def _append_to_journal(raw: RawZone, days: DataFrame) -> None:
    downloads = days.filter(F.col("outcome") == DOWNLOADED).select(
        *BACKFILL_JOURNAL.keys
    )
    raw.audit.append_new(BACKFILL_JOURNAL, downloads)
