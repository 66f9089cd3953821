"""Tests for what the ingest jobs write, skip and report. Malformed response bodies are synthetic."""

import json
from unittest.mock import Mock

import pytest

from gridweather import schemas
from gridweather.errors import InvalidArgument, LoadFailed
from gridweather.layers.inventory import missing_days
from gridweather.plans import ingest
from gridweather.schemas import CLIMATE_DATASET
from gridweather.sources.raw_zone import MANIFEST, RawZone
from tests.building import (
    make_climate_payload,
    day,
    feeds,
    get_file_mtimes,
    make_df,
    payloads,
)
from tests.comparing import collect_sorted_rows

SUMMARY_COLUMNS = ("request_id", "status", "downloaded", "skipped", "failed")


@pytest.fixture
def climate_feed(spark):
    return feeds(spark, "z1", bootstrap=day(1)).filter(f"dataset = '{CLIMATE_DATASET}'")


@pytest.fixture
def fetched(spark):
    """Return payloads for days 1 to 5, with day 3 malformed and day 5 missing."""
    bodies = {1: '["new"]', 2: '["new"]', 3: "<html>", 4: '["new"]'}
    return payloads(
        spark, *(make_climate_payload(n, body=body) for n, body in bodies.items())
    )


@pytest.fixture
def store_old(spark, raw):
    def store(*day_numbers):
        old_payloads = [
            make_climate_payload(n, body='["old"]', payload_id=100 + n)
            for n in day_numbers
        ]
        ingest.land_raw(payloads(spark, *old_payloads), raw)

    return store


def read_stored_documents(raw):
    """Return stored content keyed by day of month, asserting that the manifest has the same dates."""
    documents = collect_sorted_rows(raw.scan(), "raw_date", "document")
    assert collect_sorted_rows(raw.audit.read(MANIFEST), "requested_date") == [
        row[:1] for row in documents
    ]
    return {raw_date.day: json.loads(text)["data"][0] for raw_date, text in documents}


def requests(spark, *ranges):
    rows = [
        (request_id, "z1", CLIMATE_DATASET, *fields)
        for request_id, fields in enumerate(ranges, start=1)
    ]
    return make_df(spark, schemas.BACKFILL_REQUESTS, rows)


@pytest.mark.parametrize(
    "number, outcome, stored",
    [
        (1, "replaced", {1: "new", 3: "old"}),
        (2, "created", {1: "old", 2: "new", 3: "old"}),
        (3, "failed", {1: "old", 3: "old"}),
    ],
)
def test_ingest_day_outcomes(
    raw, climate_feed, fetched, store_old, number, outcome, stored
):
    store_old(1, 3)

    result = ingest.ingest_day(fetched, raw, climate_feed, str(day(number)))

    assert collect_sorted_rows(result.summary, "outcome") == [(outcome,)]
    assert result.ok == (outcome != "failed")
    assert read_stored_documents(raw) == stored


def test_ingest_day_rejects_invalid_date_before_writing(raw, climate_feed, fetched):
    with pytest.raises(InvalidArgument):
        ingest.ingest_day(fetched, raw, climate_feed, "2024-02-30")

    assert not get_file_mtimes(raw.root.path)


def test_backfill_skips_existing_days_and_continues_after_failures(
    spark, raw, climate_feed, fetched, store_old
):
    store_old(1, 2)
    requests_df = requests(
        spark,
        (day(1), day(5), None),
        (day(2), day(2), True),
        (day(2), day(1), True),
        (None, day(1), True),
    )

    result = ingest.backfill(fetched, raw, climate_feed, requests_df)

    assert collect_sorted_rows(result.summary, *SUMMARY_COLUMNS) == [
        (1, "failed", 1, 2, 2),
        (2, "ok", 1, 0, 0),
        (3, "rejected", 0, 0, 0),
        (4, "rejected", 0, 0, 0),
    ]
    assert read_stored_documents(raw) == {1: "old", 2: "new", 4: "new"}
    assert collect_sorted_rows(result.failed_days, "raw_date", "reason") == [
        (day(3), "invalid_json"),
        (day(5), "no_payload"),
    ]
    with pytest.raises(LoadFailed, match="3 feeds or requests"):
        result.raise_for_failures()


def test_interrupted_backfill_resumes_without_rewriting_days(
    spark, raw, climate_feed, fetched
):
    requests_df = requests(spark, (day(1), day(4), True))

    interrupted = ingest.backfill(
        fetched, raw, climate_feed, requests_df, fail_fast=True
    )

    assert collect_sorted_rows(interrupted.summary, "first_failure", "downloaded") == [
        (day(3), 2)
    ]
    assert list(read_stored_documents(raw)) == [1, 2]

    mtimes_before = get_file_mtimes(raw.root.path, "z1/**/*")
    resumed = ingest.resume_backfill(
        fetched, RawZone(spark, raw.root.path), climate_feed, requests_df
    )

    assert collect_sorted_rows(resumed.summary, *SUMMARY_COLUMNS) == [
        (1, "failed", 1, 2, 1)
    ]
    assert list(read_stored_documents(raw)) == [1, 2, 4]
    assert mtimes_before.items() < get_file_mtimes(raw.root.path, "z1/**/*").items()


def test_resumed_backfill_skips_existing_day_missing_from_listing(
    spark, raw, climate_feed, fetched, store_old
):
    store_old(3)
    requests_df = requests(spark, (day(3), day(4), None))
    listing = make_df(spark, schemas.RAW_LISTING, [])

    resumed = ingest.resume_backfill(
        fetched, raw, climate_feed, requests_df, listing=listing
    )

    assert collect_sorted_rows(resumed.summary, *SUMMARY_COLUMNS) == [
        (1, "ok", 1, 1, 0)
    ]


def test_catch_up_respects_lag_and_does_not_backfill_gaps(raw, climate_feed, fetched):
    def run_catch_up(run_day):
        result = ingest.catch_up(fetched, raw, climate_feed, day(run_day))
        return (
            result.ok,
            *result.summary.select("status", "downloaded", "latest_after").first(),
        )

    assert run_catch_up(4) == (True, "ok", 1, day(1))
    assert run_catch_up(7) == (False, "failed", 2, day(4))
    assert run_catch_up(7) == (True, "up_to_date", 0, day(4))
    assert list(read_stored_documents(raw)) == [1, 2, 4]
    missing = missing_days(raw.scan(), climate_feed, day(8))
    assert collect_sorted_rows(missing, "missing_date", "kind") == [
        (day(3), "hole"),
        (day(5), "pending"),
    ]


def test_catch_up_recovers_when_only_last_day_was_written(
    monkeypatch, raw, climate_feed, fetched
):
    original_write = raw.write

    def failing_write(documents):
        original_write(documents.filter(documents.raw_date == day(4)))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(raw, "write", failing_write)
        ingest.catch_up(fetched, raw, climate_feed, day(7))

    assert ingest.catch_up(fetched, raw, climate_feed, day(7)).ok
    assert list(read_stored_documents(raw)) == [1, 2, 4]


@pytest.mark.parametrize("written", [False, True])
def test_interrupted_overwrite_stays_pending_until_file_and_manifest_match(
    monkeypatch, raw, climate_feed, fetched, store_old, written
):
    store_old(1)
    original_write = raw.write

    def failing_write(documents):
        original_write(documents.limit(int(written)))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(raw, "write", failing_write)
        ingest.ingest_day(fetched, raw, climate_feed, day(1))

    with pytest.raises(LoadFailed, match="1 documents of a stopped job"):
        ingest.catch_up(
            fetched.limit(0), raw, climate_feed, day(4)
        ).raise_for_failures()
    assert collect_sorted_rows(raw.audit.read(MANIFEST), "payload_id") == [(101,)]

    assert ingest.catch_up(fetched, raw, climate_feed, day(4)).ok
    assert collect_sorted_rows(raw.audit.read(MANIFEST), "payload_id") == [(1,)]
    assert read_stored_documents(raw) == {1: "new"}


def test_stalled_feed_does_not_widen_validation_range_of_other_feeds(
    spark, monkeypatch, raw, store_old
):
    store_old(3)
    responses = (
        make_climate_payload(n, source=zone)
        for zone in ("z1", "stalled")
        for n in range(1, 6)
    )
    validate_spy = Mock(wraps=ingest.validate_payloads)
    monkeypatch.setattr(ingest, "validate_payloads", validate_spy)
    feeds_df = feeds(spark, "z1", "stalled", bootstrap=day(2))

    ingest.catch_up(payloads(spark, *responses), raw, feeds_df, day(7))

    assert collect_sorted_rows(
        *validate_spy.call_args.args, "source", "requested_date"
    ) == [
        *(("stalled", day(day_number)) for day_number in (2, 3, 4)),
        ("z1", day(4)),
    ]


def test_fail_fast_catch_up_leaves_no_gaps(raw, climate_feed, fetched):
    ingest.catch_up(fetched, raw, climate_feed, day(8), fail_fast=True)

    assert list(read_stored_documents(raw)) == [1, 2]


def test_misconfigured_feed_fails_without_blocking_other_feeds(
    spark, raw, climate_feed, fetched
):
    result = ingest.catch_up(
        fetched, raw, climate_feed.union(feeds(spark, "new")), day(4)
    )

    assert result.failures == 2
    assert list(read_stored_documents(raw)) == [1]
