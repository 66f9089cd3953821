"""Raw zone ingestion and audit queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.audits import raw as audits
from gridweather.functions.times import utc_text
from gridweather.layers import inventory, payloads
from gridweather.layers.datasets import CLIMATE
from gridweather.periods import DateRange, parse_date
from gridweather.plans import ingest
from gridweather.plans.reading import scan_range
from gridweather.queries.workspace import TODAY, Workspace
from gridweather.sources.snapshot import Snapshot


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's validation status: 'ok' or the rejection reason."""
    validated = payloads.validate_payloads(Snapshot(spark, data_dir)["feed_payloads"])
    return validated.select("payload_id", *payloads.REQUEST_KEY, "status")


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's download failure rate and whether its configured lag is sufficient."""
    snapshot = Snapshot(spark, data_dir)
    return audits.feed_reliability(snapshot["feed_payloads"], snapshot["feeds"])


def land_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest valid payload for each feed day and return the manifest."""
    manifest = Workspace(spark, data_dir).land()
    return manifest.withColumn("downloaded_at", utc_text(F.col("downloaded_at")))


def ingest_one_day(
    spark: SparkSession, data_dir: str, day: date | str = "2025-01-01"
) -> DataFrame:
    """Ingest one day for every feed and report each file's status: created, replaced or failed."""
    return ingest.ingest_day(**_get_ingest_inputs(spark, data_dir), day=day).summary


def raw_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill requests and count downloaded, skipped and failed days per request."""
    requests = Snapshot(spark, data_dir)["backfill_requests"]
    result = ingest.backfill(**_get_ingest_inputs(spark, data_dir), requests=requests)
    return result.summary.drop("first_failure")


def backfill_failed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill requests and list the days to retry, with their failure reasons."""
    requests = Snapshot(spark, data_dir)["backfill_requests"]
    return ingest.backfill(
        **_get_ingest_inputs(spark, data_dir), requests=requests
    ).failed_days


def raw_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each backfill until its first failed day, resume it, and return counts for both runs."""
    inputs = _get_ingest_inputs(spark, data_dir)
    requests = Snapshot(spark, data_dir)["backfill_requests"]
    first_run = ingest.backfill(**inputs, requests=requests, fail_fast=True).summary
    resumed_run = ingest.resume_backfill(**inputs, requests=requests).summary
    return (
        first_run.filter(F.col("status") != "rejected")
        .select(
            "request_id",
            F.col("first_failure").alias("stopped_on"),
            *(F.col(c).alias(f"first_{c}") for c in ("skipped", "downloaded")),
        )
        .join(
            resumed_run.select(
                "request_id",
                *(
                    F.col(c).alias(f"restart_{c}")
                    for c in ("skipped", "downloaded", "failed")
                ),
            ),
            "request_id",
        )
    )


def raw_catch_up(
    spark: SparkSession, data_dir: str, today: date | str = TODAY
) -> DataFrame:
    """Incrementally ingest the days published since each feed's high-water mark."""
    return ingest.catch_up(**_get_ingest_inputs(spark, data_dir), today=today).summary


def raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files in the raw zone, flagging each feed's latest day."""
    return inventory.build_raw_inventory(Snapshot(spark, data_dir)["raw_listing"])


def pending_ranges(
    spark: SparkSession, data_dir: str, today: date | str = TODAY
) -> DataFrame:
    """Return each feed's high-water mark and pending catch-up range without writing any data."""
    snapshot = Snapshot(spark, data_dir)
    data_files = inventory.select_data_files(snapshot["raw_listing"])
    high_water_marks = inventory.get_high_water_marks(data_files, snapshot["feeds"])
    return inventory.compute_pending_ranges(high_water_marks, parse_date(today))


def missing_raw_days(
    spark: SparkSession, data_dir: str, today: date | str = TODAY
) -> DataFrame:
    """List the published days missing from each feed, classified as gaps or still pending."""
    snapshot = Snapshot(spark, data_dir)
    data_files = inventory.select_data_files(snapshot["raw_listing"])
    return inventory.missing_days(data_files, snapshot["feeds"], parse_date(today))


def sidecar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day partitions whose data file or sidecar is missing, empty or inconsistent."""
    return audits.find_sidecar_mismatches(Snapshot(spark, data_dir)["raw_listing"])


def infer_day_schema(
    spark: SparkSession, data_dir: str, day: date | str = "2025-01-02"
) -> DataFrame:
    """Report the fields and value types found in one day's raw documents."""
    workspace = Workspace(spark, data_dir)
    workspace.land()
    return audits.profile_field_types(workspace.raw.scan(within=DateRange.day(day)))


def sample_schema_losses(
    spark: SparkSession, data_dir: str, sample_day: date | str = "2024-12-30"
) -> DataFrame:
    """Count the climate values that a schema inferred from one sample day would drop."""
    workspace = Workspace(spark, data_dir)
    workspace.land(CLIMATE)
    sample = workspace.raw.scan(CLIMATE.name, DateRange.day(sample_day))
    return audits.measure_sample_schema_loss(sample, workspace.raw.scan(CLIMATE.name))


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | str = "2024-12-27",
    end: date | str = "2025-01-07",
) -> DataFrame:
    """Report whether a document exists, and its row count, for each feed and day in a range."""
    date_range = DateRange(start, end)
    workspace = Workspace(spark, data_dir)
    workspace.land()
    return scan_range(workspace.raw, workspace.snapshot["feeds"], date_range)


def _get_ingest_inputs(spark: SparkSession, data_dir: str) -> dict:
    workspace = Workspace(spark, data_dir)
    return {
        "payloads": workspace.snapshot["feed_payloads"],
        "raw": workspace.raw,
        "feeds": workspace.snapshot["feeds"],
        "listing": workspace.snapshot["raw_listing"],
    }
