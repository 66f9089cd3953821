"""Validate streaming payloads and land them in the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridweather.layers.payloads import (
    DOWNLOAD_ORDER,
    STATUS_OK,
    REQUEST_KEY,
    select_best_attempts,
    build_raw_manifest,
    validate_payloads,
)
from gridweather.operators.dedupe import dedupe
from gridweather.plans.ingest import store_documents
from gridweather.runtime import run_concurrently, materialize
from gridweather.schemas import FEED_KEYS
from gridweather.sources.raw_zone import MANIFEST, PAYLOAD_LOG, RawZone
from gridweather.sources.warehouse import collect_affected_days
from gridweather.streaming.inbox import start_foreach_batch


def start_raw_landing(
    payloads: DataFrame, raw: RawZone, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Log every payload with its status and store the latest valid one for each feed day."""

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = materialize(validate_payloads(batch_df))
        manifest_df = materialize(
            _drop_stale_arrivals(
                build_raw_manifest(select_best_attempts(validated_df)), raw
            )
        )
        run_concurrently(
            raw.spark,
            lambda: raw.audit.append_new(PAYLOAD_LOG, validated_df),
            lambda: store_documents(batch_df, raw, manifest_df),
        )

    return start_foreach_batch(payloads, process_batch, checkpoint, every)


def get_rejected_payloads(raw: RawZone) -> DataFrame:
    """Return the logged payloads that failed validation; ``status`` gives the reason."""
    return (
        raw.audit.read(PAYLOAD_LOG)
        .filter(F.col("status") != STATUS_OK)
        .drop("content_length")
    )


def get_feed_progress(raw: RawZone) -> DataFrame:
    """Return payload, rejection and storage metrics for each feed as of the latest batch."""
    payload_stats = (
        raw.audit.read(PAYLOAD_LOG)
        .groupBy(*FEED_KEYS)
        .agg(
            F.count("*").alias("payloads"),
            F.count_if(F.col("status") != STATUS_OK).alias("rejected"),
        )
    )
    storage_stats = (
        raw.audit.read(MANIFEST)
        .groupBy(*FEED_KEYS)
        .agg(
            F.count("*").alias("days_stored"),
            F.sum("content_length").alias("stored_bytes"),
            F.max("requested_date").alias("latest_day"),
        )
    )
    return payload_stats.join(storage_stats, list(FEED_KEYS), "left").fillna(
        0, ["days_stored", "stored_bytes"]
    )


def _drop_stale_arrivals(incoming_df: DataFrame, raw: RawZone) -> DataFrame:
    """Drop incoming rows older than the stored document. Ties are kept and written again."""
    if not raw.audit.exists(MANIFEST):
        return incoming_df
    existing_df = raw.audit.read_days(
        MANIFEST, collect_affected_days(MANIFEST, incoming_df)
    )
    combined_df = incoming_df.withColumn("arrived", F.lit(True)).unionByName(
        existing_df.withColumn("arrived", F.lit(False))
    )
    return (
        dedupe(combined_df, REQUEST_KEY, [*DOWNLOAD_ORDER, "arrived"])
        .filter("arrived")
        .drop("arrived")
    )
