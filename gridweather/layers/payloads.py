"""Validate fetched responses and convert them to documents for the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.functions.json_text import has_keys, is_array, is_json
from gridweather.functions.paths import document_name
from gridweather.operators.dedupe import dedupe
from gridweather.schemas import BALANCE_DATASET, CLIMATE_DATASET, FEED_KEYS

STATUS_OK = "ok"
REQUEST_KEY = (*FEED_KEYS, "requested_date")
DOWNLOAD_ORDER = ("downloaded_at", "payload_id")


def payload_status() -> Column:
    """Return 'ok' or the rejection reason. Only the body's top-level structure is validated."""
    dataset, body = F.col("dataset"), F.col("body")
    return (
        F.when(~dataset.isin(BALANCE_DATASET, CLIMATE_DATASET), "unsupported_dataset")
        .when(~is_json(body), "invalid_json")
        .when(
            (dataset == BALANCE_DATASET) & has_keys(body, "data", "included"), STATUS_OK
        )
        .when((dataset == CLIMATE_DATASET) & is_array(body), STATUS_OK)
        .otherwise("unexpected_structure")
    )


def document_text() -> Column:
    """Return the body to store, wrapping climate arrays so every document is a JSON object."""
    wrapped_body = F.concat(F.lit('{"data": '), F.col("body"), F.lit("}"))
    return F.when(F.col("dataset") == CLIMATE_DATASET, wrapped_body).otherwise(
        F.col("body")
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each response body with its ``status`` and stored size in bytes, ``content_length``.

    Downstream steps select what to store from these narrow rows, so bodies are not shuffled.
    """
    return payloads.select(
        "payload_id",
        *REQUEST_KEY,
        "downloaded_at",
        payload_status().alias("status"),
        F.octet_length(document_text()).cast("bigint").alias("content_length"),
    )


def select_best_attempts(validated: DataFrame) -> DataFrame:
    """Return the latest valid response per feed and day, falling back to the latest failure."""
    flagged = validated.withColumn("usable", F.col("status") == STATUS_OK)
    return dedupe(flagged, REQUEST_KEY, prefer=["usable", *DOWNLOAD_ORDER]).drop(
        "usable"
    )


def build_raw_manifest(attempts: DataFrame) -> DataFrame:
    """Return an audit record for each valid attempt from :func:`select_best_attempts`."""
    return attempts.filter(F.col("status") == STATUS_OK).select(
        *REQUEST_KEY,
        document_name(*map(F.col, REQUEST_KEY)).alias("source_file"),
        "payload_id",
        "downloaded_at",
        "content_length",
    )


def extract_usable_documents(payloads: DataFrame, dataset: str) -> DataFrame:
    """Return every valid response for a dataset as a document, including superseded responses."""
    valid_payloads = payloads.filter(
        (F.col("dataset") == dataset) & (payload_status() == STATUS_OK)
    )
    return valid_payloads.select(
        *REQUEST_KEY,
        *DOWNLOAD_ORDER,
        document_name(*map(F.col, REQUEST_KEY)).alias("source_file"),
        document_text().alias("document"),
    )
