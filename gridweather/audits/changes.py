"""Audits of how data changed after it was first published or stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.functions.parsing import decimal_reading
from gridweather.functions.times import utc_date
from gridweather.layers.bronze import flatten_balance
from gridweather.layers.datasets import BALANCE, CLIMATE
from gridweather.layers.payloads import DOWNLOAD_ORDER, extract_usable_documents
from gridweather.layers.silver import (
    DEDUP_ORDER,
    STATION_DAY_KEY,
    TECHNOLOGY_ATTRIBUTES,
    TECHNOLOGY_DAY_KEY,
    stage_climate_records,
    stage_generation_records,
)
from gridweather.operators.dedupe import dedupe
from gridweather.operators.reshape import explode_matching_records
from gridweather.operators.runs import build_scd2_history
from gridweather.operators.sequences import with_lag
from gridweather.runtime import materialize


def diff_generation(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare two versions of the generation fact table on the dates present in both.

    ``kind`` is 'only_stored', 'only_rebuilt' or 'changed'; unchanged rows are omitted.
    """
    columns = ["fecha", "tecnologia_id", "generacion_mwh"]
    rebuilt = materialize(rebuilt.select(*columns))
    common_dates = (
        stored.select("fecha")
        .distinct()
        .join(rebuilt.select("fecha").distinct(), "fecha")
    )
    combined = stored.select(*columns, F.lit(False).alias("is_new")).union(
        rebuilt.withColumn("is_new", F.lit(True))
    )
    # One row per date is safe to broadcast, and the semi join drops other dates before the shuffle.
    overlapping_rows = combined.join(F.broadcast(common_dates), "fecha", "left_semi")
    changes = _diff_by_key(
        overlapping_rows, columns[:2], "generacion_mwh", ("only_rebuilt", "only_stored")
    )
    return changes.select(
        *columns[:2],
        "kind",
        F.col("old_value").alias("stored_mwh"),
        F.col("new_value").alias("rebuilt_mwh"),
        (F.col("new_value") - F.col("old_value")).alias("delta_mwh"),
    )


def balance_revisions(payloads: DataFrame) -> DataFrame:
    """Return measurements 'added', 'removed' or 'changed' between successive downloads of a day."""
    request_keys = ["source", "requested_date"]
    downloads = extract_usable_documents(payloads, BALANCE.name).select(
        *request_keys, *DOWNLOAD_ORDER
    )
    download_pairs = with_lag(
        downloads, request_keys, DOWNLOAD_ORDER, "payload_id", "previous_payload_id"
    )
    pair_keys = ["payload_id", "previous_payload_id"]
    has_previous = F.col("previous_payload_id").isNotNull()
    versions = explode_matching_records(
        download_pairs,
        [*pair_keys, *request_keys],
        [
            (has_previous, {"document_id": F.col("payload_id"), "is_new": F.lit(True)}),
            (
                has_previous,
                {"document_id": F.col("previous_payload_id"), "is_new": F.lit(False)},
            ),
        ],
    )
    # Only flatten payload bodies for days that were downloaded more than once.
    bodies = payloads.filter(F.col("dataset") == BALANCE.name).select(
        F.col("payload_id").alias("document_id"), F.col("body").alias("document")
    )
    documents = bodies.join(versions.hint("shuffle_hash"), "document_id")
    measurements = flatten_balance(
        documents, keep=[*pair_keys, *request_keys, "is_new"]
    )
    measurement_keys = [*pair_keys, *request_keys, "technology_id", "datetime"]
    return _diff_by_key(
        measurements,
        measurement_keys,
        "value",
        ("added", "removed"),
        position=F.col("row_id"),
    )


def technology_history(balance: DataFrame) -> DataFrame:
    """Build an SCD2 history of each technology's name and group; ``valid_to`` is exclusive.

    The mart applies the current name and group to all past days, so each change restates it.
    """
    staged = stage_generation_records(balance).dropna(subset=TECHNOLOGY_DAY_KEY)
    deduplicated = dedupe(staged, TECHNOLOGY_DAY_KEY, DEDUP_ORDER)
    return build_scd2_history(
        deduplicated, "tecnologia_id", list(TECHNOLOGY_ATTRIBUTES)
    )


def weather_restatements(
    climate: DataFrame, lag_days: int = CLIMATE.default_lag_days
) -> DataFrame:
    """Compare each day's mean temperature before and after including late-arriving records."""
    staged = stage_climate_records(climate)
    is_on_time = F.date_diff(utc_date(F.col("loaded_at")), "fecha") <= lag_days
    sort_key = F.struct(*DEDUP_ORDER)
    temperature_column = "temperatura_media_c"
    station_days = (
        staged.dropna(subset=STATION_DAY_KEY)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.bool_or(is_on_time).alias("came_on_time"),
            decimal_reading(
                F.max_by(temperature_column, F.when(is_on_time, sort_key))
            ).alias("first"),
            decimal_reading(F.max_by(temperature_column, sort_key)).alias("final"),
        )
    )
    has_on_time_record = F.col("came_on_time")
    initial_value = F.col("first")
    final_value = F.col("final")
    return station_days.groupBy("fecha").agg(
        F.count_if(has_on_time_record).alias("first_stations"),
        F.count("*").alias("final_stations"),
        F.count_if(has_on_time_record & ~initial_value.eqNullSafe(final_value)).alias(
            "corrected_stations"
        ),
        F.avg(initial_value).alias("first_mean_c"),
        F.avg(final_value).alias("final_mean_c"),
    )


def _diff_by_key(
    df: DataFrame,
    keys: list[str],
    value_column: str,
    unmatched_labels: tuple[str, str],
    position: Column | None = None,
) -> DataFrame:
    """Diff old and new rows per key in one shuffle, using each side's highest ``position``.

    ``unmatched_labels`` gives the ``kind`` for new-only keys and old-only keys, in that order.
    """
    position = F.lit(0) if position is None else position
    old_position = F.when(~F.col("is_new"), position)
    new_position = F.when(F.col("is_new"), position)
    old_value = F.max_by(value_column, old_position)
    new_value = F.max_by(value_column, new_position)
    change_type = (
        F.when(F.count(old_position) == 0, unmatched_labels[0])
        .when(F.count(new_position) == 0, unmatched_labels[1])
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    return (
        df.groupBy(*keys)
        .agg(
            change_type.alias("kind"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(F.col("kind").isNotNull())
    )
