"""Audits of the raw zone: feed reliability, sidecar consistency and field profiling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.functions.json_text import is_json, is_object
from gridweather.functions.paths import DATA_FILE, SIDECAR_FILE
from gridweather.functions.times import utc_date
from gridweather.layers.bronze import explode_climate_fields
from gridweather.layers.inventory import select_day_partition_files
from gridweather.layers.payloads import STATUS_OK, REQUEST_KEY, validate_payloads
from gridweather.operators.reshape import explode_matching_records
from gridweather.runtime import materialize, session_setting
from gridweather.schemas import FEED_KEYS, FEED_DAY_KEYS, SIDECAR

# Covers the nesting depth of both feeds. Any further passes process only the deeper subtrees.
_LEVELS_PER_PASS = 10


def feed_reliability(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count each feed's failed downloads and the days whose first valid payload arrived late."""
    is_usable = F.col("status") == STATUS_OK
    delay_days = F.date_diff(utc_date(F.col("downloaded_at")), "requested_date")
    daily_stats_df = (
        validate_payloads(payloads)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_usable).alias("failed_attempts"),
            F.min(F.when(is_usable, delay_days)).alias("wait"),
        )
    )
    attempt_columns = ["attempts", "failed_attempts"]
    return (
        feeds.join(daily_stats_df, list(FEED_KEYS), "left")
        .groupBy(*FEED_KEYS, "lag_days")
        .agg(
            F.count("requested_date").alias("requested_days"),
            *(F.sum(name).alias(name) for name in attempt_columns),
            F.count("wait").alias("usable_days"),
            F.count_if(F.col("wait") > F.col("lag_days")).alias("late_days"),
            F.max("wait").alias("longest_wait_days"),
        )
        .fillna(0, attempt_columns)
    )


def find_sidecar_mismatches(listing: DataFrame) -> DataFrame:
    """Find day partitions whose data file and sidecar are inconsistent, one row per problem."""
    files_df = select_day_partition_files(listing).filter(
        F.col("file_name").isin(DATA_FILE, SIDECAR_FILE)
    )
    files_df = files_df.withColumn("claim", F.from_json("sidecar", SIDECAR))
    is_sidecar = F.col("file_name") == SIDECAR_FILE
    sidecar_text = F.col("sidecar")
    matches_partition = (
        F.col("claim.source").eqNullSafe(F.col("source"))
        & F.col("claim.dataset").eqNullSafe(F.col("dataset"))
        & F.col("claim.requested_date").eqNullSafe(F.col("raw_date").cast("string"))
    )
    partitions_df = files_df.groupBy(
        F.substring_index("path", "/", 5).alias("folder"), *FEED_DAY_KEYS
    ).agg(
        F.max(F.when(~is_sidecar, F.col("size_bytes"))).alias("size"),
        F.max(
            F.when(is_sidecar, is_json(sidecar_text) & is_object(sidecar_text))
        ).alias("readable"),
        F.max(F.when(is_sidecar, matches_partition)).alias("names_folder"),
        F.max(F.when(is_sidecar, F.col("claim.content_length"))).alias("claimed_size"),
    )
    size = F.col("size")
    is_readable = F.col("readable")
    problem_conditions = {
        "missing_sidecar": is_readable.isNull(),
        "missing_data": size.isNull(),
        "empty_data": size == 0,
        "unreadable_sidecar": ~is_readable,
        "wrong_key": is_readable & ~F.col("names_folder"),
        "wrong_length": is_readable
        & size.isNotNull()
        & ~size.eqNullSafe(F.col("claimed_size")),
    }
    checks = [
        (condition, {"problem": F.lit(name)})
        for name, condition in problem_conditions.items()
    ]
    mismatches_df = explode_matching_records(
        partitions_df, ["folder", *FEED_DAY_KEYS], checks
    )
    return mismatches_df.select("folder", "problem", *FEED_DAY_KEYS)


def profile_field_types(documents: DataFrame) -> DataFrame:
    """Report the type and value count of every populated JSON path in each dataset.

    Paths look like ``included[].attributes.title``. A path with mixed types is reported as
    'string', matching Spark's schema inference. For duplicate object keys, the last value is used.
    """
    nested_df = documents.selectExpr(
        "dataset", "'' AS path", "document AS json", "1L AS value_count"
    )
    leaf_dfs = []
    with session_setting(
        documents.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        while not leaf_dfs or not nested_df.isEmpty():
            flattened_df = materialize(_flatten_json_levels(nested_df))
            leaf_dfs.append(flattened_df.filter(F.col("json").isNull()))
            nested_df = flattened_df.filter(~F.col("json").isin("{}", "[]"))
    uniform_type = F.when(
        F.min("value_type") == F.max("value_type"), F.min("value_type")
    )
    return (
        reduce(DataFrame.union, leaf_dfs)
        .groupBy("dataset", F.regexp_replace("path", r"\A\.", "").alias("field_path"))
        .agg(
            uniform_type.otherwise("string").alias("value_type"),
            F.sum("value_count").alias("value_count"),
        )
    )


def measure_sample_schema_loss(sample: DataFrame, history: DataFrame) -> DataFrame:
    """Count the values lost per climate field if ``history`` is read with the sample's schema."""
    sample_fields_df = (
        explode_climate_fields(sample)
        .select("field_name", F.lit(True).alias("in_sample"))
        .distinct()
    )
    populated_date = F.when(F.col("value").isNotNull(), F.col("raw_date"))
    field_stats_df = (
        explode_climate_fields(history, keep=["raw_date"])
        .groupBy("field_name")
        .agg(
            F.count("value").alias("value_count"),
            F.min(populated_date).alias("first_day"),
            F.max(populated_date).alias("last_day"),
        )
    )
    in_sample = F.col("in_sample").isNotNull()
    return field_stats_df.join(sample_fields_df, "field_name", "left").select(
        "field_name",
        in_sample.alias("in_sample"),
        "value_count",
        "first_day",
        "last_day",
        F.when(in_sample, 0).otherwise(F.col("value_count")).alias("lost_values"),
    )


def _flatten_json_levels(nested_df: DataFrame) -> DataFrame:
    """Flatten up to ``_LEVELS_PER_PASS`` levels and count the values by path and type.

    Values that are still nested keep their text in ``json``.
    """
    nodes_df = nested_df.select(
        "dataset", "value_count", "path", F.parse_json("json").alias("node")
    )
    path_segment = F.when(
        F.col("pos").isNotNull(), F.coalesce(F.concat(F.lit("."), "key"), F.lit("[]"))
    )
    for _ in range(_LEVELS_PER_PASS):
        children_df = nested_df.sparkSession.tvf.variant_explode_outer(
            F.col("node").outer()
        )
        nodes_df = nodes_df.lateralJoin(children_df).select(
            "dataset",
            "value_count",
            F.concat_ws("", "path", path_segment).alias("path"),
            F.coalesce("value", "node").alias("node"),
        )
    first_char = F.left("json", F.lit(1))
    value_type = (
        F.when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    nested_json = F.when(first_char.isin("{", "["), F.col("json"))
    return (
        nodes_df.filter(~F.is_variant_null("node"))
        .withColumn("json", F.to_json("node"))
        .groupBy(
            "dataset", "path", value_type.alias("value_type"), nested_json.alias("json")
        )
        .agg(F.sum("value_count").alias("value_count"))
    )
