"""Audits for silver data issues that pass validation but distort the mart's aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.functions.paths import extract_zone_id
from gridweather.layers.gold import SOLAR, WIND
from gridweather.operators.runs import summarise_consecutive_runs


def find_missing_zones(generation: DataFrame) -> DataFrame:
    """Find days whose generation totals are missing a zone that reported both earlier and later."""
    next_report_date = F.lead("fecha").over(
        Window.partitionBy("zone_id").orderBy("fecha")
    )
    dates_until_next_report = F.sequence(
        "reported_on", F.coalesce(F.date_sub("next", 1), "reported_on")
    )
    has_report = F.col("fecha") == F.col("reported_on")
    return (
        generation.select(extract_zone_id(), "fecha")
        .distinct()
        .select(F.col("fecha").alias("reported_on"), next_report_date.alias("next"))
        .withColumn("fecha", F.explode(dates_until_next_report))
        .groupBy("fecha")
        .agg(
            F.count_if(has_report).alias("reporting_zones"),
            F.count_if(~has_report).alias("missing_zones"),
        )
        .filter(F.col("missing_zones") > 0)
    )


def find_stuck_values(generation: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days on which a technology reported identical output.

    Zero output is excluded because a plant that is shut down legitimately reports 0 every day.
    """
    nonzero_df = generation.filter(F.col("generacion_mwh") != 0)
    return summarise_consecutive_runs(
        nonzero_df, "tecnologia_id", same=["generacion_mwh"], min_days=min_days
    )


def misspelt_technologies(generation: DataFrame, technologies: DataFrame) -> DataFrame:
    """Find generation excluded from the mart's wind and solar columns by a misspelt name.

    Those columns require an exact name match. The names reported here differ only in case,
    accents or leading and trailing spaces.
    """
    name = F.col("tecnologia_nombre")
    collated_name = F.collate(F.trim(name), "UNICODE_CI_AI")
    expected_name = F.when(collated_name == WIND, WIND).when(
        collated_name == SOLAR, SOLAR
    )
    names_df = technologies.select(
        "tecnologia_id", name, expected_name.alias("expected_name")
    )
    totals_df = generation.groupBy("tecnologia_id").agg(
        F.count("*").alias("dias"), F.sum("generacion_mwh").alias("missed_mwh")
    )
    return names_df.filter(name != F.col("expected_name")).join(
        totals_df, "tecnologia_id"
    )
