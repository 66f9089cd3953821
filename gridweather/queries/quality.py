"""Data quality checks and audits. Unless noted otherwise, an empty result means the check passed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridweather.audits import bronze as bronze_audits
from gridweather.audits import changes, lineage
from gridweather.audits import mart as mart_audits
from gridweather.audits import silver as silver_audits
from gridweather.layers import gold, quality, silver
from gridweather.layers.datasets import BALANCE
from gridweather.layers.inventory import compute_lookback_windows
from gridweather.operators.reshape import union_with_label
from gridweather.periods import parse_date
from gridweather.queries.workspace import TODAY, query_bronze_tables, read_silver_tables
from gridweather.sources.snapshot import Snapshot


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per silver and mart check, for stored data and data rebuilt from bronze."""
    snapshot = Snapshot(spark, data_dir)
    rebuilt = quality.trial_silver(
        snapshot["bronze_balance"], snapshot["bronze_climate"]
    )
    reports = {
        state: quality.silver_report(tables).union(
            quality.mart_report(gold.build_daily_mart(tables))
        )
        for state, tables in {
            "stored": read_silver_tables(spark, data_dir),
            "rebuilt": rebuilt,
        }.items()
    }
    return union_with_label("data_state", reports)


def mart_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mart days with null, inconsistent or out-of-range measures."""
    return quality.mart_violations(
        gold.build_daily_mart(read_silver_tables(spark, data_dir))
    )


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace bronze rows with a missing ID or an unparseable date to their source files."""
    return query_bronze_tables(spark, data_dir, bronze_audits.null_key_rows)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate merge keys in the bronze tables."""
    return query_bronze_tables(spark, data_dir, bronze_audits.repeated_keys)


def incomplete_balance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List balance files with an unexpected row count."""
    return bronze_audits.incomplete_files(
        BALANCE, Snapshot(spark, data_dir)["bronze_balance"]
    )


def composite_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List published subtotals that differ from the sum of their technologies."""
    return bronze_audits.subtotal_differences(
        Snapshot(spark, data_dir)["bronze_balance"]
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact IDs without a dimension row and fact dates without a calendar row."""
    return silver_audits.orphan_keys(read_silver_tables(spark, data_dir))


def lineage_reconciliation(
    spark: SparkSession, data_dir: str, today: date | str = TODAY
) -> DataFrame:
    """Trace each feed day from raw to silver to find unmerged days and rows with no source file."""
    snapshot = Snapshot(spark, data_dir)
    return lineage.trace_feed_days(
        snapshot["raw_listing"],
        bronze=[snapshot["bronze_balance"], snapshot["bronze_climate"]],
        facts=[snapshot["silver_generation"], snapshot["silver_weather"]],
        windows=compute_lookback_windows(snapshot["feeds"], parse_date(today)),
    )


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List physically impossible readings that are included in the daily means."""
    return silver_audits.implausible_readings(
        Snapshot(spark, data_dir)["silver_weather"]
    )


def days_with_missing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List days whose generation totals are understated because a zone reported no data."""
    return mart_audits.find_missing_zones(
        Snapshot(spark, data_dir)["silver_generation"]
    )


def stuck_generation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods in which a technology's output stayed constant."""
    return mart_audits.find_stuck_values(Snapshot(spark, data_dir)["silver_generation"])


def misspelt_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wind and solar output that the mart misses due to misspelt technology names."""
    tables = read_silver_tables(spark, data_dir)
    return mart_audits.misspelt_technologies(tables.generation, tables.technologies)


def technology_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each technology's name and group with its validity period."""
    return changes.technology_history(Snapshot(spark, data_dir)["bronze_balance"])


def generation_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored generation fact table against a rebuild from bronze."""
    snapshot = Snapshot(spark, data_dir)
    rebuilt = silver.generation_fact(snapshot["bronze_balance"])
    return changes.diff_generation(snapshot["silver_generation"], rebuilt)


def balance_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List measurements that the publisher revised between downloads of the same day's data."""
    return changes.balance_revisions(Snapshot(spark, data_dir)["feed_payloads"])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of all arrival delays, flagging those beyond the lookback window."""
    return query_bronze_tables(spark, data_dir, bronze_audits.arrival_delays)


def weather_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first publishable and the final mean temperature for every day."""
    return changes.weather_restatements(Snapshot(spark, data_dir)["bronze_climate"])
