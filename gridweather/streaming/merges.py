"""Streaming upserts into bronze, silver and gold tables.

Each stored row includes the ordering columns used for deduplication, so the tables are the only
state. Late data is never dropped for being late, and a late or duplicate row cannot overwrite a
higher-ranked one. These tables are stored alongside the batch tables, which lack those columns.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridweather.functions.parsing import written_date
from gridweather.layers import gold, silver
from gridweather.layers.bronze import flatten_balance
from gridweather.layers.payloads import DOWNLOAD_ORDER, extract_usable_documents
from gridweather.operators.columns import conform_to_schema
from gridweather.operators.dedupe import dedupe_with_earliest
from gridweather.operators.ranges import DateSet
from gridweather.runtime import run_concurrently, materialize
from gridweather.schemas import BALANCE_DATASET, BRONZE_BALANCE, BRONZE_CLIMATE
from gridweather.sources import tables
from gridweather.sources.tables import Table
from gridweather.sources.warehouse import Warehouse, collect_affected_days
from gridweather.streaming.inbox import start_foreach_batch

LIVE_BALANCE = replace(tables.BRONZE_BALANCE, folder="live/balance_electrico")
LIVE_WEATHER = replace(tables.WEATHER, folder="live/fct_climatologia_diaria")
QUARANTINE = Table(
    "quarantine",
    "live/climatologia_cuarentena",
    ("row_id", "source_file"),
    date_column="loaded_at",
)

LIVE_MART = replace(tables.MART, folder="live/mart_energia_clima_diario")
_MART_GENERATION = replace(
    tables.GENERATION, folder="live/mart_generacion", preserve=()
)
_MART_WEATHER = replace(tables.WEATHER, folder="live/mart_climatologia", preserve=())


def start_balance_bronze(
    payloads: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Flatten valid balance payloads into ``LIVE_BALANCE``, keeping the latest download per key."""
    documents = extract_usable_documents(payloads, BALANCE_DATASET)
    flattened_df = flatten_balance(documents, keep=["source_file", *DOWNLOAD_ORDER])

    def process_batch(batch_df: DataFrame) -> None:
        _upsert_by_rank(
            warehouse, LIVE_BALANCE, materialize(batch_df), [*DOWNLOAD_ORDER, "row_id"]
        )

    bronze_df = flattened_df.withColumn("loaded_at", F.col("downloaded_at"))
    return start_foreach_batch(bronze_df, process_batch, checkpoint, every)


def start_climate_silver(
    climate: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Cast and upsert station records into ``LIVE_WEATHER``; null-key rows go to ``QUARANTINE``."""

    def process_batch(batch_df: DataFrame) -> None:
        day = written_date(F.col("fecha"))
        has_key = F.col("indicativo").isNotNull() & day.isNotNull()
        # Find both the affected days and the null-key records in a single pass.
        summary_columns = F.when(has_key, day).alias("fecha"), F.when(
            ~has_key, F.struct("*")
        ).alias("keyless")
        summary_df = materialize(batch_df.select(*summary_columns).distinct())
        days = collect_affected_days(LIVE_WEATHER, summary_df) - {None}
        null_key_df = summary_df.filter(F.col("keyless").isNotNull()).select(
            "keyless.*"
        )
        staged_df = silver.stage_climate_records(batch_df.filter(has_key))
        readings = staged_df.drop(*silver.STATION_ATTRIBUTES)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_new(QUARANTINE, null_key_df),
            lambda: _upsert_by_rank(
                warehouse, LIVE_WEATHER, readings, silver.DEDUP_ORDER, days
            ),
        )

    return start_foreach_batch(climate, process_batch, checkpoint, every)


def start_daily_mart(
    balance: DataFrame,
    climate: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``LIVE_MART`` from both bronze streams.

    A day is published once both feeds have data for it, and is recomputed from its deduplicated rows
    whenever either feed updates it. The streams run as one query, so the mart has a single writer.
    """

    def pack_as_struct(
        table: Table, staged_df: DataFrame, value_columns: Iterable[str]
    ) -> DataFrame:
        row_struct = F.struct(*table.keys, *silver.DEDUP_ORDER, *value_columns)
        return staged_df.dropna(subset=table.keys).select(row_struct.alias(table.name))

    # Input streams may omit bronze columns that the mart does not use.
    balance = conform_to_schema(balance, BRONZE_BALANCE)
    climate = conform_to_schema(climate, BRONZE_CLIMATE)
    energy_columns = ["generacion_mwh", "tecnologia_nombre", "grupo_energia_id"]
    generation = pack_as_struct(
        _MART_GENERATION, silver.stage_generation_records(balance), energy_columns
    )
    weather_columns = gold.WEATHER_MEANS.values()
    weather = pack_as_struct(
        _MART_WEATHER, silver.stage_climate_records(climate), weather_columns
    )

    def process_batch(batch_df: DataFrame) -> None:
        def upsert_table(table: Table) -> DateSet:
            updates_df = batch_df.filter(F.col(table.name).isNotNull()).select(
                f"{table.name}.*"
            )
            return _upsert_by_rank(warehouse, table, updates_df, silver.DEDUP_ORDER)

        energy_days, weather_days = run_concurrently(
            warehouse.spark,
            lambda: upsert_table(_MART_GENERATION),
            lambda: upsert_table(_MART_WEATHER),
        )
        affected_days = energy_days | weather_days
        mart_df = gold.join_energy_and_weather(
            gold.aggregate_daily_energy(
                warehouse.read_days(_MART_GENERATION, affected_days)
            ),
            gold.aggregate_daily_weather(
                warehouse.read_days(_MART_WEATHER, affected_days)
            ),
        )
        warehouse.merge(LIVE_MART, mart_df, check_keys=False)

    combined_df = generation.unionByName(weather, allowMissingColumns=True)
    return start_foreach_batch(combined_df, process_batch, checkpoint, every)


def _upsert_by_rank(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    order_by: Sequence[str],
    days: DateSet | None = None,
) -> DateSet:
    """Upsert a batch, keeping the highest-ranked row and the earliest load time for each key.

    Returns the affected days. Passing them as ``days`` avoids an extra pass over the batch.
    """
    incoming_df = silver.cast_numeric_columns(batch_df)

    def deduplicate(df: DataFrame) -> DataFrame:
        return dedupe_with_earliest(df, table.keys, order_by, earliest=table.preserve)

    def combine(existing_df: DataFrame, _: DataFrame) -> DataFrame:
        # Deduplicate within the batch and against existing rows in a single pass.
        return deduplicate(existing_df.unionByName(incoming_df))

    days = collect_affected_days(table, batch_df) if days is None else days
    warehouse.merge(
        table,
        deduplicate(incoming_df),
        days=days,
        check_keys=False,
        gather_months=False,
        combine=combine,
    )
    return days
