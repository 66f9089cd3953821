"""Per-dataset configuration, so that both datasets share one implementation of each job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridweather.layers import bronze, silver
from gridweather.operators.dedupe import dedupe
from gridweather.schemas import BALANCE_DATASET, CLIMATE_DATASET
from gridweather.sources import tables
from gridweather.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    """A dataset's tables, transformations and load report settings.

    Reports count bronze rows grouped by ``breakdown``, and nulls in bronze's ``watched_values``
    and the fact table's ``watched_measures``. An ``open_ended`` dataset allows schema evolution:
    its records may gain new fields.
    """

    name: str
    default_lag_days: int
    bronze: Table
    dimension: Table
    fact: Table
    unmerged_days: Table
    entries: Callable[..., DataFrame]
    to_dimension: Callable[[DataFrame], DataFrame]
    to_fact: Callable[[DataFrame], DataFrame]
    id_column: str
    breakdown: str
    watched_values: tuple[str, ...]
    watched_measures: tuple[str, ...]
    rows_per_file: int | None = None
    open_ended: bool = False

    def latest_deliveries(self, df: DataFrame) -> DataFrame:
        """Deduplicate bronze rows by merge key, keeping the last row of the latest file."""
        order_columns = [
            name for name in ("source_file", "row_id") if name not in self.bronze.keys
        ]
        return dedupe(df, self.bronze.keys, order_columns)


# Balance is usually published the next day, and climate after three days.
BALANCE = Dataset(
    name=BALANCE_DATASET,
    default_lag_days=1,
    bronze=tables.BRONZE_BALANCE,
    dimension=tables.TECHNOLOGIES,
    fact=tables.GENERATION,
    unmerged_days=tables.UNMERGED_BALANCE,
    entries=bronze.balance_entries,
    to_dimension=silver.technology_dim,
    to_fact=silver.generation_fact,
    id_column="technology_id",
    breakdown="is_composite",
    watched_values=("value",),
    watched_measures=("generacion_mwh",),
    # A full document has 17 technologies and 4 subtotals.
    rows_per_file=21,
)

CLIMATE = Dataset(
    name=CLIMATE_DATASET,
    default_lag_days=3,
    bronze=tables.BRONZE_CLIMATE,
    dimension=tables.STATIONS,
    fact=tables.WEATHER,
    unmerged_days=tables.UNMERGED_CLIMATE,
    entries=bronze.climate_entries,
    to_dimension=silver.station_dim,
    to_fact=silver.climate_fact,
    id_column="indicativo",
    breakdown="fecha",
    watched_values=("tmed", "prec"),
    watched_measures=("temperatura_media_c", "precipitacion_mm"),
    open_ended=True,
)

DATASETS = {dataset.name: dataset for dataset in (BALANCE, CLIMATE)}
