"""Read, overwrite and merge the bronze, silver and gold tables."""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridweather.errors import InvalidArgument
from gridweather.functions.times import to_date_key
from gridweather.operators.columns import (
    conform_to_schema,
    require_same_columns,
    merge_schemas,
)
from gridweather.operators.ranges import (
    DateSet,
    filter_by_date_range,
    collect_distinct_days,
    filter_by_days,
    get_event_date,
)
from gridweather.operators.upsert import require_unique, upsert
from gridweather.periods import DateRange
from gridweather.runtime import run_concurrently, materialize
from gridweather.sources.folders import Folder, literally
from gridweather.sources.table_folder import TableLayout, TableFolder
from gridweather.sources.tables import PARTITION_COLUMN, Table

logger = logging.getLogger(__name__)

# Divisors that convert a YYYYMMDD date key to a partition value.
PARTITION_DIVISORS = {"month": 100, "day": 1}
# The partition for rows with a null date and for tables with no date column.
_NULL_DATE_PARTITION = 0
# The number of partitions a task may write to before rows are rebalanced by partition.
_PARTITIONS_PER_TASK = 3


class Warehouse:
    """The tables under one root directory. Each table supports a single writer at a time.

    New tables are partitioned according to ``partition_by`` and keep that layout. Monthly partitions
    produce fewer files. Once a day is large enough to fill its own files, daily partitions save a
    merge from rewriting the rest of the month.

    Writes rebalance rows by partition to avoid small files. Input that has just been shuffled can
    disable ``gather_months``; each task then writes one file per month in its data.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str = "month"):
        if partition_by not in PARTITION_DIVISORS:
            raise InvalidArgument(
                f"tables are partitioned by month or day, not {partition_by!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.partition_by = partition_by

    def exists(self, table: Table) -> bool:
        return self._folder(table).exists()

    def schema(self, table: Table) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""
        folder = self._folder(table)
        return folder.layout().columns if folder.exists() else None

    def require_columns(self, table: Table, schema: StructType) -> None:
        """Raise :class:`SchemaMismatch` if the table exists and its columns differ from ``schema``."""
        if (existing_schema := self.schema(table)) is not None:
            require_same_columns(existing_schema, schema, table.folder)

    def read(self, table: Table, date_range: DateRange | None = None) -> DataFrame:
        """Read a table, optionally filtering its date column to ``date_range``."""
        if date_range is None:
            return self._folder(table).scan()
        return filter_by_date_range(
            self._read_around(table, date_range.days()), table.date_column, date_range
        )

    def read_days(self, table: Table, days: DateSet) -> DataFrame:
        """Read a table's rows for the given days, pruning all other partitions."""
        df = self._read_around(table, days)
        return filter_by_days(df, table.date_column, days) if table.date_column else df

    def split_new_days(
        self, table: Table, batch_df: DataFrame, days: DateSet
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch covering ``days`` into rows for existing days and rows for new days.

        The key determines the day, so rows for new days cannot match an existing row.
        """
        existing_days = collect_affected_days(table, self.read_days(table, days))
        column = table.date_column
        return filter_by_days(batch_df, column, existing_days), filter_by_days(
            batch_df, column, days - existing_days
        )

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each existing table as a temporary view named after its directory."""
        for table in filter(self.exists, tables):
            self.read(table).createOrReplaceTempView(table.folder.rpartition("/")[2])

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        replace_schema: bool = False,
        gather_months: bool = True,
    ) -> DataFrame:
        """Overwrite a whole table and return it. Schema changes require ``replace_schema``."""
        if not replace_schema:
            self.require_columns(table, df.schema)
        folder = self._folder(table)
        partition_by = (
            folder.layout().partition_by if folder.exists() else self.partition_by
        )
        layout = TableLayout(df.schema, partition_by)
        rebalance = gather_months or partition_by != "month"
        folder.overwrite(
            _with_partition_column(table, df, partition_by, rebalance),
            layout,
            folder.partitions(),
        )
        logger.info("wrote all of %s", table.folder)
        return self.read(table)

    def rewrite_days(
        self,
        table: Table,
        days: DateSet,
        df: DataFrame,
        *,
        gather_months: bool = True,
        inserts: DataFrame | None = None,
    ) -> None:
        """Overwrite the given days with ``df``, adding any new columns to the table's schema.

        ``inserts`` are additional rows for these days, included in the same write without being
        rebalanced by month.
        """
        folder = self._folder(table)
        existing_layout = folder.layout()
        layout = existing_layout._replace(
            columns=merge_schemas(existing_layout.columns, df.schema)
        )
        partitions = _days_to_partitions(days, layout.partition_by)
        is_monthly = layout.partition_by == "month"

        def prepare_for_write(input_df: DataFrame, gather_months: bool) -> DataFrame:
            rebalance = len(partitions) > _PARTITIONS_PER_TASK and (
                gather_months or not is_monthly
            )
            return _with_partition_column(
                table,
                conform_to_schema(input_df, layout.columns),
                layout.partition_by,
                rebalance,
            )

        output_df = prepare_for_write(df, gather_months)
        if inserts is not None:
            output_df = output_df.union(prepare_for_write(inserts, gather_months=False))
        if is_monthly and (other_days := _get_other_days_in_months(days)):
            # Copy the unaffected days of each month without a shuffle.
            output_df = output_df.union(
                prepare_for_write(
                    self.read_days(table, other_days), gather_months=False
                )
            )
        folder.overwrite(output_df, layout, partitions)
        logger.info("rewrote %d partitions of %s", len(partitions), table.folder)

    def merge(
        self,
        table: Table,
        batch_df: DataFrame,
        *,
        days: DateSet | None = None,
        check_keys: bool = True,
        widen: bool = False,
        gather_months: bool = True,
        insert_new_days: bool = False,
        combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert a batch into a table, creating the table on its first load.

        Only the affected days are joined, and only their partitions are rewritten. Passing ``days``
        avoids an extra pass to find them. Duplicate keys raise an error; callers that have already
        deduplicated the batch may disable ``check_keys``. ``widen`` enables schema evolution: new
        columns are added to the table and columns missing from the batch are treated as null.
        ``combine(existing_df, batch_df)`` overrides the default upsert logic for matched keys.

        With ``insert_new_days``, rows for days not yet in the table skip both the join and the
        rebalance by month. This suits a large batch that has just been shuffled.
        """
        folder = self._folder(table)
        existing_schema = self.schema(table)
        if check_keys or (
            existing_schema and table.date_column and (days is None or insert_new_days)
        ):
            batch_df = materialize(batch_df)
        if check_keys:
            require_unique(batch_df, table.keys)
        if existing_schema is None:
            self.replace(table, batch_df, gather_months=gather_months)
            return

        target_schema = (
            merge_schemas(existing_schema, batch_df.schema)
            if widen
            else existing_schema
        )
        batch_schema = (
            merge_schemas(batch_df.schema, existing_schema)
            if widen
            else batch_df.schema
        )
        require_same_columns(target_schema, batch_schema, table.folder)
        days = collect_affected_days(table, batch_df) if days is None else days
        if not days:
            return
        merged_df = conform_to_schema(batch_df, target_schema)
        inserts = None
        if insert_new_days and table.date_column:
            merged_df, inserts = self.split_new_days(table, merged_df, days)
        if folder.partitions().keys() & _days_to_partitions(
            days, folder.layout().partition_by
        ):
            combine = combine or partial(
                upsert,
                keys=table.keys,
                preserve=table.preserve,
                target_repeats=table.keeps_repeats,
            )
            merged_df = combine(
                conform_to_schema(self.read_days(table, days), target_schema), merged_df
            )
        self.rewrite_days(
            table,
            days,
            conform_to_schema(merged_df, target_schema),
            gather_months=gather_months,
            inserts=inserts,
        )

    def append_new(
        self, table: Table, df: DataFrame, days: DateSet | None = None
    ) -> None:
        """Append rows with new keys without rewriting existing data. Intended for immutable rows."""
        folder = self._folder(table)
        if not folder.exists():
            self.replace(table, df.distinct())
            return
        self.require_columns(table, df.schema)
        folder.swap_in_pending()
        days = collect_affected_days(table, df) if days is None else days
        new_df = df.distinct().join(
            self.read_days(table, days), list(table.keys), "left_anti"
        )
        folder.append(
            _with_partition_column(table, new_df, folder.layout().partition_by)
        )

    def save_reports(
        self, job: str, reports: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write a job's reports to ``reports/<job>/<name>`` and read them back."""

        def save_report(name: str) -> DataFrame:
            folder = self.root / f"reports/{job}/{name}"
            reports[name].write.mode("overwrite").parquet(folder.path)
            return self.spark.read.schema(reports[name].schema).parquet(
                literally(folder.path)
            )

        saved_reports = run_concurrently(
            self.spark, *(partial(save_report, name) for name in reports)
        )
        return dict(zip(reports, saved_reports))

    def _folder(self, table: Table) -> TableFolder:
        return TableFolder(self.root, table.folder)

    def _read_around(self, table: Table, days: DateSet) -> DataFrame:
        """Read the full partitions that contain the given days."""
        folder = self._folder(table)
        return folder.scan(_days_to_partitions(days, folder.layout().partition_by))


def collect_affected_days(table: Table, df: DataFrame) -> DateSet:
    """Collect the distinct days in ``df``, based on the date column of ``table``."""
    return collect_distinct_days(df, table.date_column) if table.date_column else {None}


def _days_to_partitions(days: DateSet, partition_by: str) -> set[int]:
    date_keys = (
        day.year * 10_000 + day.month * 100 + day.day if day else _NULL_DATE_PARTITION
        for day in days
    )
    return {date_key // PARTITION_DIVISORS[partition_by] for date_key in date_keys}


def _get_other_days_in_months(days: DateSet) -> DateSet:
    months = {(day.year, day.month) for day in days if day}
    return {day for month in months for day in DateRange.month(*month).days()} - days


def _partition_expr(table: Table, df: DataFrame, partition_by: str) -> Column:
    if table.date_column is None:
        return F.lit(_NULL_DATE_PARTITION)
    date_key = to_date_key(get_event_date(df, table.date_column))
    return F.coalesce(
        (date_key / PARTITION_DIVISORS[partition_by]).cast("int"),
        F.lit(_NULL_DATE_PARTITION),
    )


def _with_partition_column(
    table: Table, df: DataFrame, partition_by: str, rebalance: bool = True
) -> DataFrame:
    """Add the partition column. ``rebalance`` avoids small files and splits skewed partitions."""
    output_df = df.withColumn(
        PARTITION_COLUMN, _partition_expr(table, df, partition_by)
    )
    return (
        output_df.hint("rebalance", PARTITION_COLUMN)
        if rebalance and table.date_column
        else output_df
    )
