"""A partitioned Parquet table whose partitions are staged and then renamed into place.

A write commits by renaming its staging directory to ``pending``. Pending partitions take precedence
over the matching live partitions and are swapped in one at a time. Overwrites are therefore atomic:
an interrupted job leaves either all the old rows or all the new ones, and the next writer completes
the swap. Replaced partitions are archived under ``_replaced`` rather than deleted.
"""

import json
import uuid
from collections.abc import Collection
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from gridweather.errors import MissingTable
from gridweather.sources.folders import Folder, literally
from gridweather.sources.tables import PARTITION_COLUMN

_LAYOUT_FILE = "_layout.json"
# By default a job commits all completed task output in the directory, even that of a killed job.
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# A row group cannot be split across tasks, and the default size would hold millions of these rows.
MAX_ROW_GROUP_ROWS = 100_000


class TableLayout(NamedTuple):
    """A table's schema and partition granularity ('month' or 'day').

    Stored alongside the data so that an empty table still has a schema and columns can be added
    without rewriting existing partitions.
    """

    columns: StructType
    partition_by: str


class TableFolder:
    """File storage for one table. Writes require ``PARTITION_COLUMN``; reads omit it."""

    def __init__(self, root: Folder, name: str):
        self._root, self._name = root, name
        self._live = root / name
        self._incoming = root / f"_staging/{name}/pending/new"

    def exists(self) -> bool:
        return self._incoming.holds(_LAYOUT_FILE) or self._live.holds(_LAYOUT_FILE)

    def layout(self) -> TableLayout:
        for folder in (self._incoming, self._live):
            if folder.holds(_LAYOUT_FILE):
                metadata = json.loads(folder.read_text(_LAYOUT_FILE))
                return TableLayout(
                    StructType.fromJson(metadata["columns"]), metadata["partition_by"]
                )
        raise MissingTable(f"there is no table at {self._live.path}")

    def partitions(self) -> dict[int, str]:
        """Return a mapping of partition value to path."""
        return {
            int(name.partition("=")[2]): f"{folder.path}/{name}"
            for folder in (self._live, self._incoming)
            for name in folder.names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        }

    def scan(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given ``partitions`` (all by default), without listing files in the others."""
        paths = [
            path
            for key, path in self.partitions().items()
            if partitions is None or key in partitions
        ]
        return self._root.spark.read.schema(self.layout().columns).parquet(
            *map(literally, paths)
        )

    def overwrite(
        self, df: DataFrame, layout: TableLayout, partitions: Collection[int]
    ) -> None:
        """Overwrite the given partitions with ``df``. If evaluating it fails, the table is unchanged."""
        staging_dir = self._staged(uuid.uuid4().hex)
        data_dir = staging_dir / "new"
        try:
            _create_writer(df).parquet(data_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        # A partition that receives no rows is replaced by an empty one.
        for key in self.partitions().keys() & set(partitions):
            (data_dir / f"{PARTITION_COLUMN}={key}").create()
        metadata = {
            "columns": layout.columns.jsonValue(),
            "partition_by": layout.partition_by,
        }
        data_dir.write_text(_LAYOUT_FILE, json.dumps(metadata))
        self.swap_in_pending()
        staging_dir.move_to(self._staged("pending"))
        self.swap_in_pending()

    def append(self, df: DataFrame) -> None:
        """Append to a table with no pending write. An interruption may leave a partial append."""
        _create_writer(df).mode("append").parquet(self._live.path)

    def swap_in_pending(self) -> None:
        """Complete the pending write, if there is one."""
        pending_dir = self._staged("pending")
        if not pending_dir.exists():
            return
        for name in self._incoming.names():
            if self._live.holds(name):
                (self._live / name).move_to(pending_dir / f"old/{name}")
            (self._incoming / name).move_to(self._live / name)
        archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        pending_dir.move_to(self._root / f"_replaced/{self._name}/{archive_id}")

    def _staged(self, name: str) -> Folder:
        return self._root / f"_staging/{self._name}/{name}"


def _create_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.partitionBy(PARTITION_COLUMN).options(**_TASK_COMMIT_OPTIONS)
    return writer.option("parquet.block.row.count.limit", MAX_ROW_GROUP_ROWS)
