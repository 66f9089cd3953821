"""Efficient shuffling of many small fixed-width records, such as one per word of a corpus.

Per-row overhead would cost several times a record's size, so a task's records for each bucket are
packed into a single binary value. Values are laid out in byte planes, so that slowly changing
fields such as ids and positions compress very well.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridweather.runtime import get_parallelism

PACKED_SCHEMA = "bucket long, records binary"

# Required in every record dtype; stores the destination grid column for the second shuffle.
ROUTING_FIELD = ("grid_column", "<u2")

# Maximum number of packed values per batch (a batch holds a few hundred thousand records).
FAN_OUT = 2**12


@dataclass(frozen=True)
class BucketGrid:
    """Buckets arranged in a grid of at most ``fan_out`` rows for a two-stage shuffle.

    With millions of buckets, a batch would have one record per bucket and packing would save nothing.
    Instead, each batch writes to one grid column, and a second shuffle routes records within each row.
    """

    count: int
    fan_out: int = FAN_OUT

    @property
    def columns(self) -> int:
        return min(-(-self.count // self.fan_out), 2**16)

    def pack(self, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``PACKED_SCHEMA`` rows, routed to buckets by ``keys``, which must be hashes."""
        grid_rows, grid_columns = np.divmod(keys % self.count, self.columns)
        records["grid_column"] = grid_columns
        return _pack_records(
            records, grid_rows * self.columns + int(keys.sum()) % self.columns
        )

    def apply(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Group records by bucket and apply ``func`` to each group. Record order is not guaranteed."""

        def reroute_records(bucket: pa.Table) -> pa.Table:
            records = _unpack_records(bucket, dtype)
            grid_row = bucket["bucket"][0].as_py() // self.columns
            return pa.table(
                _pack_records(
                    records,
                    grid_row * self.columns + records["grid_column"].astype(np.int64),
                )
            )

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(func(_unpack_records(bucket, dtype)))

        if self.columns > 1:
            packed_df = _apply_per_bucket(packed_df, reroute_records, PACKED_SCHEMA)
        return _apply_per_bucket(packed_df, process_bucket, schema)


def _apply_per_bucket(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    repartitioned_df = packed_df.repartition(
        get_parallelism(packed_df.sparkSession), "bucket"
    )
    return repartitioned_df.groupBy("bucket").applyInArrow(func, schema)


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    planes = [chunk.T.tobytes() for chunk in np.split(record_bytes, bucket_starts)[1:]]
    return pa.record_batch(
        {"bucket": buckets[bucket_starts], "records": pa.array(planes, pa.binary())}
    )


def _unpack_records(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    packed_values = bucket["records"].to_pylist()
    planes = [
        np.frombuffer(value, np.uint8).reshape(dtype.itemsize, -1)
        for value in packed_values
    ]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(dtype).ravel()
