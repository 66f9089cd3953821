"""Approximate nearest neighbour search using multi-probe p-stable locality-sensitive hashing (LSH).

Each hash table hashes a vector by quantising several Gaussian projections (Datar et al., 2004).
A query probes its own bucket and perturbed buckets, ordered by their estimated probability of
containing a neighbour (Lv et al., "Multi-Probe LSH", 2007), until the target recall is reached.
Candidates from all tables are merged and reranked by exact distance.

Buckets are partitioned into *cells* of bounded size, and a query is shuffled only to the cells that
contain its buckets. Skewed cells are split on both the index and query sides, never truncated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.arrays import generate_odd_multipliers, concat_ranges
from gridweather.llm.frames import ceil_div, prepare_lookup_table, require, materialise
from gridweather.runtime import get_parallelism

# Target number of vector components on each side (index and query) of a cell.
CELL_VALUES = 2**19

# Bucket width as a multiple of the neighbour radius.
_WIDTH_IN_RADII = 3.0
_PROBE_OFFSETS = np.array([-1, 0, 1])


@dataclass(frozen=True)
class StableHashing:
    """A family of p-stable LSH tables for finding neighbours within approximately ``radius``."""

    radius: float
    tables: int = 4
    projections: int = 14
    seed: int = 0

    def __post_init__(self):
        require(0 < self.radius < math.inf, "the radius must be positive and finite")
        require(
            min(self.tables, self.projections) >= 1,
            "hashing needs tables and projections",
        )

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors to an array of shape (vector, table, projection), in units of bucket width."""
        rng = np.random.RandomState(self.seed)
        shifts = rng.uniform(size=(self.tables, self.projections))
        directions = rng.normal(size=(vectors.shape[1], *shifts.shape))
        scaled = np.tensordot(vectors, directions, 1) / (_WIDTH_IN_RADII * self.radius)
        return np.clip(np.nan_to_num(scaled + shifts), -(2.0**62), 2.0**62)

    def strides(self) -> np.ndarray:
        """Return the bucket key increment for one step along each projection."""
        strides = generate_odd_multipliers(self.tables * self.projections, self.seed)
        return strides.view(np.int64).reshape(self.tables, self.projections)

    def buckets(self, coordinates: np.ndarray) -> np.ndarray:
        return (np.floor(coordinates).astype(np.int64) * self.strides()).sum(axis=-1)

    def probes(
        self, coordinates: np.ndarray, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets one query needs to reach ``recall`` and their probabilities, highest first."""
        beam_width = 256
        while True:
            buckets, probs = self._likeliest(coordinates, beam_width)
            order = np.argsort(-probs, axis=None, kind="stable")
            table_mask = order // probs.shape[1] == np.arange(self.tables)[:, None]
            recall_per_table = np.cumsum(table_mask * probs.flat[order], axis=1)
            n_probes = (
                np.searchsorted(1 - np.prod(1 - recall_per_table, axis=0), recall) + 1
            )
            if (
                n_probes <= beam_width
                or beam_width >= len(_PROBE_OFFSETS) ** self.projections
            ):
                return buckets.flat[order[:n_probes]], probs.flat[order[:n_probes]]
            beam_width *= 4

    def _likeliest(
        self, coordinates: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each table's ``beam_width`` most probable buckets and their probabilities.

        A neighbour's projections differ from the query's by independent Gaussian offsets, so a
        bucket's probability is a product over projections and beam search finds the exact top buckets.
        """
        edges = (np.arange(-1, 3) - coordinates[..., None] % 1) * _WIDTH_IN_RADII
        step_probs = np.diff(np.vectorize(math.erf)(edges / math.sqrt(2))) / 2
        steps = self.strides()[..., None] * _PROBE_OFFSETS
        buckets, probs = self.buckets(coordinates)[:, None], np.ones((self.tables, 1))
        for axis in range(self.projections):
            buckets = (buckets[..., None] + steps[:, None, axis]).reshape(
                self.tables, -1
            )
            probs = (probs[..., None] * step_probs[:, None, axis]).reshape(
                self.tables, -1
            )
            if probs.shape[1] > beam_width:
                top_indices = np.argpartition(-probs, beam_width, axis=1)[
                    :, :beam_width
                ]
                buckets, probs = (
                    np.take_along_axis(a, top_indices, 1) for a in (buckets, probs)
                )
        return buckets, probs


def find_nearest_neighbours(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    hashing: StableHashing | None = None,
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as (query_id, rank, vec_id, score).

    Both inputs are (vec_id, embedding); other columns are ignored. ``score`` is the Euclidean
    distance, ties go to the smaller id, and a query never matches its own id. ``recall`` is the
    probability of finding a neighbour at the LSH radius. Queries with fewer than ``k`` candidates
    fall back to brute-force search.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite
    component. Only vectors of equal dimension are compared. Duplicate ids keep the minimum vector.
    """
    require(
        k >= 1 and 0 < recall < 1, "k must be at least 1, and recall must lie in (0, 1)"
    )
    queries_df = materialise(_prepare_embeddings(queries_df))
    corpus_df = materialise(_prepare_embeddings(corpus_df))
    hashing = hashing or StableHashing(
        _estimate_neighbour_radius(corpus_df, k, cell_values)
    )
    n_values = corpus_df.agg(F.sum("dimensions")).first()[0] or 0
    n_cells = 2 * n_values * hashing.tables // cell_values + 1

    index_df = _build_index(corpus_df, hashing, n_cells)
    probes_df = materialise(_build_probes(queries_df, hashing, n_cells, recall))
    neighbours_df = materialise(_rerank(index_df, probes_df, k, cell_values))
    complete_ids_df = neighbours_df.filter(F.col("rank") == k).select("query_id")
    fallback_df = queries_df.join(complete_ids_df.toDF("vec_id"), "vec_id", "left_anti")
    if fallback_df.isEmpty():
        return neighbours_df
    return neighbours_df.join(complete_ids_df, "query_id", "left_semi").union(
        _brute_force_search(fallback_df, corpus_df, k, cell_values)
    )


def find_exact_neighbours(
    queries_df: DataFrame, corpus_df: DataFrame, k: int = 10
) -> DataFrame:
    """Compute :func:`find_nearest_neighbours` exactly by blocked brute force; for small query sets."""
    return _brute_force_search(
        _prepare_embeddings(queries_df), _prepare_embeddings(corpus_df), k, CELL_VALUES
    )


def measure_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of true neighbours that a search found, or 1 if there are none to find."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.join(
        approx_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits_df.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def _prepare_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _estimate_neighbour_radius(
    corpus_df: DataFrame, k: int, cell_values: int, sample_size: int = 100
) -> float:
    """Estimate the 90th percentile distance to the ``k``-th neighbour from ``sample_size`` sampled queries."""
    sample_df = corpus_df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size)
    radii_df = (
        _brute_force_search(sample_df, corpus_df, k, cell_values)
        .groupBy("query_id")
        .agg(F.max("score").alias("r"))
    )
    valid_radii_df = radii_df.filter((F.col("r") > 0) & (F.col("r") < math.inf))
    return valid_radii_df.agg(F.percentile("r", 0.9)).first()[0] or 1.0


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _project_batches(
    batches: Iterator[pa.RecordBatch], hashing: StableHashing
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        dimensions = batch["dimensions"].to_numpy()
        for dim in np.unique(dimensions):
            same_dim_batch = batch.filter(dimensions == dim)
            yield same_dim_batch, hashing.coordinates(
                _to_matrix(same_dim_batch["embedding"])
            )


def _append_bucket_columns(
    batch: pa.RecordBatch, cell_ids: np.ndarray, buckets: pa.Array
) -> pa.RecordBatch:
    return batch.append_column("cell", pa.array(cell_ids)).append_column(
        "buckets", buckets
    )


def _schema_with_buckets(df: DataFrame) -> str:
    return f"{df.schema.toDDL()}, cell long, buckets array<long>"


def _build_index(
    corpus_df: DataFrame, hashing: StableHashing, n_cells: int
) -> DataFrame:
    """Return one row per vector and hash table, with its bucket and that bucket's cell."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, coordinates in _project_batches(batches, hashing):
            for buckets in hashing.buckets(coordinates).T:
                bucket_lists = pa.ListArray.from_arrays(
                    np.arange(len(buckets) + 1), pa.array(buckets)
                )
                yield _append_bucket_columns(batch, buckets % n_cells, bucket_lists)

    return corpus_df.mapInArrow(index_batches, _schema_with_buckets(corpus_df))


def _build_probes(
    queries_df: DataFrame, hashing: StableHashing, n_cells: int, recall: float
) -> DataFrame:
    """Return one row per query and probed cell, with the buckets to probe in that cell."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, coordinates in _project_batches(batches, hashing):
            for row_index, query_coordinates in enumerate(coordinates):
                buckets, _ = hashing.probes(query_coordinates, recall)
                buckets = buckets[np.argsort(buckets % n_cells, kind="stable")]
                cell_ids, cell_starts = np.unique(buckets % n_cells, return_index=True)
                buckets_by_cell = pa.ListArray.from_arrays(
                    [*cell_starts, len(buckets)], pa.array(buckets)
                )
                yield _append_bucket_columns(
                    batch.take([row_index] * len(cell_ids)), cell_ids, buckets_by_cell
                )

    repartitioned_df = queries_df.repartition(
        get_parallelism(queries_df.sparkSession), "vec_id"
    )
    return repartitioned_df.mapInArrow(
        generate_probes, _schema_with_buckets(queries_df)
    )


def _brute_force_search(
    queries_df: DataFrame, corpus_df: DataFrame, k: int, cell_values: int
) -> DataFrame:
    single_bucket = {
        "cell": F.lit(0).cast("long"),
        "buckets": F.array(F.lit(0).cast("long")),
    }
    return _rerank(
        corpus_df.withColumns(single_bucket),
        queries_df.withColumns(single_bucket),
        k,
        cell_values,
    )


def _rerank(
    index_df: DataFrame, probes_df: DataFrame, k: int, cell_values: int
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among the index entries in its probed buckets."""

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        return _find_nearest_in_tile(tile.filter(is_query), tile.filter(~is_query), k)

    combined_df = index_df.withColumn("is_query", F.lit(False)).unionByName(
        probes_df.withColumn("is_query", F.lit(True))
    )
    tile_keys = ["cell", "dimensions", "entry_part", "query_part"]
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        _split_skewed_cells(combined_df, cell_values)
        .repartition(get_parallelism(combined_df.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.dense_rank().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _split_skewed_cells(combined_df: DataFrame, cell_values: int) -> DataFrame:
    """Salt both sides of each skewed cell, replicating rows across all salts of the other side."""
    cell_keys = ["cell", "dimensions"]
    is_query = F.col("is_query")
    side_filters = {"entry": ~is_query, "query": is_query}
    part_counts = [
        ceil_div(F.count_if(is_side) * F.col("dimensions"), cell_values).alias(
            f"{side}_parts"
        )
        for side, is_side in side_filters.items()
    ]
    skewed_df = materialise(
        combined_df.groupBy(cell_keys)
        .agg(*part_counts)
        .filter("entry_parts > 1 OR query_parts > 1")
    )
    combined_df = combined_df.join(prepare_lookup_table(skewed_df), cell_keys, "left")
    for side, is_side in side_filters.items():
        n_parts = F.greatest(f"{side}_parts", F.lit(1))
        row_salt = F.array(F.pmod(F.xxhash64("vec_id"), n_parts))
        all_salts = F.sequence(F.lit(0), n_parts - 1)
        combined_df = combined_df.withColumn(
            f"{side}_part", F.explode(F.when(is_side, row_salt).otherwise(all_salts))
        )
    return combined_df.drop("entry_parts", "query_parts")


def _find_nearest_in_tile(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and entries.num_rows:
        ids, first_indices, vector_indices = np.unique(
            entries["vec_id"].to_numpy(), True, True
        )
        vectors = _to_matrix(entries["embedding"].combine_chunks().take(first_indices))
        buckets = entries["buckets"].combine_chunks().flatten().to_numpy()
        vector_indices = vector_indices[np.argsort(buckets)]
        buckets = np.sort(buckets)
        query_vectors = _to_matrix(queries["embedding"].combine_chunks())
        squared_norms = np.square(vectors).sum(axis=1)

        for query_id, query_vector, probes in zip(
            queries["vec_id"].to_numpy(), query_vectors, queries["buckets"]
        ):
            probes = probes.values.to_numpy()
            starts = np.searchsorted(buckets, probes)
            ends = np.searchsorted(buckets, probes, "right")
            candidates = np.flatnonzero(
                np.bincount(vector_indices[concat_ranges(starts, ends - starts)])
            )
            candidates = _prune_candidates(
                candidates[ids[candidates] != query_id],
                vectors,
                squared_norms,
                query_vector,
                k,
            )
            distances = np.sqrt(
                np.square(vectors[candidates] - query_vector).sum(axis=1)
            )
            top_k = np.argsort(distances, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _prune_candidates(
    candidates: np.ndarray,
    vectors: np.ndarray,
    squared_norms: np.ndarray,
    query_vector: np.ndarray,
    k: int,
) -> np.ndarray:
    """Keep candidates that may be in the top ``k``, given dot-product distances and their rounding error."""
    if len(candidates) <= k:
        return candidates
    squared_norm_sums = squared_norms[candidates] + query_vector @ query_vector
    estimates = squared_norm_sums - 2 * (
        vectors.take(candidates, axis=0) @ query_vector
    )
    tolerance = 8 * (len(query_vector) + 2) * np.spacing(squared_norm_sums)
    return candidates[
        ~(estimates - tolerance > np.partition(estimates + tolerance, k - 1)[k - 1])
    ]
