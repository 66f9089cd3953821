"""Self-join of documents on the Jaccard similarity of their word shingles.

MinHash LSH banding generates candidate pairs. Their signatures are then compared incrementally, and
a pair is pruned as soon as the posterior probability that it reaches the threshold falls below a
tolerance (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012). Text is fetched only for the remaining pairs, to compute their exact similarity.

Pairs are never materialised as rows. Exact duplicates are collapsed first. Buckets with the same
minimum doc_id form a *bucket group*, so near duplicates are compared once rather than once per band.
Large groups are split into blocks. Each pair of blocks, a *tile*, is a task's unit of work and
returns one row per document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.arrays import (
    generate_odd_multipliers,
    offsets,
    concat_ranges,
    slice_text_batches,
)
from gridweather.llm.frames import (
    BATCH_BYTES,
    broadcast_if_small,
    ceil_div,
    prepare_lookup_table,
    require,
    use_small_batches,
    materialise,
)
from gridweather.llm.words import Words
from gridweather.operators.components import connected_components
from gridweather.runtime import get_parallelism

# A signature has 128 values of 16 bits; each band uses up to four of them.
HASHES, BANDS, HASHES_PER_ROUND = 128, 32, 16

# Approximate number of shingles per block. Short documents count as ``_MIN_WEIGHT`` shingles.
BLOCK_SHINGLES = 2**19
_MIN_WEIGHT = 2**10
_PAIRS_PER_BATCH = 2**15
_TILE_KEY = ("leader", "low_block", "high_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold, and the match probability below which a pair is pruned."""

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        require(self.shingle_words >= 1, "a shingle needs at least one word")
        require(0 < self.threshold <= 1, "the threshold must lie in (0, 1]")
        require(0 < self.tolerance < 1, "the tolerance must lie in (0, 1)")
        require(self.band_values > 0, "the threshold is too low for this tolerance")

    @property
    def band_values(self) -> int:
        """The largest band width that keeps the LSH false negative rate within the tolerance."""
        widths = range(HASHES // BANDS + 1)
        return max(
            n for n in widths if (1 - self.threshold**n) ** BANDS <= self.tolerance
        )

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior (a beta tail, as a binomial sum)."""
        n, p = num_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(num_matches + 1)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes needed to pass each pruning round."""
        return [
            next((m for m in range(n) if self.posterior(m, n) >= self.tolerance), n)
            for n in range(HASHES_PER_ROUND, HASHES + 1, HASHES_PER_ROUND)
        ]


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster (doc_id, text) rows and return (doc_id, class_id, n_links) for each document.

    ``n_links`` counts the other documents whose similarity reaches the threshold, including exact
    duplicates. ``class_id`` is the minimum id in the document's connected component.

    A text shorter than a shingle counts as one shingle. Null or blank texts match nothing. Rows with
    a null id are dropped. Rows that share an id are deduplicated to one text, chosen by its hash.
    Other columns are ignored.
    """
    with use_small_batches(docs.sparkSession):
        sketches = materialise(_build_sketches(docs, config))
    representative = F.min_by(F.struct("version", "size", "signature"), "doc_id").alias(
        "standing"
    )
    unique_sketches = materialise(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            representative,
        )
        .select("digest", "doc_id", "copies", "standing.*")
    )
    tiles = _assign_tiles(unique_sketches, config, block_shingles)
    with use_small_batches(docs.sparkSession):
        links = materialise(
            _verify_candidates(materialise(_prune_tiles(tiles, config)), docs, config)
        )

    components = connected_components(links.select("doc_id", "root")).toDF(
        "doc_id", "component"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("others"))
    clusters = materialise(
        unique_sketches.join(link_counts, "doc_id", "left")
        .filter("copies > 1 OR others > 0")
        .join(components, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
    )
    return sketches.join(prepare_lookup_table(clusters), "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each cluster and any rows with a null id, preserving all columns."""
    clusters = cluster_near_duplicates(docs, config)
    duplicates = materialise(clusters.filter("doc_id != class_id").select("doc_id"))
    return docs.join(
        prepare_lookup_table(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _build_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the digest, size and signature of each id's shingle set; ``version`` is the text's hash."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            words = Words.of(batch["text"]).padded(config.shingle_words)
            doc_indices, starts = words.windows(config.shingle_words)
            shingles = words.window_hashes(starts, config.shingle_words)
            bounds = np.searchsorted(doc_indices, np.arange(batch.num_rows + 1))
            shingle_sets = [
                _sorted_unique(hashes) for hashes in np.split(shingles, bounds[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ],
                    "size": [len(hashes) for hashes in shingle_sets],
                    "signature": [
                        row.tobytes()
                        for row in _compute_minhash_signatures(shingles, bounds)
                    ],
                }
            )

    schema = "doc_id long, version long, digest binary, size long, signature binary"
    representative = F.min(F.struct("version", "digest", "size", "signature")).alias(
        "chosen"
    )
    sketches = _with_text_version(docs).mapInArrow(sketch_batches, schema)
    return sketches.groupBy("doc_id").agg(representative).select("doc_id", "chosen.*")


def _with_text_version(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    return texts.withColumn("version", F.xxhash64("text"))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_minhash_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one MinHash signature per document in ``bounds``, with each minimum hashed to 16 bits."""
    non_empty = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_empty]
    values = (shingles >> 32).astype(np.uint32)
    *permutations, mixer = generate_odd_multipliers(HASHES + 1, seed=1).astype(
        np.uint32
    )
    minima = np.zeros((HASHES, len(bounds) - 1), np.uint32)
    for row, multiplier in zip(minima, permutations):
        row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
    return (minima.T * mixer >> 16).astype("<u2")


def _assign_tiles(
    sketches: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Assign documents that share an LSH bucket to tiles.

    ``bands`` is a bitmask of the document's bands whose buckets belong to the tile's bucket group.
    """
    band_bytes = 2 * HASHES // BANDS
    used_bytes = F.lit(2 * config.band_values)
    band_key = F.col("signature").substr(F.col("band") * band_bytes + 1, used_bytes)
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    )
    banded = banded.select(
        "doc_id", "band", F.xxhash64("band", band_key).alias("bucket")
    )
    buckets = materialise(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter("leader != last")
        .drop("last")
    )
    members = materialise(
        banded.join(prepare_lookup_table(buckets), "bucket")
        .groupBy("leader", "doc_id")
        .agg(F.expr("bit_or(shiftleft(1L, band))").alias("bands"))
        .join(sketches.drop("digest"), "doc_id")
    )
    weight = F.sum(
        F.least(F.greatest("size", F.lit(_MIN_WEIGHT)), F.lit(block_shingles))
    )
    bucket_groups = members.groupBy("leader").agg(
        ceil_div(weight, block_shingles).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        members.join(
            prepare_lookup_table(materialise(bucket_groups.filter("blocks > 1"))),
            "leader",
            "left",
        )
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "other", "size")
    )


def _prune_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Filter each tile to the documents that appear in at least one of its candidate pairs."""
    min_matches = config.least_matches()
    band_width = config.band_values

    def prune_tile(tile: pa.Table) -> pa.Table:
        return tile.take(
            np.unique(_find_candidate_pairs(tile, band_width, min_matches))
        )

    return _group_by_tile(tiles).applyInArrow(prune_tile, tiles.schema.simpleString())


def _group_by_tile(df: DataFrame):
    return df.repartition(get_parallelism(df.sparkSession), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )


def _find_candidate_pairs(
    tile: pa.Table, band_width: int, min_matches: list[int]
) -> np.ndarray:
    """Return a (2, n) array of row indices for the candidate pairs that pass every pruning round.

    A pair may appear in several bucket groups. Only the group with its first shared band returns it.
    """
    packed = b"".join(tile["signature"].to_pylist())
    hashes = np.frombuffer(packed, "<u2").reshape(tile.num_rows, -1, HASHES_PER_ROUND)
    band_keys = np.frombuffer(packed, "<u8").reshape(-1, BANDS) & np.uint64(
        2 ** (16 * band_width) - 1
    )
    band_masks = tile["bands"].to_numpy()
    block_ids = tile["block"].to_numpy()
    on_diagonal = tile["low_block"][0] == tile["high_block"][0]
    order_keys = np.arange(tile.num_rows) if on_diagonal else block_ids
    all_pairs = np.array(np.nonzero(order_keys[:, None] < order_keys))

    candidates = []
    for pairs in np.array_split(
        all_pairs, all_pairs.shape[1] // _PAIRS_PER_BATCH + 1, axis=1
    ):
        shared_bands = band_keys[pairs[0]] == band_keys[pairs[1]]
        belongs_to_group = band_masks[pairs[0]] >> shared_bands.argmax(axis=1) & 1 == 1
        pairs = pairs[:, shared_bands.any(axis=1) & belongs_to_group]
        matches = np.zeros(pairs.shape[1], np.int64)
        for round_index, min_count in enumerate(min_matches):
            if not matches.size:
                break
            matches += (
                hashes[pairs[0], round_index] == hashes[pairs[1], round_index]
            ).sum(axis=1)
            pairs = pairs[:, matches >= min_count]
            matches = matches[matches >= min_count]
        candidates.append(pairs)
    return np.concatenate(candidates, axis=1)


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, returning one row per tile and matched document.

    ``links`` is the document's match count in the tile, and ``root`` is the minimum id in its
    connected component within the tile.
    """
    min_matches = config.least_matches()
    band_width = config.band_values

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        pairs = _find_candidate_pairs(tile, band_width, min_matches)
        similarities = _compute_exact_jaccard(
            tile["text"].combine_chunks(), pairs, config.shingle_words
        )
        pairs = pairs[:, similarities >= config.threshold]
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, pairs.ravel(), copies[pairs[::-1].ravel()])
        result = pa.table(
            {
                "doc_id": ids,
                "root": ids[_find_component_roots(len(ids), pairs)],
                "links": links,
            }
        )
        return result.filter(links > 0)

    join_keys = ["doc_id", "version"]
    candidate_keys = broadcast_if_small(
        candidates.select(join_keys), candidates.count() * len(join_keys)
    )
    texts = (
        _with_text_version(docs)
        .join(candidate_keys, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    candidates_with_text = candidates.join(texts.hint("merge"), join_keys)
    return _group_by_tile(candidates_with_text).applyInArrow(
        verify_tile, "doc_id long, root long, links long"
    )


def _compute_exact_jaccard(
    texts: pa.Array, pairs: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of texts from their words rather than hashes.

    ``pairs`` must be sorted by first index.
    """
    words = Words.of(texts).padded(shingle_words)
    doc_indices, starts = words.windows(shingle_words)
    doc_shingle_keys = _sorted_unique(
        doc_indices * len(starts) + words.window_ids(starts, shingle_words)
    )
    doc_indices, shingles = np.divmod(doc_shingle_keys, len(starts))
    sizes = np.bincount(doc_indices, minlength=len(texts))
    bounds = offsets(sizes)

    intersection_sizes = np.zeros(pairs.shape[1], np.int64)
    last_seen_doc = np.full(len(starts), -1, np.int32)
    for doc_index, start, count in zip(
        *np.unique(pairs[0], return_index=True, return_counts=True)
    ):
        last_seen_doc[shingles[bounds[doc_index] : bounds[doc_index + 1]]] = doc_index
        neighbours = pairs[1, start : start + count]
        is_shared = (
            last_seen_doc[
                shingles[concat_ranges(bounds[neighbours], sizes[neighbours])]
            ]
            == doc_index
        )
        intersection_sizes[start : start + count] = np.add.reduceat(
            is_shared, offsets(sizes[neighbours])[:-1]
        )
    return intersection_sizes / (sizes[pairs].sum(axis=0) - intersection_sizes)


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
