"""Exact substring deduplication: remove repeated passages of at least ``min_words`` words.

1. **Anchor.** Split each document into non-overlapping blocks of half that length. The first
   occurrence of any passage contains a complete block, so only those blocks are indexed.
2. **Probe.** Look up every block-sized sliding window in that index.
3. **Extend.** Extend both sides of a hit to every ``min_words`` window that contains them. Matching
   extensions are exact duplicates, and overlapping ones are merged into maximal spans.

Extensions are matched by a 128-bit fingerprint rather than pairwise, so the cost is linear, not
quadratic, in the number of occurrences. Each task resolves duplicates within a batch locally and
shuffles each distinct value to its bucket only once, so frequent values do not cause bucket skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.arrays import (
    factorize,
    generate_odd_multipliers,
    concat_ranges,
    slice_text_batches,
)
from gridweather.llm.frames import (
    BATCH_BYTES,
    require,
    use_small_batches,
    collect_spans_by_document,
    materialise,
    total_span_length,
    merge_result_columns,
    remove_spans,
)
from gridweather.llm.records import FAN_OUT, PACKED_SCHEMA, ROUTING_FIELD, BucketGrid
from gridweather.llm.words import WHITESPACE_PATTERN, Words, split_words_with_whitespace

# Target amount of corpus text per bucket, about half a million words.
BUCKET_BYTES = 3 * 2**20

_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("position", "<i4"), ROUTING_FIELD])
# A false positive only costs an extension, so the bucket plus a 32-bit hash is enough for a block.
_PROBE_DTYPE = np.dtype(
    [*_LOCATION_DTYPE.descr, ("hash", "<u4"), ("is_anchor", "?"), ("is_settled", "?")]
)
_EXTENSION_DTYPE = np.dtype(
    [*_LOCATION_DTYPE.descr, ("high", "<u8"), ("low", "<u8"), ("is_settled", "?")]
)


def find_repeats(
    docs: DataFrame,
    min_words: int = 20,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return (doc_id, start, end) for each maximal span [start, end) of repeated words.

    A word is a repeat if it lies in a window of ``min_words`` words that also occurs earlier, either
    in a document with a smaller id or at an earlier position in the same document.
    """
    require(min_words >= 1, "a repeat needs at least one word")
    block_size = (min_words + 1) // 2
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = BucketGrid(text_bytes // bucket_bytes + 1, fan_out)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_probes(batch, block_size, buckets)
            for batch in slice_text_batches(batches, BATCH_BYTES)
        )

    def generate_extensions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, BATCH_BYTES)
        return (_build_extensions(batch, min_words, buckets) for batch in slices)

    def find_spans(
        packed: DataFrame, dtype: np.dtype, match_fn: Callable, before: int, after: int
    ) -> DataFrame:
        locations = buckets.apply(
            packed,
            dtype,
            lambda records: _bucket_by_document(match_fn(records), buckets),
            PACKED_SCHEMA,
        )
        schema = "doc_id long, start int, end int"
        return materialise(
            buckets.apply(
                locations,
                _LOCATION_DTYPE,
                lambda records: _merge_ranges(records, before, after),
                schema,
            )
        )

    with use_small_batches(docs.sparkSession):
        # An extension can start up to one block before its hit.
        candidate_spans = find_spans(
            texts.mapInArrow(generate_probes, PACKED_SCHEMA),
            _PROBE_DTYPE,
            _find_probe_hits,
            before=block_size - 1,
            after=1,
        )
        candidate_texts = texts.join(
            collect_spans_by_document(candidate_spans, ["doc_id"]), "doc_id"
        )
        return find_spans(
            candidate_texts.mapInArrow(generate_extensions, PACKED_SCHEMA),
            _EXTENSION_DTYPE,
            _select_repeats,
            before=0,
            after=min_words,
        )


def remove_repeats(
    docs: DataFrame, min_words: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the words found by :func:`find_repeats`, along with their trailing whitespace.

    Takes (doc_id, text) rows and returns every row with all its columns, the deduplicated ``text``,
    ``n_removed`` and ``removed_words`` as [start, end) spans; these overwrite columns of the same
    name. Null text stays null, and rows with a null id are unchanged. Rows that share an id are
    treated as copies of one document: they do not count as repeats of each other, and the same
    positions are removed from all of them.
    """
    repeats = collect_spans_by_document(
        find_repeats(docs, min_words, bucket_bytes), ["doc_id"]
    )
    text = F.col("doc.text")
    spans = F.col("repeats.spans")
    remaining_text = F.array_join(
        remove_spans(split_words_with_whitespace(text), spans), ""
    )
    deduplicated_text = F.concat(
        F.regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0), remaining_text
    )
    result_columns = {
        "text": F.when(spans.isNull(), text).otherwise(deduplicated_text),
        "n_removed": total_span_length(spans),
        "removed_words": F.coalesce(spans, F.array()),
    }
    join_condition = F.col("doc.doc_id") == F.col("repeats.doc_id")
    joined = docs.alias("doc").join(repeats.alias("repeats"), join_condition, "left")
    return joined.select(merge_result_columns(docs, "doc", result_columns))


def _make_location_records(
    dtype: np.dtype,
    batch: pa.RecordBatch,
    words: Words,
    doc_indices: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    records = np.zeros(len(starts), dtype)
    records["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
    records["position"] = starts - words.bounds[doc_indices]
    return records


def _build_probes(
    batch: pa.RecordBatch, block_size: int, buckets: BucketGrid
) -> pa.RecordBatch:
    """Build one probe per distinct window, plus a resolved hit for each in-batch duplicate."""
    words = Words.of(batch["text"])
    doc_indices, starts = words.windows(block_size)
    hashes = words.window_hashes(starts, block_size)
    hash_ids = factorize(hashes)
    probes = _make_location_records(_PROBE_DTYPE, batch, words, doc_indices, starts)
    probes["hash"] = hashes
    has_anchor = np.zeros(len(hash_ids), bool)
    has_anchor[hash_ids[probes["position"] % block_size == 0]] = True
    probes["is_anchor"] = has_anchor[hash_ids]

    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(hash_ids), prepend=-1))
    local_hits = probes.take(np.flatnonzero(np.bincount(hash_ids)[hash_ids] > 1))
    return _route_to_buckets(
        probes.take(first_indices), hashes[first_indices] >> 32, local_hits, buckets
    )


def _find_probe_hits(records: np.ndarray) -> np.ndarray:
    """Return a bucket's windows that match an indexed block elsewhere, along with those blocks."""
    is_unresolved = ~records["is_settled"]
    hashes = np.ascontiguousarray(records["hash"])
    anchor_hashes = pa.array(hashes[is_unresolved & records["is_anchor"]])
    match_indices = np.flatnonzero(
        is_unresolved & pc.is_in(hashes, anchor_hashes).to_numpy(zero_copy_only=False)
    )
    block_ids = factorize(hashes[match_indices])
    return records.take(
        np.concatenate(
            [
                match_indices[np.bincount(block_ids)[block_ids] > 1],
                np.flatnonzero(~is_unresolved),
            ]
        )
    )


def _build_extensions(
    batch: pa.RecordBatch, min_words: int, buckets: BucketGrid
) -> pa.RecordBatch:
    """Build a record for each ``min_words`` window that starts within a document's ``spans``."""
    words = Words.of(batch["text"])
    spans = batch["spans"].flatten()
    doc_indices = batch["spans"].value_parent_indices().to_numpy()
    span_starts = spans.field("start").to_numpy()
    span_ends = np.minimum(
        spans.field("end").to_numpy(), words.counts[doc_indices] - min_words + 1
    )
    lengths = np.maximum(span_ends - span_starts, 0)
    starts = concat_ranges(words.bounds[doc_indices] + span_starts, lengths)

    extensions = _make_location_records(
        _EXTENSION_DTYPE, batch, words, np.repeat(doc_indices, lengths), starts
    )
    extensions["high"] = words.window_hashes(starts, min_words, seed=1)
    extensions["low"] = words.window_hashes(starts, min_words, seed=2)
    first_occurrences, duplicates = _split_first_and_later_occurrences(extensions)
    return _route_to_buckets(
        first_occurrences, first_occurrences["high"] >> 32, duplicates, buckets
    )


def _select_repeats(records: np.ndarray) -> np.ndarray:
    _, duplicates = _split_first_and_later_occurrences(records[~records["is_settled"]])
    return np.concatenate([duplicates, records[records["is_settled"]]])


def _split_first_and_later_occurrences(
    extensions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split extensions into the first occurrence of each fingerprint and all later occurrences."""
    high, low = (
        factorize(np.ascontiguousarray(extensions[field])) for field in ("high", "low")
    )
    fingerprint_ids = factorize(high * len(low) + low)
    doc_ranks = np.unique(extensions["doc_id"], return_inverse=True)[1]
    locations = doc_ranks << 32 | extensions["position"]
    first_locations = np.full(
        fingerprint_ids.max(initial=-1) + 1, np.iinfo(np.int64).max
    )
    np.minimum.at(first_locations, fingerprint_ids, locations)
    is_duplicate = locations > first_locations[fingerprint_ids]
    first_indices = np.zeros(len(first_locations), np.int64)
    first_indices[fingerprint_ids[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return extensions.take(first_indices), extensions[is_duplicate]


def _route_to_buckets(
    unresolved: np.ndarray, keys: np.ndarray, resolved: np.ndarray, buckets: BucketGrid
) -> pa.RecordBatch:
    """Bucket unresolved records by key. Resolved records only pass through, so any bucket works."""
    resolved["is_settled"] = True
    keys = np.concatenate([keys, _hash_document_ids(resolved)])
    return buckets.pack(np.concatenate([unresolved, resolved]), keys)


def _hash_document_ids(records: np.ndarray) -> np.ndarray:
    return (
        records["doc_id"].astype(np.uint64) * generate_odd_multipliers(1, seed=0) >> 32
    )


def _bucket_by_document(records: np.ndarray, buckets: BucketGrid) -> pa.RecordBatch:
    locations = records[list(_LOCATION_DTYPE.names)].astype(_LOCATION_DTYPE)
    return buckets.pack(locations, _hash_document_ids(locations))


def _merge_ranges(locations: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """Merge the ranges [position - before, position + after) within each document."""
    locations = locations.take(np.lexsort([locations["position"], locations["doc_id"]]))
    doc_ids = locations["doc_id"]
    positions = locations["position"]
    is_span_start = np.ones(len(locations), bool)
    is_span_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (
        np.diff(positions) > before + after
    )
    starts = np.maximum(positions[is_span_start] - before, 0)
    ends = positions[np.roll(is_span_start, -1)] + after
    return pa.record_batch(
        {"doc_id": doc_ids[is_span_start], "start": starts, "end": ends}
    )
