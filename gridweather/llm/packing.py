"""Harmonic bin packing of tokenised documents into fixed-capacity sequences.

A piece is in size class k if k such pieces fit in a sequence and k + 1 do not (Lee and Lee, 1985). A
class k sequence holds exactly k pieces, so assignment needs only a row number rather than a search.
Pieces are hash-partitioned into *lanes*, and each lane packs each size class independently.

Standard harmonic packing wastes up to half a sequence. Since documents can be split, one that fits its
class poorly is split into a piece sized for the next class and a remainder, which is handled the same
way. The shortest pieces, and leftovers too few to fill a sequence of their class, are concatenated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.arrays import offsets, slice_text_batches
from gridweather.llm.frames import BATCH_BYTES, div, require, exclusive_prefix_sum
from gridweather.llm.tokenizing import Vocabulary, WordwiseEncoder

ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Padding takes up at most ``1 / classes`` of a size class's sequence.

    The last sequence in a lane may be nearly empty, so ``lane_documents`` should be large.
    """

    capacity: int = 2048
    classes: int = 32
    lane_documents: int = 2048

    def __post_init__(self):
        sizes = (self.capacity, self.classes, self.lane_documents)
        require(min(sizes) >= 1, "capacity, classes and lane size must be at least 1")

    def piece_lengths(self, n_tokens: int) -> list[int]:
        """Return a document's piece lengths: full sequences, then pieces within the padding limit."""
        n_full, remaining = divmod(n_tokens, self.capacity)
        lengths = [self.capacity] * n_full
        while remaining:
            size_class, padding = divmod(self.capacity, remaining)
            within_limit = padding * self.classes <= self.capacity
            lengths.append(
                remaining if within_limit else self.capacity // (size_class + 1)
            )
            remaining -= lengths[-1]
        return lengths


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise (doc_id, text) rows, append ``eos_id`` to each, and assign the pieces to sequences.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, ids), with ``ids`` encoded as
    little-endian uint32. Sequence ids are unique but not consecutive. Executors do not need a copy of
    the tokenizer file. The result is independent of input order and partitioning.

    Every row is treated as a document, including duplicates and rows with a null id. Null text is
    treated as empty, and invalid UTF-8 is read as replacement characters. Other columns are ignored.
    """
    n_lanes = docs_df.count() // config.lane_documents + 1
    return _assign_pieces_to_sequences(
        _tokenize_into_pieces(docs_df, tokenizer_path, eos_id, config), config, n_lanes
    )


def assemble_sequences(pieces_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return (sequence_id, ids, lengths) with each sequence's padded token ids and piece lengths."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, config: PackingConfig
) -> DataFrame:
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.from_file(tokenizer_path))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, BATCH_BYTES):
            encoder = encoder or WordwiseEncoder(Vocabulary(**broadcast_vocab.value))
            ids, token_counts = encoder.encode(batch["text"])
            ids, doc_lengths = (
                np.insert(ids, np.cumsum(token_counts), eos_id),
                token_counts.astype(np.int64) + 1,
            )
            piece_lengths = [
                config.piece_lengths(n_tokens) for n_tokens in doc_lengths.tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(piece_lengths)), list(map(len, piece_lengths))
            )
            piece_offsets = offsets(np.concatenate(piece_lengths))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1] - offsets(doc_lengths)[doc_indices],
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": [
                        piece.tobytes() for piece in np.split(ids, piece_offsets[1:-1])
                    ],
                }
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _assign_pieces_to_sequences(
    pieces_df: DataFrame, config: PackingConfig, n_lanes: int
) -> DataFrame:
    """Assign pieces to sequences in one shuffle. Pieces not in a full bin of their class go to class 0."""
    capacity = config.capacity
    length = F.col("length")
    size_class = F.col("size_class")
    sort_keys = ["luck", "doc_id", "start", "doc_tokens"]
    class_window = Window.partitionBy("lane", "size_class").orderBy(sort_keys)
    unbounded_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_full_bin = (size_class < config.classes) & (F.col("bin") < F.col("full_bins"))
    binned_df = (
        pieces_df.withColumn("luck", F.xxhash64("doc_id", "start", "ids"))
        .withColumns(
            {
                "lane": F.pmod("luck", n_lanes),
                "size_class": div(F.lit(capacity), length),
            }
        )
        .repartition("lane")
        .withColumns(
            {
                "bin": div(F.row_number().over(class_window) - 1, size_class),
                "full_bins": div(F.count("*").over(unbounded_window), size_class),
            }
        )
        .withColumns(
            {
                name: F.when(in_full_bin, F.col(name)).otherwise(0)
                for name in ("size_class", "bin")
            }
        )
        .withColumn(
            "before",
            exclusive_prefix_sum(length, ["lane", "size_class", "bin"], sort_keys),
        )
    )

    # Only the class 0 bin can span several sequences; split pieces that cross a sequence boundary.
    bin_offset = F.col("before")
    seq_index = F.col("lap")
    seq_indices = F.sequence(
        div(bin_offset, capacity), div(bin_offset + length - 1, capacity)
    )
    start = F.greatest(bin_offset, seq_index * capacity)
    end = F.least(bin_offset + length, (seq_index + 1) * capacity)
    slice_offset = start - bin_offset
    slice_length = end - start
    ids = F.col("ids").substr(
        (slice_offset * ID_BYTES + 1).cast("int"), (slice_length * ID_BYTES).cast("int")
    )
    local_seq_id = (F.col("bin") + seq_index) * config.classes + size_class
    return binned_df.withColumn("lap", F.explode(seq_indices)).select(
        "doc_id",
        (F.col("start") + slice_offset).alias("start"),
        slice_length.alias("length"),
        "doc_tokens",
        (local_seq_id * n_lanes + F.col("lane")).alias("sequence_id"),
        (start % capacity).alias("offset"),
        ids.alias("ids"),
    )
