"""Split text into words on ASCII whitespace and build sliding word windows (n-grams)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridweather.llm.arrays import (
    factorize,
    generate_odd_multipliers,
    offsets,
    concat_ranges,
    sum_segments,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_words_with_whitespace(text: Column) -> Column:
    """Split text into words, keeping each word's trailing whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = split_texts.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        word_counts = sum_segments(
            is_word, offsets(split_texts.value_lengths().to_numpy())
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            offsets(word_counts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over each text's words."""
        return sum_segments(word_values.to_numpy()[self.ids], self.bounds)

    def padded(self, length: int) -> "Words":
        """Right-pad shorter texts to ``length`` words with empty strings, skipping texts with no words."""
        pad_counts = np.where(self.counts > 0, np.maximum(length - self.counts, 0), 0)
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        ids = np.insert(
            self.ids, np.repeat(self.bounds[1:], pad_counts), len(self.vocabulary)
        )
        return Words(vocabulary, ids, offsets(self.counts + pad_counts))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in ``ids`` of each ``length``-word window in a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def window_ids(
        self, starts: np.ndarray, length: int, scope: np.ndarray | int = 0
    ) -> np.ndarray:
        """Assign window ids that are equal if and only if the words and ``scope`` match."""
        vocab_size = len(self.vocabulary)
        keys = np.zeros(len(starts), np.int64) + scope
        for offset in range(length):
            if (int(keys.max(initial=0)) + 1) * vocab_size >= 2**63:
                keys = factorize(keys)
            keys = keys * vocab_size + self.ids[starts + offset]
        return factorize(keys)

    def window_hashes(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Return 64-bit window hashes. Unlike window ids, these are comparable across batches."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = (xxhash.xxh3_64_intdigest(word, seed) for word in words)
        word_hashes = np.fromiter(digests, np.uint64, len(words))[self.ids]
        rolling_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
        for offset, multiplier in enumerate(generate_odd_multipliers(length, seed)):
            rolling_hashes += (
                word_hashes[offset : offset + len(rolling_hashes)] * multiplier
            )
        return rolling_hashes[starts]
