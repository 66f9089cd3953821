"""Quality filtering of documents whose text statistics are outliers for their language and source.

Two heuristic rules run first: a minimum word count and a maximum fraction of repeated words. Documents
that pass are used to fit a robust centre and covariance per language and source, which low-quality
documents cannot skew while they are a minority. Documents too far from the centre are rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.llm.arrays import factorize, sum_segments, slice_text_batches
from gridweather.llm.frames import (
    BATCH_BYTES,
    broadcast_if_small,
    prepare_lookup_table,
    require,
    use_small_batches,
    materialise,
)
from gridweather.llm.robust_covariance import (
    BLOCK_POINTS,
    chi_square_quantile,
    fit_groups,
    mahalanobis,
)
from gridweather.llm.words import WORD_PATTERN, Words

# Characters that are frequent in markup, tables and spam, and rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Maps each variance-stabilised feature expression to its noise level in short, clean text.
# Document length is deliberately excluded because being long does not indicate low quality.
FEATURE_NOISE = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``false_alarms`` is the false positive rate for normally distributed features."""

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-4

    def __post_init__(self):
        require(self.min_words >= 1, "a document without words cannot be judged")
        require(
            0 < self.false_alarms < 1, "the share of false alarms must lie in (0, 1)"
        )

    @property
    def max_distance(self) -> float:
        return chi_square_quantile(1 - self.false_alarms, len(FEATURE_NOISE)) ** 0.5


def evaluate_quality(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return each row's id, ``STATISTICS``, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    Takes (doc_id, text, lang, source) and ignores other columns. Every row is treated as a document,
    including duplicates and rows with a null id. Null text has no words. Null is a valid language or
    source. Documents that fail the heuristic rules get a null distance and are excluded from the fit.
    Groups of six documents or fewer are too small to detect outliers, so all are kept.
    """
    columns = ["doc_id", *STATISTICS, "base_failed", "kept", "distance"]
    return _score_documents(docs_df, rules, block_points).select(columns)


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    rejected_df = materialise(
        _score_documents(docs_df, rules, BLOCK_POINTS)
        .filter("NOT kept")
        .select("doc_id", "version")
    )
    join_condition = [
        docs_df["doc_id"].eqNullSafe(rejected_df["doc_id"]),
        _version_hash(docs_df) == rejected_df["version"],
    ]
    return docs_df.join(prepare_lookup_table(rejected_df), join_condition, "left_anti")


def _score_documents(
    docs_df: DataFrame, rules: QualityRules, block_points: int
) -> DataFrame:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    n_features = len(FEATURE_NOISE)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    feature_vector = F.array(
        *(F.expr(feature) / noise for feature, noise in FEATURE_NOISE.items())
    )
    with use_small_batches(docs_df.sparkSession):
        stats_df = materialise(_measure_documents(docs_df))
    stats_df = stats_df.withColumns(
        {"base_failed": base_failed, "point": F.when(~base_failed, feature_vector)}
    )
    models_df = fit_groups(
        stats_df.filter(~base_failed).select("group", "point"), n_features, block_points
    )
    distance = mahalanobis(F.col("point"), F.col("centre"), F.col("whitening"))
    return (
        stats_df.join(
            broadcast_if_small(models_df, models_df.count() * (n_features + 2) ** 2),
            "group",
            "left",
        )
        .withColumn("distance", distance)
        .withColumn("kept", ~base_failed & (F.col("distance") <= rules.max_distance))
    )


def _version_hash(docs_df: DataFrame) -> Column:
    """Hash the columns that determine the quality result, to distinguish rows that share an id."""
    return F.xxhash64(docs_df["text"], _group_key(docs_df))


def _group_key(docs_df: DataFrame) -> Column:
    return F.md5(F.to_json(F.struct(docs_df["lang"], docs_df["source"])))


def _measure_documents(docs_df: DataFrame) -> DataFrame:
    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            key_columns = {name: batch[name] for name in ("doc_id", "version", "group")}
            yield pa.record_batch(
                key_columns | _compute_text_statistics(batch["text"].fill_null(""))
            )

    texts_df = docs_df.select(
        "doc_id",
        _version_hash(docs_df).alias("version"),
        _group_key(docs_df).alias("group"),
        "text",
    )
    schema = ", ".join(
        [texts_df.schema[:-1].toDDL(), *(f"{name} long" for name in STATISTICS)]
    )
    return texts_df.mapInArrow(measure_batches, schema)


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    n_lines, n_dup_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": words.total(
            pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line in that text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    doc_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = factorize(lines.flatten().filter(has_word))
    first_indices = np.unique(
        doc_indices * len(line_ids) + line_ids, return_index=True
    )[1]
    n_lines, n_distinct = (
        np.bincount(indices, minlength=len(texts))
        for indices in (doc_indices, doc_indices[first_indices])
    )
    return n_lines, n_lines - n_distinct


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words covered by an n-gram that occurs more than once in that text."""
    doc_indices, starts = words.windows(REPEAT_WINDOW_WORDS)
    ngram_ids = words.window_ids(starts, REPEAT_WINDOW_WORDS, scope=doc_indices)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return sum_segments(is_repeated, words.bounds)
