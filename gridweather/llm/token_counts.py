"""Token counting for unigram tokenizers, with segmentation scores cached by prefix.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie and computes the Viterbi forward score once per node; a
pre-token's final node stores its token count. No shuffle is required.
"""

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.arrays import offsets, sum_segments, slice_text_batches
from gridweather.llm.frames import quoted, require

# A task resets its trie once it reaches this many nodes (about 60 MB).
MAX_TRIE_NODES = 500_000

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"

# Scores are fixed-point integers with this many units per nat, so sums and ties are exact.
_UNITS_PER_NAT = 2**20
_CODE_POINTS = 0x110000
_SLICE_BYTES = 2**23


@dataclass(frozen=True)
class UnigramModel:
    """Piece log-probabilities, with a per-byte fallback for out-of-vocabulary characters."""

    log_probabilities: Mapping[str, float]
    byte_log_probability: float

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model. Rank-based models such as BPE are scored using Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(weights / weights.sum())
        return cls(
            dict(zip(model.id_to_piece(ids), scores.tolist())), float(scores.min()) - 10
        )


class ScoredTrie:
    """A trie of pre-tokens that caches the cost and token count of each prefix's best segmentation."""

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES):
        costs = {
            piece: _log_prob_to_cost(score)
            for piece, score in model.log_probabilities.items()
        }
        # Index every piece suffix so the backward search can stop once no longer piece can match.
        self._costs = {
            piece[i:]: math.inf for piece in costs for i in range(len(piece))
        } | costs
        self._byte_cost = _log_prob_to_cost(model.byte_log_probability)
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def count(self, pre_token: str) -> int:
        """Insert a pre-token, scoring only new prefixes, and return its token count."""
        if len(self) >= self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token[: self._max_nodes]:
            edge = node * _CODE_POINTS + ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = len(self._forward)
                self._score(pre_token, path)
            path.append(node)
        return (
            self._tokens[node]
            if len(path) > len(pre_token)
            else self._count_on(pre_token, path)
        )

    def _count_on(self, pre_token: str, prefix_path: list[int]) -> int:
        """Finish counting a pre-token that is too long for the trie, using temporary nodes."""
        path = array("q", prefix_path)
        first_temp_node = len(self._forward)
        while len(path) <= len(pre_token):
            self._score(pre_token, path)
            path.append(len(self._forward) - 1)
        n_tokens = self._tokens[-1]
        del self._forward[first_temp_node:], self._tokens[first_temp_node:]
        return n_tokens

    def _score(self, pre_token: str, path: Sequence[int]) -> None:
        """Score and append the next node on ``path``, minimising cost and then token count."""
        costs = self._costs
        forward = self._forward
        token_counts = self._tokens
        end = len(path)
        best_cost, best_count = math.inf, 0
        if costs.get(pre_token[end - 1], math.inf) == math.inf:
            n_bytes = len(pre_token[end - 1].encode(errors="surrogateescape"))
            best_cost = forward[path[-1]] + n_bytes * self._byte_cost
            best_count = token_counts[path[-1]] + n_bytes
        for start in range(end - 1, -1, -1):
            cost = costs.get(pre_token[start:end])
            if cost is None:
                break
            cost += forward[path[start]]
            if (
                cost < best_cost
                or cost == best_cost
                and token_counts[path[start]] < best_count
            ):
                best_cost = cost
                best_count = token_counts[path[start]] + 1
        forward.append(best_cost)
        token_counts.append(best_count)

    def _clear(self) -> None:
        self._children, self._forward, self._tokens = (
            {},
            array("q", [0]),
            array("q", [0]),
        )


def count_tokens(
    docs: DataFrame, model: UnigramModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_pre_tokens`` and ``n_tokens`` for each row's ``text``.

    As in SentencePiece, a leading space is added and every space starts a pre-token. Each pre-token
    is segmented into its most probable pieces, preferring fewer pieces on ties. Null or empty text
    has zero tokens. Rows are counted independently, so null and duplicate ids are preserved.
    """
    result_columns = ["n_pre_tokens", "n_tokens"]
    require(
        not {"text", *result_columns} & set(keep),
        "kept columns cannot be the text or the counts",
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (dict(model.log_probabilities), model.byte_log_probability)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = ScoredTrie(UnigramModel(*broadcast_model.value))
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pre_tokens = pc.split_pattern(batch["text"].cast(pa.large_binary()), b" ")
            encoded = pre_tokens.flatten().dictionary_encode()
            distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
            tokens_per_word = [
                trie.count(SPACE_MARK + word.decode(errors="surrogateescape"))
                for word in distinct_words
            ]
            n_pre_tokens = (
                pre_tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            )
            n_tokens = sum_segments(
                np.array(tokens_per_word, np.int64)[encoded.indices.to_numpy()],
                offsets(n_pre_tokens),
            )
            yield pa.record_batch(
                [*batch.columns[:-1], n_pre_tokens, n_tokens], [*keep, *result_columns]
            )

    text = F.nullif(F.replace("text", F.lit(SPACE_MARK), F.lit(" ")), F.lit(""))
    texts = docs.select(*map(quoted, keep), text.alias("text"))
    schema = (
        texts.schema[:-1].add(result_columns[0], "long").add(result_columns[1], "long")
    )
    return texts.mapInArrow(count_partition_tokens, schema)


def aggregate_token_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate :func:`count_tokens` output by group, with fertility (mean tokens per pre-token)."""
    return counts.groupBy(*by).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.try_divide(F.sum("n_tokens"), F.sum("n_pre_tokens")).alias("fertility"),
    )


def _log_prob_to_cost(log_probability: float) -> int:
    return round(-log_probability * _UNITS_PER_NAT)
