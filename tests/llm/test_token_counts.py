"""Test token counts against brute-force segmentation and an independent unigram tokenizer."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from gridweather.llm import queries
from gridweather.llm.token_counts import (
    ScoredTrie,
    UnigramModel,
    count_tokens,
    aggregate_token_counts,
)
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import documents, read_snapshot_rows, with_clashing_columns

MODEL = UnigramModel(
    {"▁": -3, "a": -2, "b": -2, "▁a": -2, "ab": -1, "▁ab": -9, "bb": -4}, -20
)


def enumerate_segmentations(model, text):
    """Return (cost, token count) for every possible segmentation of the text."""
    if not text:
        return [(0, 0)]
    scores = model.log_probabilities
    prefixes = [
        (len(piece), -score, 1)
        for piece, score in scores.items()
        if text.startswith(piece)
    ]
    if text[0] not in scores:
        n_bytes = len(text[0].encode())
        prefixes.append((1, -n_bytes * model.byte_log_probability, n_bytes))
    return [
        (prefix_cost + cost, prefix_count + count)
        for end, prefix_cost, prefix_count in prefixes
        for cost, count in enumerate_segmentations(model, text[end:])
    ]


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=12
    ),
    st.lists(st.text("abé€", max_size=8), max_size=10),
    st.sampled_from([3, 1000]),
)
def test_trie_finds_most_probable_segmentation_and_breaks_ties_by_fewest_tokens(
    scores, texts, max_nodes
):
    model = UnigramModel(scores, -3)
    trie = ScoredTrie(model, max_nodes)

    assert list(map(trie.count, texts)) == [
        min(enumerate_segmentations(model, text))[1] for text in texts
    ]


def test_shared_prefix_is_scored_once():
    trie = ScoredTrie(MODEL)

    for pre_token in ("▁abab", "▁abba", "▁ab", "▁abab"):
        trie.count(pre_token)

    assert len(trie) == len("▁abab") + len("ba")


def test_trie_respects_max_nodes_for_text_without_spaces():
    trie = ScoredTrie(MODEL, max_nodes=10)

    assert trie.count("ab" * 1000) == 1000
    assert len(trie) == 10


def test_snapshot_counts_match_reference_unigram_tokenizer(spark):
    model = UnigramModel.from_sentencepiece(
        queries.resolve_tokenizer_path("piece_bpe_32k.model")
    )
    fallback = [(f"<0x{byte:02X}>", model.byte_log_probability) for byte in range(256)]
    pieces = [("<unk>", 0.0), *fallback, *model.log_probabilities.items()]
    reference_tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=True)
    )
    expected = sorted(
        (
            doc_id,
            len(
                reference_tokenizer.encode(
                    ["▁" + word for word in text.split(" ")], is_pretokenized=True
                )
            ),
        )
        for doc_id, text in read_snapshot_rows("documents", "doc_id", "text")
    )

    counts_df = queries.count_document_tokens(spark, snapshot_dir("sf0.01"))

    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected


def test_counts_tokens_for_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "ab€\n"),
        (4, "ab€\n"),
        (5, "ab" * 300_000),
    ]

    counts_df = count_tokens(with_clashing_columns(documents(spark, rows)), MODEL)

    expected = [
        (None, 1, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (4, 1, 6),
        (4, 1, 6),
        (5, 1, 300_001),
    ]
    assert collect_sorted_rows(counts_df) == expected
    assert collect_sorted_rows(aggregate_token_counts(counts_df, [])) == [
        (7, 300_016, pytest.approx(300_016 / 6))
    ]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, []), MODEL).isEmpty()
