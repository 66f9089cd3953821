"""Test sequence packing by reassembling documents and comparing them with the tokenizer's output."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridweather.errors import InvalidArgument
from gridweather.llm import queries
from gridweather.llm.packing import PackingConfig, assemble_sequences, pack_documents
from gridweather.llm.tokenizing import Vocabulary, WordwiseEncoder
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import (
    documents,
    generate_text,
    read_snapshot_rows,
    with_clashing_columns,
)

EDGE_CASE_STRINGS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "\x85",
    "a",
    "é",
    "'s",
    "7",
    "—",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return WordwiseEncoder(Vocabulary.from_file(path))


def get_validated_piece_lengths(pieces, capacity):
    """Return piece lengths per sequence, asserting that pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert all(
        sum(lengths) <= capacity and min(lengths) > 0 for lengths in sequences.values()
    )
    return sequences


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])

    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == list(map(ids_of, texts))


@pytest.mark.parametrize(
    "run", [*("\n" * n for n in (1000, 1001, 1002, 1_100_001)), "ab" * 550_000], ids=len
)
def test_encoding_matches_tokenizer_on_very_long_runs(encoder, ids_of, run):
    assert encoder.encode(pa.array([f"{run}x"]))[0].tolist() == ids_of(f"{run}x")


def test_snapshot_is_packed_losslessly_with_little_padding(spark, ids_of):
    tokens_by_doc = {
        i: [*ids_of(text), 1]
        for i, text in read_snapshot_rows("documents", "doc_id", "text")
    }

    pieces = queries.describe_packed_pieces(spark, snapshot_dir("sf0.01")).collect()

    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequences = get_validated_piece_lengths(pieces, 2048).values()
    assert packed_counts.total() >= 0.99 * 2048 * len(sequences)
    assert (
        np.mean(
            [{2048 // n for n in lengths} == {len(lengths)} for lengths in sequences]
        )
        > 0.95
    )


def test_edge_case_rows_pack_deterministically_and_assemble_into_padded_sequences(
    spark, path, ids_of
):
    rows = [(i, generate_text(i % 40, i)) for i in range(200)]
    rows += [
        (200, None),
        (None, "no id"),
        rows[30],
        (201, generate_text(20_000, "long")),
        (202, "x" * 50_000),
    ]
    config = PackingConfig(capacity=64, classes=8, lane_documents=50)

    packed_df = pack_documents(
        with_clashing_columns(documents(spark, rows)), path, 1, config
    )

    repacked_df = pack_documents(
        documents(spark, rows[::-1], partitions=5), path, 1, config
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(repacked_df)
    pieces = packed_df.collect()
    lengths = get_validated_piece_lengths(pieces, 64)
    actual = Counter()
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in assemble_sequences(packed_df, 64, 99).collect()
    }
    for p in pieces:
        token_ids = sequences[p.sequence_id][p.offset : p.offset + p.length].tolist()
        actual.update(
            (p.doc_id, position, token_id)
            for position, token_id in enumerate(token_ids, p.start)
        )
    assert actual == Counter(
        (i, *token) for i, text in rows for token in enumerate([*ids_of(text), 1])
    )
    assert all(
        ids[sum(lengths[s]) :].tolist() == [99] * (64 - sum(lengths[s]))
        for s, ids in sequences.items()
    )


def test_every_piece_nearly_fills_its_size_class():
    for n_tokens in range(1, 5000):
        lengths = PackingConfig().piece_lengths(n_tokens)

        assert sum(lengths) == n_tokens
        assert all(2048 % length <= 2048 / 32 for length in lengths)


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(documents(spark, []), path, 1).isEmpty()


def test_rejects_tokenizer_incompatible_with_wordwise_encoding(spark):
    with pytest.raises(InvalidArgument):
        pack_documents(
            documents(spark, []), queries.resolve_tokenizer_path("word_bpe_49k.json"), 1
        )
