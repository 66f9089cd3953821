"""Test line deduplication against a single-pass, pure-Python reference implementation."""

import random
from itertools import accumulate, combinations, islice, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from gridweather.llm import line_dedup, queries
from gridweather.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_udf,
    read_snapshot_rows,
    with_clashing_columns,
    split_words,
)

PASSAGE = generate_text(360, "passage")


def split_into_chunks(lines, min_lines=2):
    hashes = [xxhash.xxh64_intdigest(line, seed=42) for line in lines]
    unsigned_scores = [
        curr ^ (prev << 1 | prev >> 63) % 2**64
        for curr, prev in zip(hashes, [0, *hashes])
    ]
    scores = [(score + 2**63) % 2**64 for score in unsigned_scores]
    boundaries = [
        i + 1
        for i in range(min_lines - 1, len(lines) - min_lines)
        if all(
            scores[i] < scores[j]
            for j in range(i - min_lines + 1, i + min_lines)
            if j != i
        )
    ]
    return [lines[a:b] for a, b in zip([0, *boundaries], [*boundaries, len(lines)])]


def counts(lines, min_lines):
    return (
        len("\n".join(lines).encode()) >= 32
        and sum(bool(split_words(line)) for line in lines) >= min_lines
    )


def passages_of(lines, min_lines):
    spans = set(
        pairwise(accumulate(map(len, split_into_chunks(lines, min_lines)), initial=0))
    )
    for i in (i for i, line in enumerate(lines) if split_words(line)):
        forward_spans = (
            (i, j + 1) for j in range(i, len(lines)) if split_words(lines[j])
        )
        backward_spans = ((j, i + 1) for j in range(i, -1, -1) if split_words(lines[j]))
        for candidate_spans in (forward_spans, backward_spans):
            spans.update(
                islice(
                    (
                        (a, b)
                        for a, b in candidate_spans
                        if counts(lines[a:b], min_lines)
                    ),
                    1,
                )
            )
    spans.add((0, len(lines)))
    return sorted((a, b) for a, b in spans if counts(lines[a:b], min_lines))


def brute_force(rows, min_lines=2, passages=passages_of):
    first_occurrence_ends, results = {}, []
    for doc_id, text in sorted(rows):
        removed_indices, lines = set(), text.split("\n")
        for start, end in passages(lines, min_lines):
            if first_occurrence_ends.setdefault(
                tuple(lines[start:end]), (doc_id, end)
            ) <= (doc_id, start):
                removed_indices.update(range(start, end))
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return results


def make_shifted_copies():
    return [
        (i, f"{generate_text(12 * i + 1, i)}\n{PASSAGE}\n{generate_text(30, -i - 0.5)}")
        for i in range(8)
    ]


def test_snapshot_deduplication_matches_brute_force(spark):
    expected = brute_force(read_snapshot_rows("documents", "doc_id", "text"))

    assert (
        collect_sorted_rows(queries.deduplicate_lines(spark, snapshot_dir("sf0.01")))
        == expected
    )
    assert any(num_removed for _, _, num_removed in expected)


@pytest.mark.parametrize("min_lines", [1, 3])
def test_deduplicates_passage_at_any_offset_and_keeps_first_occurrence(
    spark, min_lines
):
    rows = make_shifted_copies()

    result_df = remove_repeated_chunks(documents(spark, rows), min_lines)

    actual = collect_sorted_rows(result_df, "doc_id", "text", "n_removed_lines")
    assert actual == brute_force(rows, min_lines)
    assert actual[0][2] == 0 and all(
        15 <= num_removed <= 30 for _, _, num_removed in actual[1:]
    )
    assert not uses_python_udf(result_df)


def test_line_insertion_preserves_distant_chunk_boundaries(spark):
    lines = PASSAGE.split("\n")

    original, shifted = (
        spark.range(1)
        .select(*(line_chunks(F.lit(x)) for x in (lines, ["new", *lines])))
        .first()
    )

    assert {c.start for c in original if c.start > 3} == {
        c.start - 1 for c in shifted if c.start > 4
    }
    assert min(end - start for start, end in original) >= 2 and len(original) > 5


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_chunk_hash", lambda content: F.length(content) % 2
    )
    rows = make_shifted_copies()

    result_df = remove_repeated_chunks(documents(spark, rows))

    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, "long", per_line=5)
    rows = [
        (1, PASSAGE),
        (2, PASSAGE),
        (3, ""),
        (4, "\n" * 99),
        (5, "\n" * 99),
        (6, "a\nb"),
        (7, "a\nb"),
    ]
    rows += [
        (8, f"{long_text}\n{long_text}"),
        (9, generate_text(40, 1, 40)),
        (10, generate_text(40, 1, 40)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, rows[0], (None, PASSAGE), (0, None)])
    )

    result_df = remove_repeated_chunks(
        docs_df.withColumn("n_removed_lines", F.lit("old"))
    )

    expected = [(None, PASSAGE, 0), (0, None, 0), (1, PASSAGE, 0), *brute_force(rows)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "text", "n_removed_lines") == expected
    )
    assert result_df.columns == [*docs_df.columns, "n_removed_lines", "removed_lines"]
    assert (2, "", 30) in expected


def test_keeps_only_first_passage_of_repeated_line(spark):
    # Reaching the 32-byte minimum takes two 20-byte lines, or eleven "ab" lines plus ten newlines.
    line = "x" * 20
    rows = [
        (1, "\n".join(["head", *[line] * 200, "tail"])),
        (2, "\n".join(["ab"] * 200)),
    ]

    long_line_row, short_line_row = (
        remove_repeated_chunks(documents(spark, rows)).orderBy("doc_id").collect()
    )

    assert long_line_row == (1, f"head\n{line}\n{line}\ntail", 198, [(3, 201)])
    assert short_line_row == (2, "\n".join(["ab"] * 11), 189, [(11, 200)])


def test_removes_entire_short_passage_regardless_of_chunk_boundaries(spark):
    lines = PASSAGE.split("\n")
    excerpts = list(
        enumerate((lines[i : i + n] for n in (2, 3, 4, 5) for i in range(25)), 1)
    )
    rows = [
        (i, "\n".join([f"before {i}", *excerpt, f"after {i}"]))
        for i, excerpt in excerpts
    ]

    result_df = remove_repeated_chunks(documents(spark, [(0, PASSAGE), *rows]))

    expected = [(i, f"before {i}\nafter {i}", len(excerpt)) for i, excerpt in excerpts]
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed_lines") == [
        (0, PASSAGE, 0),
        *expected,
    ]


def test_removes_duplicate_passage_including_short_and_blank_lines(spark):
    body = f"a\nb\nc\n{PASSAGE}\nd\ne\n\nf\ng\nh"
    rows = [
        (1, f"\n\n{body}\n\n"),
        (2, f"\n\n{body}\n\n"),
        (3, f"own\n{body}\nend"),
        (4, "g\nh"),
    ]

    result_df = remove_repeated_chunks(documents(spark, rows))

    expected = [(*rows[0], 0), (2, "", 43), (3, "own\nend", 39), (4, "g\nh", 0)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "text", "n_removed_lines") == expected
    )


def test_matches_exhaustive_span_comparison(spark):
    def list_all_spans(lines, min_lines):
        return [
            (a, b)
            for a, b in combinations(range(len(lines) + 1), 2)
            if counts(lines[a:b], min_lines)
        ]

    rng = random.Random(0)
    lines = ["a", "bb", "é" * 3, "d" * 9, "e" * 15, "f" * 16, "g" * 40]
    rows = [(i, "\n".join(rng.choices([*lines, str(i)], k=25))) for i in range(60)]

    result_df = remove_repeated_chunks(documents(spark, rows))

    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force(rows, passages=list_all_spans)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
