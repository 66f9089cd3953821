"""Test substring deduplication against a brute-force sliding-window implementation."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from gridweather.llm import queries, records, statements, substring_dedup
from gridweather.llm.substring_dedup import find_repeats, remove_repeats
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import (
    documents,
    generate_text,
    read_snapshot_rows,
    query_snapshot,
    with_clashing_columns,
    split_words,
)


def brute_force(rows, length=20):
    """Return (doc_id, remaining words, removed word count) for each deduplicated document."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                removed_positions.update(range(start, start + length))
            seen.add(window)
        results.append(
            (
                doc_id,
                [w for i, w in enumerate(words) if i not in removed_positions],
                len(removed_positions),
            )
        )
    return results


def collect_dedup_results(result):
    return [
        (i, split_words(text), n)
        for i, text, n in collect_sorted_rows(result, "doc_id", "text", "n_removed")
    ]


def test_snapshot_deduplication_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            len(remaining_words) + n_removed,
            n_removed,
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, remaining_words, n_removed in brute_force(
            read_snapshot_rows("documents", "doc_id", "text")
        )
    ]

    assert (
        collect_sorted_rows(queries.deduplicate_passages(spark, snapshot_dir("sf0.01")))
        == expected
    )
    assert query_snapshot(statements.DEDUPLICATE_PASSAGES_SQL, "documents") == expected


@pytest.mark.parametrize("fan_out", [3, records.FAN_OUT])
def test_finds_full_duplicate_spans_at_any_offset_and_ignores_short_ones(
    spark, fan_out
):
    rows, expected = [], []
    for case, (offset, length) in enumerate(
        (s, n) for s in range(11) for n in (19, 20, 21, 57)
    ):
        passage = generate_text(length, f"passage {case}")
        rows.append(
            (
                -case - 1,
                f"{generate_text(offset, f'a{case}')} {passage} {generate_text(case % 3, f'b{case}')}",
            )
        )
        rows.append(
            (
                case,
                f"{generate_text(case % 7, f'c{case}')} {passage} {generate_text(case % 2, f'd{case}')}",
            )
        )
        expected += [(case, case % 7, case % 7 + length)] * (length >= 20)

    spans_df = find_repeats(
        documents(spark, rows, partitions=8), bucket_bytes=2000, fan_out=fan_out
    )

    assert collect_sorted_rows(spans_df) == expected


@pytest.mark.parametrize("length", [1, 7, 12])
def test_deduplication_is_exact_for_two_word_vocabulary(spark, length):
    rng = random.Random(length)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(60)]

    result_df = remove_repeats(
        documents(spark, rows, partitions=7), length, bucket_bytes=900
    )

    assert collect_dedup_results(result_df) == brute_force(rows, length)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    passage = generate_text(25, "passage")
    long_text = generate_text(150_000, "long")
    rows = [
        (1, passage),
        (2, f"\t a \n{passage}  z\r\n"),
        (3, ""),
        (4, "x " * 9000),
        (5, f"{long_text} {long_text}"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, rows[0], (None, passage), (0, None)])
    )

    result = remove_repeats(docs_df).toArrow()

    unchanged_rows = [
        (None, split_words(passage), 0),
        (0, [], 0),
        (1, split_words(passage), 0),
    ]
    assert collect_dedup_results(result) == unchanged_rows + brute_force(rows)
    assert {(0, None), (2, "\t a \nz\r\n")} <= set(
        collect_sorted_rows(result, "doc_id", "text")
    )
    assert result.column_names == [*docs_df.columns, "n_removed", "removed_words"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_phrase_shared_by_all_documents_does_not_skew_buckets():
    texts = [
        f"{generate_text(10, 'phrase')} {generate_text(2, seed)}"
        for seed in range(3000)
    ]
    batch = pa.record_batch({"doc_id": range(3000), "text": texts})

    packed = substring_dedup._build_probes(batch, 10, records.BucketGrid(20))

    sizes = [len(value) for value in packed["records"].to_pylist()]
    assert max(sizes) < 1.3 * np.mean(sizes)


def test_routes_records_to_correct_buckets_with_limited_fan_out(spark):
    input_records = np.array(
        [(n, -n, 0) for n in range(1000)],
        [("a", "<u2"), ("b", "<i8"), records.ROUTING_FIELD],
    )
    buckets = records.BucketGrid(300, fan_out=16)

    packed = pa.table(buckets.pack(input_records, input_records["a"]))
    bucketed_df = buckets.apply(
        spark.createDataFrame(packed),
        input_records.dtype,
        lambda bucket_records: pa.record_batch({"b": [np.sort(bucket_records["b"])]}),
        "b array<long>",
    )

    assert packed.num_rows <= 16
    assert collect_sorted_rows(bucketed_df) == sorted(
        (sorted(input_records["b"][bucket_id::300]),) for bucket_id in range(300)
    )
