"""Test quality statistics against plain Python, verdicts against labels, and MCD against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gridweather.llm import queries
from gridweather.llm.quality import drop_low_quality, evaluate_quality
from gridweather.llm.robust_covariance import (
    chi_square_quantile,
    consistency_factor,
    fit_groups,
)
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import (
    generate_text,
    read_snapshot_rows,
    table,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def log_determinant(points):
    scatter = consistency_factor(2) * np.cov(points.T, bias=True) + np.eye(2)
    return np.linalg.slogdet(scatter)[1]


@pytest.fixture(scope="module")
def verdicts(spark):
    return queries.evaluate_document_quality(spark, snapshot_dir("sf0.1")).toArrow()


def test_snapshot_statistics_match_python_reference(verdicts):
    rows = read_snapshot_rows("documents", "doc_id", "text", scale="sf0.1")

    assert collect_sorted_rows(verdicts, *BASE_COLUMNS) == sorted(
        expected_base_statistics(*row) for row in rows
    )


def test_verdicts_agree_with_held_out_labels(verdicts):
    labels = dict(read_snapshot_rows("labels", "doc_id", "quality", scale="sf0.1"))
    base_passed_rows = [row for row in verdicts.to_pylist() if not row["base_failed"]]

    low_quality_kept, high_quality_kept = (
        [r["kept"] for r in base_passed_rows if labels.get(r["doc_id"]) == q]
        for q in (0, 1)
    )

    assert np.mean(high_quality_kept) >= 0.995 and np.mean(low_quality_kept) <= 0.1
    assert (True, True) not in collect_sorted_rows(verdicts, "base_failed", "kept")


def test_base_rules_handle_edge_case_rows_and_threshold_boundaries(spark):
    unique_words = split_words(generate_text(26, 1))
    repeated_words = split_words(generate_text(13, 2))
    half_repeated = [*repeated_words, *unique_words, *repeated_words]
    texts = [
        None,
        "",
        " \n\t",
        generate_text(49, 3),
        generate_text(50, 3),
        generate_text(200_000, 4),
        "a b\x1cc 😀<\x0b",
    ]
    texts += [
        " ".join(half_repeated),
        " ".join(repeated_words + unique_words[1:] + repeated_words),
        "x\n \n \nx\r\nx\nx x x x",
    ]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [rows[4], (None, texts[4], "en", None)]

    result = evaluate_quality(
        with_clashing_columns(table(spark, rows, SCHEMA))
    ).toArrow()

    assert Counter(collect_sorted_rows(result, *BASE_COLUMNS)) == Counter(
        expected_base_statistics(*row[:2]) for row in rows
    )
    assert [
        i for i, is_kept in collect_sorted_rows(result, "doc_id", "kept") if is_kept
    ] == [None, 4, 4, 5, 7]


def test_detects_outliers_per_source_with_one_third_contamination(spark):
    def make_text(seed, is_table):
        return generate_text(150, seed).replace(" ", " | " if is_table else " ")

    rows = [(i, make_text(i, i % 3 == 0), "en", "essays") for i in range(60)]
    rows += [(i, make_text(i, i % 3 != 0), "en", "tables") for i in range(60, 120)]
    docs_df = with_clashing_columns(
        table(spark, [*rows, (None, "short", "en", "essays")], SCHEMA)
    )

    filtered_df = drop_low_quality(docs_df)

    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (i,) for i in range(120) if i % 3
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).isEmpty()


def test_mcd_fits_optimal_subset_of_small_group_and_inliers_of_multi_block_group(spark):
    rng = np.random.default_rng(0)
    small_group = np.vstack(
        [rng.normal(size=(9, 2)) * 8, rng.normal(size=(4, 2)) * 8 + 70]
    )
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    outliers = np.tile([40.0, -60.0], (400, 1))
    large_group = np.vstack(
        [rng.multivariate_normal([5, -5], covariance, 4000), outliers]
    )
    rows = [("small", p) for p in small_group.tolist()] + [
        ("large", p) for p in large_group.tolist()
    ]

    models_df = fit_groups(
        table(spark, rows, "group string, point array<double>"), 2, block_points=1000
    )

    models = {row.group: row for row in models_df.collect()}
    best_subset = min(map(np.array, combinations(small_group, 8)), key=log_determinant)
    assert models["small"].centre == pytest.approx(best_subset.mean(axis=0))
    assert models["small"].log_determinant == pytest.approx(
        log_determinant(best_subset)
    )
    whitening = np.array(models["large"].whitening)
    assert models["large"].centre == pytest.approx([5, -5], abs=3)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.3)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)
