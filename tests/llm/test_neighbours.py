"""Test nearest-neighbour search against a brute-force reference implementation."""

import itertools
import math

import numpy as np
import pytest

from gridweather.llm import queries
from gridweather.llm.neighbours import (
    StableHashing,
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import read_snapshot_rows, table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, query_ids, k):
    vectors = dict(rows)
    results = []
    for query_id in sorted(query_ids):
        candidates = [
            (i, v)
            for i, v in rows
            if i != query_id and len(v) == len(vectors[query_id])
        ]
        nearest = sorted(
            (math.dist(vectors[query_id], vector), i) for i, vector in candidates
        )[:k]
        results += [
            (query_id, rank + 1, i, pytest.approx(d, rel=1e-12))
            for rank, (d, i) in enumerate(nearest)
        ]
    return results


def test_snapshot_search_has_exact_distances_and_at_least_90_percent_recall(spark):
    rows = read_snapshot_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    vectors = dict(rows)
    expected = brute_force(rows, [i for i, _ in rows if i % 100 == 0], 10)

    actual = collect_sorted_rows(
        queries.find_embedding_neighbours(spark, snapshot_dir("sf0.1"))
    )

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        d == pytest.approx(math.dist(vectors[q], vectors[i]), rel=1e-12)
        for q, _, i, d in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_skewed_bucket_is_split_and_fully_searched(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16)).repeat(50, axis=0) * 5 + rng.normal(
        size=(1500, 16)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = table(spark, rows, SCHEMA)
    query_df = embeddings_df.filter("vec_id % 20 = 0")

    approx_df = find_nearest_neighbours(query_df, embeddings_df, cell_values=2000)
    exact_df = find_exact_neighbours(query_df, embeddings_df)

    assert collect_sorted_rows(exact_df) == brute_force(rows, range(0, 1500, 20), 10)
    assert collect_sorted_rows(approx_df.filter("query_id % 3 = 0")) == brute_force(
        rows, range(0, 1500, 60), 10
    )
    assert measure_recall(approx_df, exact_df) >= 0.9
    assert measure_recall(exact_df.filter("rank <= 4"), exact_df) == pytest.approx(0.4)


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [1e30, 1.0]),
        (5, [1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
    ]
    invalid_rows += [
        (11, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        valid_rows[0],
        (2, [9.0, 9.0]),
    ]
    embeddings_df = with_clashing_columns(
        table(spark, valid_rows + invalid_rows, SCHEMA)
    )

    assert collect_sorted_rows(
        find_nearest_neighbours(embeddings_df, embeddings_df)
    ) == brute_force(valid_rows, range(1, 6), 10)


def test_close_vectors_far_from_the_origin_are_ranked_exactly(spark):
    rows = list(
        enumerate((1e9 + np.random.default_rng(4).normal(size=(200, 8))).tolist())
    )
    embeddings_df = table(spark, rows, SCHEMA)

    assert collect_sorted_rows(
        find_exact_neighbours(embeddings_df.filter("vec_id < 5"), embeddings_df)
    ) == brute_force(rows, range(5), 10)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], SCHEMA)

    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()


def test_probes_select_most_probable_buckets_and_meet_target_recall():
    hashing = StableHashing(radius=1.0, tables=2, projections=7)
    rng = np.random.default_rng(2)
    coordinates = hashing.coordinates(rng.normal(size=(1, 32)))[0]
    neighbour_buckets = hashing.buckets(
        coordinates + rng.normal(size=(40_000, 2, 7)) / 3
    )
    perturbations = np.array(list(itertools.product((-1, 0, 1), repeat=7)))[:, None]

    buckets, probabilities = hashing.probes(coordinates, recall=0.9)

    assert (np.diff(probabilities) <= 0).all()
    assert np.isin(buckets, hashing.buckets(coordinates + perturbations)).all()
    assert [(neighbour_buckets == b).sum() / 40_000 for b in buckets] == pytest.approx(
        probabilities, abs=0.01
    )
    assert np.isin(neighbour_buckets, buckets).any(axis=1).mean() == pytest.approx(
        0.9, abs=0.01
    )
    unprobed_buckets = neighbour_buckets[~np.isin(neighbour_buckets, buckets)]
    assert (
        np.unique(unprobed_buckets, return_counts=True)[1].max()
        < 40_000 * 2 * probabilities[-1]
    )


def test_query_on_clustered_data_selects_few_candidates():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 32)).repeat(20, axis=0) * 4 + rng.normal(
        size=(4000, 32)
    )
    hashing = StableHashing(radius=8.0)
    coordinates = hashing.coordinates(vectors)

    is_candidate = np.isin(
        hashing.buckets(coordinates), hashing.probes(coordinates[0], 0.97)[0]
    ).any(axis=1)

    assert is_candidate[:20].mean() >= 0.9 and is_candidate.mean() < 0.05
