"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridweather.errors import InvalidArgument
from gridweather.llm import jaccard_join, queries, statements
from gridweather.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    read_snapshot_rows,
    query_snapshot,
    with_clashing_columns,
    split_words,
)


def brute_force(rows, shingle_words=5, threshold=0.8):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        shingle_sets[doc_id] = {tuple(words[i : i + shingle_words]) for i in starts}
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / len(shingle_sets[a] | shingle_sets[b]) >= threshold
    ]
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return sorted(
        (doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in shingle_sets
    )


def make_signature_tile(*signatures):
    count = len(signatures)
    columns = {name: [0] * count for name in ("block", "low_block", "high_block")}
    packed = [signature.astype("<u2").tobytes() for signature in signatures]
    return pa.table(columns | {"bands": [2**32 - 1] * count, "signature": packed})


def test_snapshot_clusters_and_degrees_match_brute_force_and_sql(spark):
    clusters = collect_sorted_rows(
        queries.find_near_duplicate_clusters(spark, snapshot_dir("sf0.01"))
    )

    assert clusters == brute_force(read_snapshot_rows("documents", "doc_id", "text"))
    assert clusters == query_snapshot(
        statements.NEAR_DUPLICATE_CLUSTERS_SQL, "documents"
    )


def test_tiling_preserves_dense_clusters_chains_and_borderline_pairs(spark):
    base_text = generate_text(120, "base")
    chain_words = split_words(generate_text(400, "road"))
    boundary_words = split_words(generate_text(14, "exact"))
    texts = [replace_random_words(base_text, seed % 4, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    # These have 10, 8 and 7 shingles: 8 / 10 is exactly the threshold, and 7 / 10 is below it.
    texts += [" ".join(boundary_words[:count]) for count in (14, 12, 11)]
    texts += [
        f"{generate_text(40, 'footer')} {generate_text(30, seed)}" for seed in range(60)
    ]
    rows = list(zip(range(len(texts), 0, -1), texts))

    clusters_df = cluster_near_duplicates(documents(spark, rows), block_shingles=20_000)

    assert collect_sorted_rows(clusters_df) == brute_force(rows)


def test_clusters_edge_case_rows(spark):
    long_text = generate_text(60_000, "long")
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (6, " a\tb "),
        (7, "a b c"),
    ]
    rows += [
        (-8, long_text),
        (9, replace_random_words(long_text, 50, 1)),
        (10, "x " * 5000),
        (11, "x x x x x"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, rows[4], rows[6], (None, "a b")])
    )

    assert collect_sorted_rows(cluster_near_duplicates(docs_df)) == brute_force(rows)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(30, 1)
    rows = [
        (3, text),
        (1, replace_random_words(text, 3, 1)),
        (2, generate_text(30, 2)),
        (None, text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    deduplicated_df = drop_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=2, threshold=0.6)
    )

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (2,)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**20 * (1 - grid) ** 12

    assert SimilarityConfig().posterior(20, 32) == pytest.approx(
        density[grid > 0.8].sum() / density.sum()
    )


def test_prunes_pair_below_first_round_match_threshold():
    min_matches = SimilarityConfig().least_matches()
    signature = np.arange(128)
    at_threshold = signature.copy()
    below_threshold = signature.copy()
    at_threshold[min_matches[0] : 16] += 1000
    below_threshold[min_matches[0] - 1 : 16] += 1000

    assert jaccard_join._find_candidate_pairs(
        make_signature_tile(signature, at_threshold), 4, min_matches
    ).tolist() == [[0], [1]]
    assert (
        jaccard_join._find_candidate_pairs(
            make_signature_tile(signature, below_threshold), 4, min_matches
        ).size
        == 0
    )


def test_minhash_similarity_estimate_is_unbiased():
    shingles = (
        np.random.default_rng(0).integers(2**63, size=(400, 100)).astype(np.uint64) * 2
    )
    offsets = np.arange(0, 400 * 90 + 1, 90)

    left, right = (
        jaccard_join._compute_minhash_signatures(subset.ravel(), offsets)
        for subset in (shingles[:, :90], shingles[:, 10:])
    )

    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.15)


@pytest.mark.parametrize(
    "setting", [{"threshold": 0.1}, {"threshold": 2}, {"shingle_words": 0}]
)
def test_rejects_config_that_would_miss_similar_pairs(setting):
    with pytest.raises(InvalidArgument):
        SimilarityConfig(**setting)
