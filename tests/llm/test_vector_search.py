"""Tests for nearest-neighbour and inner-product search, checked against brute force."""

import math

import numpy as np
import pytest

from caudal.llm import ball_tree
from caudal.llm.ball_tree import BallTree, InnerProductIndex, TreeSearch
from caudal.llm.multi_index import CodeTables, HammingIndex, Quantizer
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import EMBEDDINGS_SCHEMA, create_df, with_conflicting_columns

INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [-math.inf, 1.0]),
    (905, [1.0, 1.0, 1.0]),
    (None, [1.0, 1.0]),
]


def generate_clustered_vectors(count: int, dimension: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(20, dimension))
    return centroids[rng.integers(20, size=count)] + rng.normal(
        0, 0.2, (count, dimension)
    )


def embeddings(spark, vectors: np.ndarray):
    return with_conflicting_columns(
        create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    )


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = set(vectors) - {query_id}
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(("count", "dimension"), [(3, 2), (700, 16), (40_000, 80)])
def test_probing_returns_exactly_the_codes_within_hamming_radius(count, dimension):
    vectors = generate_clustered_vectors(count, dimension)
    shard = CodeTables.build(
        np.arange(count), vectors, Quantizer.fit(vectors[:500], seed=0)
    )
    for radius in (0, 1, 5, 8, 17, 31, 64):
        for code in shard.codes[:3].tolist():
            expected = np.flatnonzero(
                np.bitwise_count(shard.codes ^ np.uint64(code)) <= radius
            )
            assert np.array_equal(shard.within(code, radius), expected)


def test_learned_rotation_has_lower_quantization_loss_than_initial_random_rotation(
    monkeypatch,
):
    vectors = generate_clustered_vectors(1000, 64)

    def compute_margin():
        quantizer = Quantizer.fit(vectors, seed=0)
        assert np.allclose(quantizer.projection.T @ quantizer.projection, np.eye(64))
        return np.abs((vectors - quantizer.centre) @ quantizer.projection).mean()

    learned_margin = compute_margin()
    monkeypatch.setattr("caudal.llm.multi_index.ROTATION_STEPS", 0)
    assert learned_margin > 1.1 * compute_margin()


@pytest.mark.parametrize("has_clusters", [True, False])
def test_index_trained_on_sample_has_high_recall(spark, has_clusters):
    vectors = (
        generate_clustered_vectors(4000, 48)
        if has_clusters
        else np.random.default_rng(1).normal(size=(4000, 64))
    )
    df = embeddings(spark, vectors)
    index = HammingIndex(df, sample_rows=1000)
    queries_df = df.filter("vec_id % 100 = 0")
    results = collect_sorted_tuples(index.nearest(queries_df))
    hits = 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 4000, 100) for rank in range(1, 11)
    ]
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score in results:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert neighbour_id != query_id and score == pytest.approx(
            distances[neighbour_id], rel=1e-12
        )
        hits += neighbour_id in np.argsort(distances)[1:11]
    assert hits / len(results) >= 0.95
    assert index.measure_recall(queries_df) == pytest.approx(hits / len(results))
    assert index.radius < (16 if has_clusters else 36)


def test_nearest_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (2, [5.0, 0.0]),
        (2, [1.0, 0.0]),
    ]
    df = create_df(
        spark, [*valid_rows, (6, [0.0, 0.0]), *INVALID_VECTORS], EMBEDDINGS_SCHEMA
    )
    results = collect_sorted_tuples(HammingIndex(df).nearest(df))
    assert {row[0] for row in results} == {1, 2, 3, 4}
    assert (
        results[:3]
        == [(1, 1, 2, 0.0), (1, 2, 3, math.sqrt(2)), (1, 3, 4, math.sqrt(2))]
        and len(results) == 12
    )


def test_nearest_breaks_duplicate_ties_by_lowest_id_and_returns_k_results_for_outlier(
    spark,
):
    df = embeddings(spark, np.array([[1.0, 2.0, 3.0]] * 600 + [[-9.0, 0.0, 1.0]]))
    results = collect_sorted_tuples(
        HammingIndex(df, k=3).nearest(df.filter("vec_id IN (1, 600)")),
        "query_id",
        "rank",
        "vec_id",
    )
    assert results == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (600, 1, 0),
        (600, 2, 1),
        (600, 3, 2),
    ]


def test_tree_search_prunes_most_rows_and_prunes_more_with_shared_lower_bound():
    vectors = np.floor(256 * generate_clustered_vectors(8000, 8))
    tree = BallTree.build(np.arange(8000), vectors, leaf_rows=32)
    query_ids = np.arange(50)

    def run_search(lower_bounds):
        search = TreeSearch(
            tree, query_ids, vectors[:50], lower_bounds, np.full(50, 10**6), k=5
        )
        return search.run()[2].tolist(), search.scored_pairs

    scores = (vectors[:50] @ vectors.T).astype(int)
    np.fill_diagonal(scores, -(10**12))
    top_scores = -np.sort(-scores)[:, :5]
    unbounded_scores, unbounded_pair_count = run_search(np.full(50, -(10**11)))
    bounded_scores, bounded_pair_count = run_search(top_scores[:, -1])
    assert unbounded_scores == bounded_scores == top_scores.ravel().tolist()
    assert bounded_pair_count < unbounded_pair_count < 0.3 * scores.size


def test_top_k_matches_brute_force_across_search_rounds_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(ball_tree, "WAVE_GROWTH", 4)
    vectors = generate_clustered_vectors(1500, 6).round(1)
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors)
    result_df = InnerProductIndex(df, scale=4, leaf_rows=8, shard_values=900).top(
        df.filter("vec_id % 50 = 0"), k=5
    )
    quantized_vectors = dict(enumerate(np.floor(4 * vectors).astype(int).tolist()))
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        quantized_vectors, range(0, 1500, 50), 5
    )


def test_top_k_handles_edge_case_rows_large_values_and_fewer_than_k_candidates(spark):
    large = 2**30 + 1
    quantized_vectors = {
        1: [0, 0],
        2: [-1, 3],
        3: [large, 1],
        4: [large, 2],
        5: [large, 1],
        6: [-large, -large],
    }
    valid_rows = [
        (vec_id, [value + 0.5 for value in vector])
        for vec_id, vector in quantized_vectors.items()
    ]
    df = create_df(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (2, [7.0, 7.0]),
            (7, [1e300, 1.0]),
            *INVALID_VECTORS,
        ],
        EMBEDDINGS_SCHEMA,
    )
    assert collect_sorted_tuples(
        InnerProductIndex(df, scale=1).top(df, k=9)
    ) == brute_force_top_k(quantized_vectors, quantized_vectors, 9)


def test_empty_input_returns_no_rows(spark):
    df = create_df(spark, [], EMBEDDINGS_SCHEMA)
    assert (
        HammingIndex(df).nearest(df).collect()
        == InnerProductIndex(df).top(df, k=5).collect()
        == []
    )
