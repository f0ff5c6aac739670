"""Test connected components and near-duplicate detection against brute-force references."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from caudal.llm import linking, near_duplicates
from caudal.llm.components import find_connected_components
from caudal.llm.minhash import Banding, compute_shingle_sets
from caudal.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from caudal.session import SHUFFLE_PARTITIONS, TASK_ROWS
from tests.comparing import collect_sorted_tuples
from tests.costs import configured, count_tasks_by_stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    create_df,
    generate_prose,
    with_conflicting_columns,
)


def min_reachable_nodes(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if components[src] != components[dst]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def brute_force_near_duplicates(
    texts: dict[int, str], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        }
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    components = min_reachable_nodes(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def assign_random_ids(texts: list[str]) -> dict[int, str]:
    return dict(zip(random.Random(0).sample(range(-50, 10**6), len(texts)), texts))


def test_finds_connected_components_of_chain_hub_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(100, 400))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(160)]
    components_df = find_connected_components(
        create_df(
            spark,
            [*edges, *edges[:9], (None, 3), (800, None)],
            "node long, target long",
        )
    )
    expected = min_reachable_nodes(range(700), edges)
    assert collect_sorted_tuples(components_df) == [
        (node, component) for node, component in expected.items() if node != component
    ]


def test_salting_hub_node_preserves_its_component(spark, as_on_a_cluster):
    edges_df = create_df(
        spark, [(150, leaf) for leaf in range(300)], "node long, target long"
    )
    assert collect_sorted_tuples(find_connected_components(edges_df)) == [
        (node, 0) for node in range(1, 300)
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_banding_bounds_false_negative_rate_at_threshold(similarity):
    banding = Banding.for_similarity(similarity, 1e-6, 288, seed=0)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-6
    num_hashes = banding.bands * banding.rows
    probabilities = [
        math.comb(num_hashes, n) * similarity**n * (1 - similarity) ** (num_hashes - n)
        for n in range(num_hashes + 1)
    ]
    assert (
        sum(probabilities[: banding.agreements])
        <= 1e-6
        < sum(probabilities[: banding.agreements + 1])
    )


def test_minhash_collisions_match_jaccard_and_are_independent_within_a_band():
    banding = Banding.for_similarity(0.8, 1e-6, 288, seed=0)
    spans = (range(90), range(10, 100))
    texts = [
        " ".join(f"{pair}-{word}" for word in span)
        for pair in range(200)
        for span in spans
    ]
    signatures = banding.minima(
        *compute_shingle_sets([text.encode() for text in texts], 1)
    )
    buckets = banding.buckets(signatures)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.01)
    assert np.mean(buckets[::2] == buckets[1::2]) == pytest.approx(
        0.8**banding.rows, abs=0.02
    )


def test_matches_brute_force_when_buckets_and_clusters_span_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 12)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 12)
    monkeypatch.setattr(linking, "CROWDED_BLOCKS", 1)
    base_text = generate_prose(1, 150)
    boilerplate = generate_prose(2, 60)
    chain_words = generate_prose(3, 400).split()
    unique_words = [f"n{i}" for i in range(22)]
    texts = assign_random_ids(
        [
            *[base_text, base_text.upper()] * 40,
            *(replace_words(base_text, seed, 1 + seed % 6) for seed in range(120)),
            # Pairs of outliers from the large cluster that match only each other.
            *(
                replace_words(
                    replace_words(base_text, 500 + pair, 5), 600 + pair, num_edits
                )
                for pair in range(10)
                for num_edits in (0, 1)
            ),
            # A chain of sliding windows whose first and last documents do not overlap.
            *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
            *(
                f"{boilerplate} {generate_prose(seed, 10 + seed % 30)}"
                for seed in range(10, 70)
            ),
            # Boundary cases: a Jaccard similarity of 17/20 meets the threshold exactly, and 14/17 falls below it.
            *(" ".join(unique_words[:num_words]) for num_words in (22, 19, 16)),
        ]
    )
    expected = brute_force_near_duplicates(texts, 3, 85)
    assert (
        collect_sorted_tuples(
            find_near_duplicates(create_df(spark, list(texts.items())), 3, 0.85)
        )
        == expected
    )
    assert 80 < sum(is_kept for *_, is_kept in expected) < 150


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    compared_nodes = set()
    original_stray_tiles = linking._stray_tiles
    monkeypatch.setattr(
        linking,
        "_stray_tiles",
        lambda df: compared_nodes.update(collect_sorted_tuples(df, "node"))
        or original_stray_tiles(df),
    )
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 4)
    monkeypatch.setattr(linking, "CROWDED_BLOCKS", 0)
    texts = {
        doc_id: f"{generate_prose(0, 70)} {generate_prose(doc_id, 25)}"
        for doc_id in range(1, 300)
    }
    texts[300] = texts[7] + " end"
    assert collect_sorted_tuples(
        find_near_duplicates(create_df(spark, list(texts.items())), 3, 0.85)
    ) == brute_force_near_duplicates(texts, 3, 85)
    assert 0 < len(compared_nodes) < 30


def test_handles_edge_case_documents(spark, as_on_a_cluster):
    long_text = dict(EDGE_CASE_DOCUMENTS)[5]
    extra_rows = [
        (30, None),
        (31, ""),
        (32, "ONE\tid"),
        (33, "with two texts"),
        (34, "É"),
        (35, "é"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *extra_rows,
        (36, long_text + " end"),
        (37, "no id at all"),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicates(with_conflicting_columns(create_df(spark, rows)))
    )
    duplicate_of = {32: 3, 33: 3, 36: 5}
    expected = Counter(
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
        for doc_id, _ in rows
    )
    assert (
        Counter(
            (doc_id, component, is_kept) for doc_id, _, component, is_kept in actual
        )
        == expected
    )
    assert {(7, 0), (-3, 0), (2, 0), (4, 1), (9, 1)} <= {row[:2] for row in actual}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, generate_prose(1)),
        (2, replace_words(generate_prose(1), 0, 1)),
        (4, generate_prose(2)),
        (4, generate_prose(2)),
        (5, None),
        (6, None),
        (None, "a"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows)).select(
        "kept", "count", "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []


def test_only_expensive_stages_use_all_shuffle_partitions(spark):
    num_partitions = 5 * spark.sparkContext.defaultParallelism
    words = generate_prose(3, 200).split()
    texts = assign_random_ids(
        [" ".join(words[start : start + 100]) for start in range(0, 100, 6)]
    )
    with configured(
        spark,
        {
            SHUFFLE_PARTITIONS: num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        result_df, task_counts = count_tasks_by_stage(
            spark,
            lambda: find_near_duplicates(
                create_df(spark, list(texts.items())), 3, 0.85
            ),
        )
    assert collect_sorted_tuples(result_df) == brute_force_near_duplicates(texts, 3, 85)
    assert sum(count >= num_partitions for count in task_counts) <= 6


def test_components_are_unchanged_when_edges_span_multiple_tasks(spark):
    edges = [
        *((150, leaf) for leaf in range(300)),
        *((node, node + 1) for node in range(300, 306)),
    ]
    with configured(spark, {TASK_ROWS: 50}):
        actual = collect_sorted_tuples(
            find_connected_components(create_df(spark, edges, "node long, target long"))
        )
    assert actual == [
        (node, component)
        for node, component in min_reachable_nodes(range(307), edges).items()
        if node != component
    ]
