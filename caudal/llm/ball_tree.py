"""Exact maximum inner-product search by ball-tree branch and bound (Ram and Gray, 2012).

For a ball with centre ``c`` and radius ``r``, ``dot(q, c) + r|q|`` is an upper bound on the score of any point. In each
shard's tree, a query visits the child with the higher bound first and prunes nodes that can't beat its k-th score.
Shards are searched in rounds of increasing size, each using the k-th score from earlier rounds as its threshold.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, desc, floor, lit, transform

from caudal.llm.vectors import (
    VALUES_PER_SHARD,
    ShardedIndex,
    top_k_per_query,
    filter_finite_vectors,
    to_matrix,
    store_vectors,
)
from caudal.storage.workspace import Scratch

LEAF_SIZE = 256
# Each search round multiplies the cumulative number of shards searched by this factor.
WAVE_GROWTH = 8

# Below this squared norm, the inner product of any two vectors fits in a long.
MAX_SQUARED_LENGTH = 2.0**62
# Below this limit, integer sums are exact in double precision.
FLOAT64_EXACT_LIMIT = 2.0**52
# Relative tolerance added to upper bounds, well above any floating-point rounding error.
BOUND_TOLERANCE = 1e-9

_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max


class BallTree(NamedTuple):
    """Ball tree for one shard, stored as a complete binary tree: node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Node ``n`` covers rows ``spans[n, 0]`` to ``spans[n, 1]`` (exclusive), and ``least_ids[n]`` is their minimum id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_SIZE
    ) -> "BallTree":
        """Build the tree by splitting each node at the median along the axis between two distant points."""
        ids = ids.copy()
        vectors = vectors.astype(np.float64)
        num_internal_nodes = (1 << ((len(ids) - 1) // leaf_rows).bit_length()) - 1
        spans, node_stats = [(0, len(ids))], []
        for node in range(2 * num_internal_nodes + 1):
            start, stop = spans[node]
            points = vectors[start:stop]
            centre = points.mean(axis=0)
            distances = np.linalg.norm(points - centre, axis=1)
            radius = distances.max() + BOUND_TOLERANCE * (
                distances.max() + np.linalg.norm(centre)
            )
            node_stats.append((centre, radius, ids[start:stop].min()))
            if node < num_internal_nodes:
                left_pivot = points[distances.argmax()]
                right_pivot = points[
                    np.linalg.norm(points - left_pivot, axis=1).argmax()
                ]
                order = start + np.argsort(
                    points @ (right_pivot - left_pivot), kind="stable"
                )
                ids[start:stop], vectors[start:stop] = ids[order], vectors[order]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        return cls(ids, vectors, np.array(spans), *map(np.array, zip(*node_stats)))


class TreeSearch:
    """Top-k search of one tree for a batch of queries, vectorized over queries that follow the same path.

    Each query's top-k list is initialized to its threshold: the k-th score and id from other shards, which a row
    must outrank.
    """

    def __init__(
        self,
        tree: BallTree,
        query_ids,
        queries,
        threshold_scores,
        threshold_ids,
        k: int,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._queries, axis=1)
        row_norm_bound = np.linalg.norm(tree.centres[0]) + tree.radii[0]
        self._number_type = (
            np.float64
            if row_norm_bound * self._lengths.max() < FLOAT64_EXACT_LIMIT
            else np.int64
        )
        self._floor_scores = threshold_scores[:, None]
        self._floor_ids = threshold_ids[:, None]
        self._scores, self._ids = self._floor_scores.repeat(
            k, axis=1
        ), self._floor_ids.repeat(k, axis=1)
        self.scored_pairs = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and scores of each query's top-k rows that outrank its threshold."""
        query_indices = np.arange(len(self._queries))
        self._visit(0, query_indices, self._bounds(0, query_indices))
        query_idx, rank_idx = np.nonzero(
            _ranks_higher(self._scores, self._ids, self._floor_scores, self._floor_ids)
        )
        return (
            self._query_ids[query_idx],
            self._ids[query_idx, rank_idx],
            self._scores[query_idx, rank_idx],
        )

    def _bounds(self, node: int, active: np.ndarray) -> np.ndarray:
        bounds = (
            self._queries[active] @ self._tree.centres[node]
            + self._lengths[active] * self._tree.radii[node]
        )
        return np.floor(np.minimum(bounds, 1.5 * MAX_SQUARED_LENGTH)).astype(np.int64)

    def _visit(self, node: int, active: np.ndarray, bounds: np.ndarray) -> None:
        active = active[
            _ranks_higher(
                bounds,
                self._tree.least_ids[node],
                self._scores[active, -1],
                self._ids[active, -1],
            )
        ]
        if not len(active):
            return
        left, right = 2 * node + 1, 2 * node + 2
        if left >= len(self._tree.spans):
            self._score_leaf(slice(*self._tree.spans[node]), active)
            return
        left_bounds = self._bounds(left, active)
        right_bounds = self._bounds(right, active)
        left_first = left_bounds >= right_bounds
        self._visit(left, active[left_first], left_bounds[left_first])
        self._visit(right, active, right_bounds)
        self._visit(left, active[~left_first], left_bounds[~left_first])

    def _score_leaf(self, rows: slice, active: np.ndarray) -> None:
        ids = self._tree.ids[rows]
        points = self._tree.vectors[rows].astype(self._number_type, copy=False)
        scores = (
            self._queries[active].astype(self._number_type, copy=False) @ points.T
        ).astype(np.int64)
        scores[self._query_ids[active, None] == ids] = _NO_SCORE - 1
        self.scored_pairs += scores.size

        is_better = _ranks_higher(
            scores, ids, self._scores[active, -1:], self._ids[active, -1:]
        )
        improved_mask = is_better.any(axis=1)
        candidate_mask = is_better.any(axis=0)
        if improved_mask.any():
            active = active[improved_mask]
            all_scores = np.hstack(
                [self._scores[active], scores[improved_mask][:, candidate_mask]]
            )
            all_ids = np.hstack(
                [self._ids[active], np.tile(ids[candidate_mask], (len(active), 1))]
            )
            top_k_indices = np.lexsort((all_ids, ~all_scores))[
                :, : self._scores.shape[1]
            ]
            self._scores[active] = np.take_along_axis(all_scores, top_k_indices, axis=1)
            self._ids[active] = np.take_along_axis(all_ids, top_k_indices, axis=1)


class InnerProductIndex:
    """Index of ``embedding`` vectors keyed by ``vec_id``, with each component ``x`` quantized to ``floor(scale * x)``.

    Rows with a null id are dropped, as are vectors that are null, empty, non-finite, not of the most common dimension,
    or large enough to overflow a score (norm of at least 2^31 after scaling). Zero vectors are kept. Rows are
    deduplicated by id, keeping the smallest vector in sort order. Other columns are ignored.
    """

    def __init__(
        self,
        rows: DataFrame,
        scale: float = 256,
        leaf_rows: int = LEAF_SIZE,
        shard_values: int = VALUES_PER_SHARD,
    ):
        if leaf_rows < 2:
            raise ValueError("leaf_rows must be at least 2.")
        self._scale = scale
        with Scratch() as scratch:
            vectors = store_vectors(self._quantized(rows), scratch.store)
            self._shards = ShardedIndex(
                vectors,
                BallTree,
                partial(BallTree.build, leaf_rows=leaf_rows),
                shard_values,
            )

    def top(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` integer inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries use the same schema and filtering rules as the indexed rows. Self-matches (same id) are excluded.
        Ranks start at 1 and ties go to the smaller id. A query with fewer than ``k`` candidates returns all of them,
        or no rows if it has none. Each search round is materialized, so executor loss recomputes at most one round.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        search_fn = partial(_search_shard, k=k)
        with Scratch() as scratch:
            prepared_df = scratch.store(
                self._shards.queries(self._quantized(queries_df))
            )
            unbounded_df = prepared_df.selectExpr(
                "*", "bigint(NULL) AS floor_score", "bigint(NULL) AS floor_id"
            )
            candidates_df, shards_searched = (
                self._shards.search(unbounded_df, search_fn, "long", range(1)),
                1,
            )
            while shards_searched < self._shards.count:
                top_k_df = scratch.store(
                    top_k_per_query(candidates_df, desc("score"), k)
                )
                thresholds_df = top_k_df.filter(f"rank = {k}").selectExpr(
                    "query_id", "score AS floor_score", "vec_id AS floor_id"
                )
                shard_range = range(
                    shards_searched,
                    min(shards_searched * WAVE_GROWTH, self._shards.count),
                )
                new_candidates_df = self._shards.search(
                    prepared_df.join(thresholds_df, "query_id", "left"),
                    search_fn,
                    "long",
                    shard_range,
                )
                candidates_df, shards_searched = (
                    top_k_df.drop("rank").unionByName(new_candidates_df),
                    shard_range.stop,
                )
            return scratch.keep(
                scratch.store(top_k_per_query(candidates_df, desc("score"), k))
            )

    def _quantized(self, rows: DataFrame) -> DataFrame:
        scaled_df = filter_finite_vectors(rows).withColumn(
            "vector", transform("vector", lambda x: x * float(self._scale))
        )
        within_norm_limit = (
            aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
            < MAX_SQUARED_LENGTH
        )
        return scaled_df.filter(within_norm_limit).withColumn(
            "vector", transform("vector", lambda x: floor(x))
        )


def _search_shard(tree: BallTree, block: pa.RecordBatch, k: int):
    queries = to_matrix(block["vector"], tree.vectors.shape[1])
    threshold_scores = block["floor_score"].fill_null(_NO_SCORE).to_numpy()
    threshold_ids = block["floor_id"].fill_null(_NO_ID).to_numpy()
    return TreeSearch(
        tree, block["query_id"].to_numpy(), queries, threshold_scores, threshold_ids, k
    ).run()


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | (scores == other_scores) & (ids < other_ids)
