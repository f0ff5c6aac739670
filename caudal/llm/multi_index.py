"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantization (Gong and Lazebnik, 2011). Each
shard splits the codes into ``m`` substrings and indexes each one. Two codes within Hamming distance ``r`` differ by at
most ``r // m`` bits in some substring, so probing to that radius retrieves all of them. Candidates are then reranked
by exact distance.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, exists, lit, pmod, xxhash64

from caudal.llm.arrays import sorted_unique, offsets, concat_ranges
from caudal.llm.vectors import (
    VALUES_PER_SHARD,
    ShardedIndex,
    top_k_per_query,
    filter_finite_vectors,
    to_matrix,
    store_vectors,
)
from caudal.storage.workspace import Scratch

CODE_BITS = 64
SUBSTRING_BITS = range(8, 17)
ROTATION_STEPS = 30
# Number of sample vectors whose exact neighbours are used to calibrate the search radius.
CALIBRATION_QUERIES = 1000


class Quantizer(NamedTuple):
    """Binary quantizer that centres and rotates a vector, then keeps the sign of each component."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Quantizer":
        """Learn a rotation of the sample's principal components that minimizes quantization error."""
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        normalized = _normalize_rows(sample - centre)
        components = np.linalg.eigh(normalized.T @ normalized).eigenvectors[
            :, -CODE_BITS:
        ]
        reduced = normalized @ components
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(reduced.shape[1], CODE_BITS))
        )
        for _ in range(ROTATION_STEPS):
            rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation))
        return cls(centre, components @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as a 64-bit code."""
        return (
            np.packbits(
                _normalize_rows(vectors - self.centre) @ self.projection > 0, axis=1
            )
            .view("<u8")
            .ravel()
        )


class CodeTables(NamedTuple):
    """Substring lookup tables for one shard. Substring ``s`` covers bits ``cuts[s]`` to ``cuts[s + 1]``, exclusive.

    ``rows[s]`` holds the row indices sorted by that substring, and ``starts[s, v]`` is the offset of value ``v``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    cuts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, quantizer: Quantizer
    ) -> "CodeTables":
        """Build the lookup tables, choosing a substring width that gives roughly one bucket per row."""
        codes = quantizer.codes(vectors)
        width = min(max(len(ids).bit_length(), SUBSTRING_BITS[0]), SUBSTRING_BITS[-1])
        bit_offsets = np.linspace(
            0, CODE_BITS, math.ceil(CODE_BITS / width) + 1
        ).astype(int)
        substrings = [
            _extract_bits(codes, low, high).astype(np.int32)
            for low, high in pairwise(bit_offsets.tolist())
        ]
        rows = np.array(
            [np.argsort(substring, kind="stable") for substring in substrings], np.int32
        )
        starts = np.array(
            [
                offsets(np.bincount(substring, minlength=1 << width))
                for substring in substrings
            ],
            np.int32,
        )
        return cls(ids, vectors, codes, bit_offsets, rows, starts)

    def within(self, code: int, radius: int, at_least: int = 0) -> np.ndarray:
        """Return the row indices within Hamming distance ``radius``, widening it as needed to find ``at_least`` rows."""
        probed, matches = [], None
        for current_radius, rows in enumerate(self._probes(code)):
            probed.append(rows)
            if current_radius >= min(radius, CODE_BITS):
                candidates = np.concatenate(probed)
                hamming_distances = np.bitwise_count(
                    self.codes.take(candidates) ^ np.uint64(code)
                )
                matches = sorted_unique(
                    candidates.compress(hamming_distances <= current_radius)
                )
                if len(matches) >= min(at_least, len(self.ids)):
                    break
        return matches

    def _probes(self, code: int) -> Iterator[np.ndarray]:
        """Yield candidate rows, widening one substring's radius per step. Steps 0 to ``r`` cover Hamming radius ``r``."""
        for step in range(CODE_BITS + 1):
            flips, table = divmod(step, len(self.rows))
            low, high = self.cuts[table : table + 2].tolist()
            buckets = _extract_bits(code, low, high) ^ _generate_flip_masks(
                high - low, flips
            )
            starts = self.starts[table].take(buckets)
            ends = self.starts[table, 1:].take(buckets)
            yield self.rows[table].take(concat_ranges(starts, ends - starts))


class HammingIndex:
    """Approximate Euclidean nearest neighbour index over ``embedding``, keyed by ``vec_id``.

    The rotation is learned from at most ``sample_rows`` vectors. ``radius`` is the smallest Hamming radius that reaches
    the target ``recall`` of the exact ``k`` nearest neighbours in that sample. The full table is denser, so this is
    conservative. Data without structure needs a large radius and gains little over a full scan.

    Rows with a null id are dropped, as are vectors that are null, empty, zero, non-finite or not of the most common
    dimension. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """

    def __init__(
        self,
        rows: DataFrame,
        k: int = 10,
        recall: float = 0.98,
        sample_rows: int = 10_000,
        seed: int = 0,
        shard_values: int = VALUES_PER_SHARD,
    ):
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be at least 1, and recall above 0 and at most 1.")
        with Scratch() as scratch:
            vectors = store_vectors(_filter_searchable_vectors(rows), scratch.store)
            sample_key = pmod(xxhash64("vec_id", lit(seed)), lit(max(vectors.count, 1)))
            sample_df = (
                vectors.rows.filter(sample_key < sample_rows)
                .orderBy(sample_key, "vec_id")
                .limit(sample_rows)
            )
            sample = to_matrix(sample_df.toArrow()["vector"], vectors.dimension)
            self.k = k
            self.quantizer = Quantizer.fit(sample, seed)
            self.radius = _calibrate_radius(
                sample, self.quantizer.codes(sample), k, recall
            )
            build_fn = partial(CodeTables.build, quantizer=self.quantizer)
            self._shards = ShardedIndex(vectors, CodeTables, build_fn, shard_values)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, ``score`` (distance).

        Queries follow the same schema and filtering rules as the indexed rows. A query never matches the row with its
        own id. Ties are broken by the smaller id. With fewer than ``k`` candidates, all are returned (possibly none).
        """
        return self._search(queries, self.radius)

    def measure_recall(self, queries: DataFrame) -> float:
        """Return the recall of ``nearest`` against a brute-force scan, or 1 if there are no true neighbours."""
        retrieved = self.nearest(queries).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        exact_with_hits = self._search(queries, None).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return exact_with_hits.selectExpr("ifnull(avg(ifnull(hit, 0)), 1D)").first()[0]

    def _search(self, queries: DataFrame, radius: int | None) -> DataFrame:
        search_fn = partial(
            _search_shard, quantizer=self.quantizer, radius=radius, k=self.k
        )
        candidates = self._shards.search(
            self._shards.queries(_filter_searchable_vectors(queries)),
            search_fn,
            "double",
        )
        return top_k_per_query(candidates, asc("score"), self.k)


def _filter_searchable_vectors(rows: DataFrame) -> DataFrame:
    return filter_finite_vectors(rows).filter(exists("vector", lambda x: x != 0))


def _search_shard(
    shard: CodeTables,
    block: pa.RecordBatch,
    quantizer: Quantizer,
    radius: int | None,
    k: int,
):
    """Rerank the rows within ``radius`` of each query's code by exact distance, or all rows if ``radius`` is None."""
    queries = to_matrix(block["vector"], shard.vectors.shape[1])
    results = []
    for query_id, query, code in zip(
        block["query_id"].to_pylist(), queries, quantizer.codes(queries).tolist()
    ):
        rows = (
            np.arange(len(shard.ids))
            if radius is None
            else shard.within(code, radius, at_least=k + 1)
        )
        rows = rows[shard.ids[rows] != query_id]
        differences = shard.vectors.take(rows, axis=0)
        differences -= query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        shortlist = np.flatnonzero(
            distances <= (np.partition(distances, k)[k] if len(rows) > k else np.inf)
        )
        # Rows are sorted by id, so a stable sort breaks ties by id.
        top_k = shortlist[np.argsort(distances[shortlist], kind="stable")[:k]]
        results.append(
            (np.full(len(top_k), query_id), shard.ids[rows[top_k]], distances[top_k])
        )
    return map(np.concatenate, zip(*results))


def _calibrate_radius(
    sample: np.ndarray, codes: np.ndarray, k: int, recall: float
) -> int:
    if len(sample) <= k + 1:
        return CODE_BITS
    squared_norms = np.einsum("ij,ij->i", sample, sample)
    hamming_distances = []
    for query_index in np.unique(
        np.linspace(0, len(sample) - 1, CALIBRATION_QUERIES).astype(int)
    ):
        distance_scores = squared_norms - 2 * (sample @ sample[query_index])
        distance_scores[query_index] = np.inf
        hamming_distances.append(
            np.bitwise_count(
                codes[np.argpartition(distance_scores, k)[:k]] ^ codes[query_index]
            )
        )
    return int(np.quantile(hamming_distances, recall, method="higher"))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _extract_bits(codes, low: int, high: int):
    return codes >> low & (1 << high - low) - 1


@cache
def _generate_flip_masks(width: int, flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``flips`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) == flips)
