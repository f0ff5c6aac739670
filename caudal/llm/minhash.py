"""Shingling, MinHash signatures, LSH banding, and similarity predicates for shingle sets and signatures."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

from caudal.llm.arrays import offsets, concat_ranges
from caudal.llm.words import Words, mix64, hash_ngrams

# Takes a member's index and an array of candidate indices, and returns a mask of the candidates linked to that member.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def num_bands_for_similarity(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the number of bands needed to miss a pair of this Jaccard similarity with at most ``miss_probability``."""
    collision_prob = similarity**rows_per_band
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


def compute_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, along with the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = Words([text.lower() for text in texts])
    # Zero-pad each text so that short texts still produce one full-width shingle.
    text_starts = words.first[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.first[-1] + width * len(texts), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_ngrams(padded, width)[concat_ranges(text_starts, counts)]
    set_offsets = offsets(counts)

    for start, stop in pairwise(set_offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[set_offsets] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, set_offsets)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Signatures have ``bands * rows`` MinHash values and match if at least ``agreements`` are equal."""

    bands: int
    rows: int
    agreements: int
    seed: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_probability: float, max_hashes: int, seed: int
    ) -> "Banding":
        """Choose the most rows per band within ``max_hashes`` and the strictest agreement threshold for ``similarity``.

        The banding and the threshold each miss a pair of this similarity with at most ``miss_probability``.
        """
        rows_per_band = 1
        while (rows_per_band + 1) * num_bands_for_similarity(
            similarity, rows_per_band + 1, miss_probability
        ) <= max_hashes:
            rows_per_band += 1
        num_bands = num_bands_for_similarity(
            similarity, rows_per_band, miss_probability
        )
        num_hashes = num_bands * rows_per_band
        binomial_pmf = (
            math.comb(num_hashes, n)
            * similarity**n
            * (1 - similarity) ** (num_hashes - n)
            for n in range(num_hashes + 1)
        )
        return cls(
            num_bands,
            rows_per_band,
            sum(cdf <= miss_probability for cdf in accumulate(binomial_pmf)),
            seed,
        )

    def minima(self, shingles: np.ndarray, set_offsets: np.ndarray) -> np.ndarray:
        """Return one row of MinHash values per set, using universal hashes ``a * x + b mod 2^32``; zeros if empty."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            1 << 32, size=(2, self.bands * self.rows), dtype=np.uint32
        )
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(set_offsets))
        starts = set_offsets[non_empty]
        hashed = np.empty_like(keys)
        minhashes = np.zeros((len(set_offsets) - 1, len(multipliers)), np.uint32)
        for column, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments)
        ):
            np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
            minhashes[non_empty, column] = np.minimum.reduceat(hashed, starts)
        return minhashes

    def buckets(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one row per set with a 64-bit bucket key per band, salted by position to keep bands distinct."""
        salted = mix64(
            minhashes.astype(np.uint64)
            | np.arange(minhashes.shape[1], dtype=np.uint64) << np.uint64(32)
        )
        return (
            salted.reshape(len(minhashes), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minhashes: np.ndarray) -> list[bytes]:
        """Truncate each set's MinHash values to one byte each. The resulting collisions can only add candidates."""
        return [row.tobytes() for row in minhashes.astype(np.uint8)]

    def signature_test(self, signatures: Sequence[bytes]) -> LinkPredicate:
        """Build a predicate that links signatures that are equal in at least ``agreements`` positions."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        return (
            lambda index, candidates: (matrix[candidates] == matrix[index]).sum(
                axis=1, dtype=np.uint16
            )
            >= self.agreements
        )


def jaccard_test(sets: Sequence[bytes], similarity: Fraction) -> LinkPredicate:
    """Build a predicate that links sets with a Jaccard index of at least ``similarity``, using integer arithmetic."""
    sizes = np.array([len(shingles) // 8 for shingles in sets])
    _, shingle_ids, frequency = np.unique(
        np.frombuffer(b"".join(sets), np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    # Only shingles that occur in multiple sets can be in an intersection, so only those get a bit in each set's bitmap.
    is_shared = frequency > 1
    shared_mask = is_shared[shingle_ids]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[shared_mask]
    bit_indices = offsets(is_shared)[shingle_ids[shared_mask]]
    bitmaps = np.zeros((len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_ids, bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    def is_linked(index: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[index]).sum(
            axis=1, dtype=np.int64
        )
        return (
            overlap * similarity.denominator
            >= (sizes[candidates] + sizes[index] - overlap) * similarity.numerator
        )

    return is_linked
