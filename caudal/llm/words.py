"""Vectorised tokenisation and word hashing for batches of texts, avoiding a Python object per word."""

from collections.abc import Sequence

import numpy as np
import xxhash

from caudal.llm.arrays import offsets

WHITE_SPACE = b" \t\n\v\f\r"

# Longer words are hashed one at a time.
MAX_VECTORISED_WORD_LENGTH = 32

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The fractional part of the golden ratio in 64 bits, and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words:
    """Word offsets for a batch of texts. A word is a maximal sequence of bytes not in ``separators``.

    ``data`` holds the concatenated texts, each preceded by a space whose offset is in ``text_starts``. Word ``i`` spans
    ``lengths[i]`` bytes from ``starts[i]``. Text ``t`` has ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        self.data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.text_starts = offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes."""
        lengths = self.lengths if prefix is None else np.minimum(self.lengths, prefix)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * _GOLDEN)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, MAX_VECTORISED_WORD_LENGTH, 8):
            remaining = lengths[pending_indices] - offset
            block = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] + block)
            pending_indices = pending_indices[remaining > 8]
        for word_index, start in zip(pending_indices, self.starts[pending_indices]):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_index]]
            )
        return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``ngram_size`` hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for position in range(1, ngram_size):
        combined *= _GOLDEN
        combined ^= combined >> np.uint64(32)
        combined += hashes[position : position + num_ngrams]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)
