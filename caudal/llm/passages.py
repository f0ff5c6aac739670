"""Split texts into passages and extract character, word length, repetition and hashed bag-of-words features."""

import string
from collections.abc import Sequence

import numpy as np

from caudal.llm.arrays import offsets, concat_ranges
from caudal.llm.words import Words, mix64, hash_ngrams

PASSAGE_WORDS = 64

# The relative frequency of each byte class in a passage is a feature. Unlisted bytes fall into one extra class.
BYTE_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
)
# Cap for the word length histogram, in bytes. Longer words are counted in the last bin.
MAX_WORD_LENGTH = 16
# Number of hash buckets for the bag-of-words features.
WORD_BUCKETS = 32

NUM_FEATURES = len(BYTE_CLASSES) + 1 + MAX_WORD_LENGTH + WORD_BUCKETS + 5

_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
_SYMBOL_CLASSES = [
    BYTE_CLASSES.index(char.encode()) for char in string.punctuation if char not in ".,"
]
_PASSAGE_BITS = np.uint64(24)


def extract_passage_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` values in [0, 1] per passage, and the row offsets delimiting each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. A text with no words
    produces one passage.
    """
    words = Words(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    doc_offsets = offsets(passage_counts)
    doc_indices = np.repeat(np.arange(len(texts)), passage_counts)
    index_in_doc = concat_ranges(np.zeros(len(texts), int), passage_counts)
    word_starts = (
        words.first[doc_indices]
        + index_in_doc * words.counts[doc_indices] // passage_counts[doc_indices]
    )
    word_counts = np.diff(word_starts, append=words.first[-1])
    byte_starts = np.where(
        index_in_doc == 0,
        words.text_starts[doc_indices],
        np.append(words.starts, 0)[word_starts],
    )
    byte_counts = np.diff(byte_starts, append=words.text_starts[-1])

    class_ids = np.frombuffer(
        words.data.translate(_BYTE_TO_CLASS), np.uint8, words.text_starts[-1]
    )
    class_frequencies = _normalized_histograms(
        class_ids, byte_counts, len(BYTE_CLASSES) + 1
    )
    hashes = words.hashes()
    passage_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    doc_salted_hashes = hashes + mix64(np.arange(len(texts), dtype=np.uint64)).repeat(
        words.counts
    )
    repeats = (
        passage_ids[1:][doc_salted_hashes[1:] == doc_salted_hashes[:-1]],
        _find_repeat_passages(
            hashes
            + mix64(np.arange(len(word_counts), dtype=np.uint64)).repeat(word_counts),
            passage_ids,
        ),
        _find_repeat_passages(hash_ngrams(doc_salted_hashes, 3), passage_ids[2:]),
    )
    columns = [
        np.sqrt(class_frequencies),
        np.sqrt(class_frequencies[:, _SYMBOL_CLASSES].sum(axis=1)),
        _normalized_histograms(
            np.minimum(words.lengths, MAX_WORD_LENGTH) - 1, word_counts, MAX_WORD_LENGTH
        ),
        _normalized_histograms(
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.uint8),
            word_counts,
            WORD_BUCKETS,
        ),
        *(
            np.bincount(ids, minlength=len(word_counts)) / np.maximum(word_counts, 1)
            for ids in repeats
        ),
        word_counts / PASSAGE_WORDS,
    ]
    return np.column_stack(columns).astype(np.float32), doc_offsets


def _normalized_histograms(
    bin_ids: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Split ``bin_ids`` into consecutive segments of the given sizes and return a normalized histogram for each."""
    flat_bins = np.repeat(np.arange(len(sizes)) * num_bins, sizes)
    flat_bins += bin_ids
    return (
        np.bincount(flat_bins, minlength=len(sizes) * num_bins).reshape(-1, num_bins)
        / np.maximum(sizes, 1)[:, None]
    )


def _find_repeat_passages(hashes: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
    """Return the passage id of each repeat of a hash. Ids are packed into the low bits so only one sort is needed."""
    keys = np.sort(hashes << _PASSAGE_BITS | passage_ids.astype(np.uint64))
    repeat_keys = keys[1:][keys[1:] >> _PASSAGE_BITS == keys[:-1] >> _PASSAGE_BITS]
    return (repeat_keys & (np.uint64(1) << _PASSAGE_BITS) - np.uint64(1)).astype(
        np.intp
    )
