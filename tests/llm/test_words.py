"""Tests for vectorised word splitting and shingling, checked against plain Python."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from caudal.llm.minhash import compute_shingle_sets
from caudal.llm.words import Words

PARTS = [
    b"a",
    b"A",
    b"b",
    b"\x00",
    b"\xc3\xa9",
    b"\x1c",
    b"abcdefgh",
    b"x" * 31,
    b" ",
    b" ",
    b"\n",
    b"\x0b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=25).map(b"".join), min_size=1, max_size=6
)


def assert_one_to_one(values, hashes):
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.sampled_from([None, 4, 9]))
def test_words_and_prefixes_map_one_to_one_to_hashes(texts, prefix_length):
    words = Words(texts)
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert_one_to_one(
        [word[:prefix_length] for text in texts for word in text.split()],
        words.hashes(prefix_length).tolist(),
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_python_reference(texts, shingle_size):
    def compute_reference_shingles(text):
        words = text.lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles, offsets = compute_shingle_sets(texts, shingle_size)
    actual = np.split(shingles, offsets[1:-1])
    expected = list(map(compute_reference_shingles, texts))
    assert list(map(len, actual)) == list(map(len, expected))
    overlaps = [len(np.intersect1d(a, b)) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]
