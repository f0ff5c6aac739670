"""Tests for the word-aligned Simple-8b encoding of token IDs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caudal.llm import simple8b

IDS = st.integers(0, 40) | st.integers(0, 2**32 - 1)
RUNS = st.lists(st.tuples(IDS, st.sampled_from([1, 1, 2, 7, 300])), max_size=30)


def get_selectors(encoded):
    return (encoded.words >> np.uint64(60)).tolist()


@settings(deadline=None)
@given(RUNS, st.integers(0, 3000), st.integers(0, 3000))
def test_ids_round_trip_in_full_and_by_range(runs, start, count):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    encoded = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(encoded), ids)
    assert np.array_equal(
        simple8b.decode(encoded, start, start + count), ids[start : start + count]
    )


def test_encoding_matches_hand_computed_word():
    encoded = simple8b.encode(np.array([500, 9, 500, 77, 500, 9], np.uint32))
    assert (encoded.id_of_code[1:].tolist(), encoded.escapes.tolist()) == (
        [500, 9],
        [77],
    )
    assert encoded.words.tolist() == [
        10 << 60 | 1 | 2 << 10 | 1 << 20 | 0 << 30 | 1 << 40 | 2 << 50
    ]


def test_words_are_packed_greedily_within_block_boundaries():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 5000), 2**32 - 1).astype(
        np.uint32
    )
    encoded = simple8b.encode(ids)
    code_by_id = {
        value: code for code, value in enumerate(encoded.id_of_code.tolist()) if code
    }
    expected = []
    for block in np.split(
        ids, range(simple8b.IDS_PER_BLOCK, len(ids), simple8b.IDS_PER_BLOCK)
    ):
        codes = [code_by_id.get(value, 0) for value in block.tolist()]
        while codes:
            layouts = zip(simple8b.SELECTOR_COUNTS, simple8b.SELECTOR_BIT_WIDTHS)
            fits = [
                count <= len(codes) and max(codes[:count]) < 2**bits
                for count, bits in layouts
            ]
            expected.append(fits.index(True))
            codes = codes[simple8b.SELECTOR_COUNTS[expected[-1]] :]
    assert get_selectors(encoded) == expected


@pytest.mark.parametrize(
    ("ids", "expected"), [([3] * 120, [2, 2]), (range(360), [0, 1])]
)
def test_runs_of_repeated_ids_or_escapes_encode_compactly(ids, expected):
    assert get_selectors(simple8b.encode(np.array(ids, np.uint32))) == expected


def test_ids_are_escaped_when_codebook_is_full():
    ids = np.tile(np.arange(40_000, dtype=np.uint32), 2)
    encoded = simple8b.encode(ids)
    assert len(encoded.escapes) == 2 * (40_000 - (simple8b.NUM_CODES - 1))
    assert np.array_equal(simple8b.decode(encoded), ids)


def test_blocks_decode_independently():
    ids = (
        np.random.default_rng(1)
        .integers(0, 3000, 3 * simple8b.IDS_PER_BLOCK)
        .astype(np.uint32)
    )
    encoded = simple8b.encode(ids)
    encoded.words[: encoded.word_offsets[1]] = 0
    encoded.words[encoded.word_offsets[2] :] = 0
    assert np.array_equal(simple8b.decode(encoded, 1100, 2000), ids[1100:2000])
