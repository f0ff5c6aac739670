"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word select how many fixed-width codes are packed into the other 60 bits. Codes are
assigned by frequency rank, so common ids need fewer bits. Code 0 is the escape code: the id is read from the next
entry of a separate list. Words never cross block boundaries, and each block's word and escape offsets are stored, so
any range can be decoded without decoding the preceding blocks.
"""

from typing import NamedTuple

import numpy as np

from caudal.llm.arrays import offsets

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60

IDS_PER_BLOCK = 1024
# Codes are limited to 15 bits, so that four always fit into a word.
NUM_CODES = 1 << 15
# Ids at or above this limit exceed any vocabulary size. They are always escaped, regardless of frequency.
COUNTED_IDS = 1 << 22

# For each code, the number of codes of that bit width that fit into a word.
_WORD_CAPACITY_BY_CODE = SELECTOR_COUNTS[
    np.searchsorted(1 << SELECTOR_BIT_WIDTHS, np.arange(NUM_CODES), side="right")
].astype(np.uint8)


class EncodedIds(NamedTuple):
    """An encoded sequence of token ids. The offset arrays have one entry per block plus an end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    id_of_code: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids. Ids that occur only once are escaped, since a dictionary entry saves no space."""
    clipped_ids = np.minimum(ids, COUNTED_IDS).astype(np.intp)
    frequency = np.bincount(clipped_ids)
    repeated_ids = np.flatnonzero(frequency[:COUNTED_IDS] > 1)
    dictionary_ids = repeated_ids[np.argsort(-frequency[repeated_ids], kind="stable")][
        : NUM_CODES - 1
    ]
    id_to_code = np.zeros(len(frequency), np.uint16)
    id_to_code[dictionary_ids] = np.arange(1, len(dictionary_ids) + 1)

    codes = id_to_code[clipped_ids]
    starts, selectors = _split_into_words(codes)
    escape_positions = np.flatnonzero(codes == 0)
    block_offsets = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    return EncodedIds(
        words=_pack(codes, starts, selectors),
        word_offsets=np.searchsorted(starts, block_offsets),
        escape_offsets=np.searchsorted(escape_positions, block_offsets),
        id_of_code=np.concatenate([[0], dictionary_ids]).astype(np.uint32),
        escapes=ids[escape_positions],
    )


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, unpacking only the blocks that contain them."""
    num_blocks = len(encoded.word_offsets) - 1
    stop = num_blocks * IDS_PER_BLOCK if stop is None else stop
    start_block = min(start // IDS_PER_BLOCK, num_blocks)
    stop_block = min(-(-stop // IDS_PER_BLOCK), num_blocks)
    codes = _unpack(
        encoded.words[
            encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
        ]
    )
    ids = encoded.id_of_code[codes]
    ids[codes == 0] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return ids[start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK]


def _split_into_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and selector of each word, greedily fitting as many codes as possible into each."""
    capacity = _WORD_CAPACITY_BY_CODE[codes]
    remaining_in_block = np.resize(
        np.minimum(np.arange(IDS_PER_BLOCK, 0, -1), SELECTOR_COUNTS[0]).astype(
            np.uint8
        ),
        len(codes),
    )
    best_selectors = np.full(len(codes), len(SELECTOR_COUNTS) - 1, np.uint8)
    for prev_count, count in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_COUNTS[-2::-1].tolist()
    ):
        capacity = np.minimum(
            capacity[: prev_count - count], capacity[count - prev_count :]
        )
        best_selectors[: len(capacity)] -= (
            np.minimum(capacity, remaining_in_block[: len(capacity)]) >= count
        )

    # Vectorized across blocks: each iteration advances every block by one word.
    is_word_start = np.zeros(len(codes), bool)
    positions = np.arange(0, len(codes), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK != 0) & (positions < len(codes))
        ]
    starts = np.flatnonzero(is_word_start)
    return starts, best_selectors[starts]


def _pack(codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    for word_indices, slots, bit_width in _group_by_selector(selectors):
        shifted = codes[starts[word_indices] + slots].astype(np.uint64) << (
            slots * bit_width
        ).astype(np.uint64)
        words[word_indices] |= np.bitwise_or.reduce(shifted)
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    starts = offsets(SELECTOR_COUNTS[selectors])
    codes = np.zeros(starts[-1], np.uint16)
    for word_indices, slots, bit_width in _group_by_selector(selectors):
        codes[starts[word_indices] + slots] = words[word_indices] >> (
            slots * bit_width
        ).astype(np.uint64) & np.uint64((1 << bit_width) - 1)
    return codes


def _group_by_selector(selectors: np.ndarray):
    """Yield the word indices, slot indices (a column vector) and bit width of each nonzero-width selector in use."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) * SELECTOR_BIT_WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), np.arange(
            SELECTOR_COUNTS[selector]
        )[:, None], int(SELECTOR_BIT_WIDTHS[selector])
