"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in a flat array."""

from collections.abc import Sequence

import numpy as np


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    output_offsets = offsets(lengths)
    return np.arange(output_offsets[-1]) + np.repeat(
        starts - output_offsets[:-1], lengths
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate an array. Values must be non-negative."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values.compress(np.diff(sorted_values, prepend=-1) > 0)
