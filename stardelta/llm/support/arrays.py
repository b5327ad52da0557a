"""NumPy helpers for hashes and for ragged arrays, whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def tag_hashes(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Salt hashes with small integer tags, so that equal hashes stay equal only if their tags match."""
    return hashes + tags.astype(np.uint64) * GOLDEN_GAMMA


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows give 0, and unsigned sums wrap around."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position, and those where any column differs from its previous value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each row in ascending order, and their offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_first = run_starts(sorted_values)
    is_first[offsets[offsets < len(sorted_values)]] = True
    distinct_indices = np.flatnonzero(is_first)
    return sorted_values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class HashIndex:
    """An index for matching many hashes against a small known set. A prefilter on the leading bits rejects most misses."""

    SCREEN_BITS = 20

    def __init__(self, known_hashes: np.ndarray):
        self._order = np.argsort(known_hashes)
        self._sorted = known_hashes[self._order]
        self._screen = np.zeros(1 << self.SCREEN_BITS, bool)
        self._screen[self._cells(known_hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending positions of matches in ``hashes``, and each match's index in the known hashes."""
        candidates = np.flatnonzero(self._screen[self._cells(hashes)])
        slots = np.minimum(
            np.searchsorted(self._sorted, hashes[candidates]), len(self._sorted) - 1
        )
        is_match = self._sorted[slots] == hashes[candidates]
        return candidates[is_match], self._order[slots[is_match]]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.SCREEN_BITS)).view(np.int64)
