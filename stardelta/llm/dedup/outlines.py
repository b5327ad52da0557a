"""Shingle set signatures for pruning candidate pairs without reading the full sets. No filter has false negatives.

Prefix filter: similar sets share a shingle within their prefixes under the global ordering.
Length filter: similar sets have similar sizes.
Bitmap filter: the Hamming distance between parity bitmaps is at most the size of the sets' symmetric difference.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from stardelta.llm.support.arrays import (
    lengths_to_offsets,
    row_sums,
    mix64,
    ragged_indices,
    tag_hashes,
    to_list_array,
)

SIGNATURE_SCHEMA = "n_shingles long, digest_high long, digest_low long, probes array<long>, n_leading int, bitmap binary"
# Sets that match on these columns are treated as identical.
SET_KEYS = ["n_shingles", "digest_high", "digest_low"]
MIN_BITMAP_BITS = 1_024


def compute_set_signatures(
    keys: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> dict:
    """Compute the ``SIGNATURE_SCHEMA`` columns for each set. Keys must be in ascending order within a set.

    A probe is a prefix shingle tagged with a size class: either the set's own, or a smaller one that
    a matching set could have. For any matching pair, one of the smaller set's first ``n_leading``
    probes is also a probe of the larger set.
    """
    sizes = np.diff(offsets)
    min_overlap = _multiply_ceil(sizes, threshold)
    prefix_lengths = np.minimum(sizes - min_overlap + 1, sizes)
    n_probes = prefix_lengths * (_size_class(sizes) - _size_class(min_overlap) + 1)
    set_indices, probe_indices = ragged_indices(n_probes)
    class_deltas, positions = np.divmod(probe_indices, prefix_lengths[set_indices])
    probes = tag_hashes(
        keys[offsets[set_indices] + positions],
        _size_class(sizes)[set_indices] - class_deltas,
    )
    return {
        "n_shingles": sizes,
        "digest_high": row_sums(keys, offsets).view(np.int64),
        "digest_low": row_sums(mix64(keys), offsets).view(np.int64),
        "probes": to_list_array(probes.view(np.int64), lengths_to_offsets(n_probes)),
        "n_leading": sizes - _multiply_ceil(sizes, 2 * threshold / (1 + threshold)) + 1,
        "bitmap": _parity_bitmaps(keys, sizes),
    }


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """Stack bitmaps into a uint64 matrix, XOR-folding wider ones down to the narrowest width."""
    n_words = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in bitmaps
        ]
    )


def similarity_bounds(
    sizes: np.ndarray, bitmaps: np.ndarray, query: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the Jaccard similarity between the query set and each candidate."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[query]).sum(
        axis=1, dtype=np.int64
    )
    min_diff = np.maximum(hamming_distances, np.abs(sizes[candidates] - sizes[query]))
    total = sizes[candidates] + sizes[query]
    return (total - min_diff) / (total + min_diff)


def _multiply_ceil(sizes: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-sizes * factor.numerator // factor.denominator)


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)


def _parity_bitmaps(keys: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Build a bitmap per set by toggling one bit per shingle. Each has at least as many bits as shingles."""
    widths = np.maximum(1 << _size_class(sizes), MIN_BITMAP_BITS)
    offsets = lengths_to_offsets(widths)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        keys.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    packed = np.packbits(
        np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    ).tobytes()
    return [packed[start:end] for start, end in pairwise((offsets // 8).tolist())]
