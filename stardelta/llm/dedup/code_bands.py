"""Locality-sensitive hashing (LSH): bucket vectors by sampled bits of their binary codes, once per band.

Similar vectors differ in few bits, so they are likely to share a bucket in at least one band. More bits
per band give smaller buckets but require more bands. Both are chosen from the number of vectors, so
that the false negative rate stays the same at any scale.
"""

import math
from typing import NamedTuple

import numpy as np

from stardelta.llm.dedup.binary_codes import MIN_CODE_BITS

MAX_BAND_BITS = 40


class Banding(NamedTuple):
    """The number of LSH bands and the bits sampled per band. A single band of zero bits compares all pairs."""

    n_bands: int
    n_bits: int


def choose_banding(
    n_vectors: int, block_rows: int, min_cosine: float, miss_rate: float
) -> Banding:
    """Return the banding with the least replication that misses at most ``miss_rate`` of pairs at ``min_cosine``."""
    options = (
        Banding(_count_required_bands(n_bits, min_cosine, miss_rate), n_bits)
        for n_bits in range(MAX_BAND_BITS + 1)
    )
    return min(
        options,
        key=lambda option: option.n_bands
        * math.ceil(n_vectors / 2**option.n_bits / block_rows),
    )


def compute_band_buckets(codes: np.ndarray, banding: Banding, seed: int) -> np.ndarray:
    """Return each code's bucket in each band. Adding bands does not change the earlier ones."""
    sampled_positions = (
        np.random.default_rng([seed, 1]).random(banding) * MIN_CODE_BITS
    ).astype(int)
    bits = np.unpackbits(codes.view(np.uint8), axis=1)
    buckets = np.zeros((len(codes), banding.n_bands), np.int64)
    for positions in sampled_positions.T:
        buckets = buckets << 1 | bits[:, positions]
    return buckets


def _count_required_bands(n_bits: int, cosine: float, miss_rate: float) -> int:
    """Return the number of bands needed to meet ``miss_rate``, stopping once it reaches ``2**n_bits``.

    All bands sample the same code, so the miss probability is averaged over the Hamming distance distribution.
    """
    flip_prob = math.acos(cosine) / math.pi
    hamming_distances = np.arange(MIN_CODE_BITS + 1)
    binomial_coeffs = np.array(
        [math.comb(MIN_CODE_BITS, n) for n in range(MIN_CODE_BITS + 1)], float
    )
    distance_probs = (
        binomial_coeffs
        * flip_prob**hamming_distances
        * (1 - flip_prob) ** (MIN_CODE_BITS - hamming_distances)
    )
    band_miss_probs = 1 - (1 - hamming_distances / MIN_CODE_BITS) ** n_bits
    n_bands = 1
    while (
        distance_probs @ band_miss_probs ** float(n_bands) > miss_rate
        and n_bands < 2**n_bits
    ):
        n_bands += 1 + n_bands // 16
    return n_bands
