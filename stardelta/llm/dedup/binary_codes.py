"""Binary quantisation of randomly rotated vectors, with unbiased cosine estimates (RaBitQ; Gao and Long, 2024).

A unit vector is encoded as the nearest vertex of a randomly rotated hypercube. Its correction factor is
the cosine similarity between the two. The dot product of that vertex with any other unit vector, divided by
the factor, is an unbiased estimate of the vectors' cosine similarity with a known error distribution.
"""

from functools import cached_property

import numpy as np

WORD_BITS = 64
# Low-dimensional vectors are projected into at least this many dimensions to reduce the estimation error.
MIN_CODE_BITS = 256


class Quantiser:
    """Binary quantiser for vectors of a fixed dimension. The same seed gives the same rotation in every task."""

    def __init__(self, n_dimensions: int, seed: int):
        self.n_bits = max(MIN_CODE_BITS, -(-n_dimensions // WORD_BITS) * WORD_BITS)
        self._n_dimensions = n_dimensions
        self._seed = seed

    @cached_property
    def _rotation(self) -> np.ndarray:
        gaussian = np.random.default_rng(self._seed).standard_normal(
            (self.n_bits, self._n_dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        return q * np.sign(np.diag(r))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary codes of unit vectors, packed as rows of 64-bit words, and their correction factors."""
        rotated = unit_vectors @ self._rotation.T
        return np.packbits(rotated > 0, axis=1).view(np.int64), np.abs(rotated).sum(
            axis=1
        ) / np.sqrt(self.n_bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Estimate cosine similarities between encoded vectors (rows) and unit vectors (columns) in float32."""
        signs = np.unpackbits(codes.view(np.uint8), axis=1) * 2.0 - 1
        corrected = signs @ self._rotation / (factors[:, None] * np.sqrt(self.n_bits))
        return corrected.astype(np.float32) @ unit_vectors.astype(np.float32).T

    def standard_errors(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Return each code's standard error at the given true cosine similarity; it shrinks as similarity grows."""
        return np.sqrt((1 - cosine**2) * (1 / factors**2 - 1) / (self.n_bits - 1))


def to_units(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in float64, rescaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
