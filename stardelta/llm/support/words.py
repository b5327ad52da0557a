"""Vectorised tokenization of text batches into 64-bit word hashes, without a Python loop over words."""

from collections.abc import Sequence

import numpy as np

from stardelta.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    row_sums,
    run_starts,
    mix64,
    ragged_indices,
    tag_hashes,
)

WHITESPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION_AND_SPACE = bytes(byte for byte in range(128) if not chr(byte).isalnum())

LIMB_BYTES = 8
LIMB_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(LIMB_BYTES + 1)], np.uint64
)


class Words:
    """The words in a batch of texts, where a word is a maximal run of non-separator bytes.

    Attributes:
        hashes: word hashes, concatenated in text order.
        lengths: word lengths in bytes.
        bounds: offset of each text's first word, followed by the total word count.
        counts: number of words per text.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        fold_case: bool = False,
    ):
        """Split UTF-8 texts at ASCII separators; ``fold_case`` lower-cases A to Z."""
        delimiter = separators[:1]
        joined = delimiter.join([b"", *texts, delimiter * LIMB_BYTES])
        joined = joined.lower() if fold_case else joined
        in_word = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.hashes = _hash_spans(joined, starts, self.lengths)
        self.bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the n-gram or skip-gram at ``offsets`` from each word, truncated at the end of its text."""
        remaining = self.remaining()
        combined = np.zeros_like(self.hashes)
        for offset in offsets:
            shifted = self.hashes[offset:]
            combined *= GOLDEN_GAMMA
            combined += np.uint64(offset)
            combined[: len(shifted)] += shifted * (remaining[: len(shifted)] > offset)
        return mix64(combined)

    def count_repeated(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
        starts = np.flatnonzero(self.remaining() >= ngram_size)
        ngram_hashes = tag_hashes(self.grams(range(ngram_size)), self.owners())[starts]
        order = np.argsort(ngram_hashes)
        is_first = run_starts(ngram_hashes[order])
        repeated_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
        is_covered = np.zeros(len(self.hashes), bool)
        for offset in range(ngram_size):
            is_covered[repeated_starts + offset] = True
        return row_sums(is_covered, self.bounds)


def count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines), len(lines) - len(set(lines))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans by reading them as 8-byte limbs, mixing the limbs with their offsets and summing the results."""
    limb_view = np.ndarray(len(data) - LIMB_BYTES + 1, "<u8", data, strides=1)
    hashes = mix64(
        tag_hashes(
            limb_view[starts] & LIMB_MASKS[np.minimum(lengths, LIMB_BYTES)], lengths
        )
    )
    long_spans = np.flatnonzero(lengths > LIMB_BYTES)
    n_extra_limbs = (lengths[long_spans] - 1) // LIMB_BYTES
    row_indices, limb_indices = ragged_indices(n_extra_limbs)
    spans = long_spans[row_indices]
    byte_offsets = (limb_indices + 1) * LIMB_BYTES
    limbs = (
        limb_view[starts[spans] + byte_offsets]
        & LIMB_MASKS[np.minimum(lengths[spans] - byte_offsets, LIMB_BYTES)]
    )
    hashes[long_spans] += row_sums(
        mix64(tag_hashes(mix64(limbs), byte_offsets)), lengths_to_offsets(n_extra_limbs)
    )
    return hashes
