"""Word shingling and the global frequency ordering used to sort shingle sets."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stardelta.llm.support.arrays import distinct_per_row
from stardelta.llm.support.kernels import (
    cache_per_worker,
    iter_sub_batches,
    encode_utf8,
)
from stardelta.llm.support.words import Words

# Counts are shuffled as uint8 in N_SLICES slices, and flushed once the mean count per bucket reaches MAX_MEAN_COUNT.
N_SLICES, MAX_MEAN_COUNT = 256, 32


def hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``width``-word shingles and their per-text offsets.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    yields one shingle, or none if it has no words.
    """
    words = Words(texts, fold_case=True)
    is_start = words.remaining() >= width
    is_start[words.bounds[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_start)
    return words.grams(range(width))[starts], np.searchsorted(starts, words.bounds)


@dataclass(frozen=True, eq=False)
class ShingleOrder:
    """Global shingle ordering by ascending frequency, range-partitioned at ``pivots`` into roughly balanced fragments.

    Corpus-wide frequencies are counted in a fixed number of buckets (cells), indexed by the leading
    hash bits. A shingle's key replaces those bits with its bucket's rank, so keys are as unique as
    hashes but sort by frequency. Bucket collisions affect performance, not correctness.
    """

    width: int
    cell_bits: int
    ranks: Callable[[], np.ndarray]
    pivots: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, width: int, cell_bits: int, n_fragments: int) -> Self:
        """Build the ordering from shingle frequencies in the ``text`` column."""
        counts = _count_cells(docs, width, cell_bits)
        order = np.argsort(counts, kind="stable")
        ranks = np.empty(len(order), np.uint32)
        ranks[order] = np.arange(len(order), dtype=np.uint32)
        cum_counts = np.cumsum(counts[order])
        pivots = np.searchsorted(
            cum_counts, cum_counts[-1] * np.arange(1, n_fragments) // n_fragments
        ).astype(np.uint64)
        return cls(
            width,
            cell_bits,
            cache_per_worker(docs.sparkSession, np.asarray, ranks),
            pivots << (64 - cell_bits),
        )

    def sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle keys in ascending order, along with per-text offsets."""
        hashes, offsets = hash_shingles(texts, self.width)
        n_low_bits = 64 - self.cell_bits
        ranks = self.ranks()[_cells(hashes, self.cell_bits)].astype(np.uint64)
        return distinct_per_row(
            ranks << n_low_bits | hashes & ((1 << n_low_bits) - 1), offsets
        )

    def fragments(self, keys: np.ndarray) -> np.ndarray:
        """Return the fragment index of each key."""
        return np.searchsorted(self.pivots, keys, side="right")


def _cells(hashes: np.ndarray, cell_bits: int) -> np.ndarray:
    return (hashes >> (64 - cell_bits)).view(np.int64)


def _count_cells(docs: DataFrame, width: int, cell_bits: int) -> np.ndarray:
    """Count shingles per hash bucket. Partial counts saturate at 255, which is enough to separate common from rare."""
    n_cells = 1 << cell_bits
    schema = "slice long, counts binary"

    def to_slices(counts: np.ndarray) -> pa.RecordBatch:
        slices = (
            np.minimum(counts, 255, out=counts).astype(np.uint8).reshape(N_SLICES, -1)
        )
        return pa.record_batch(
            {"slice": np.arange(N_SLICES), "counts": [row.tobytes() for row in slices]}
        )

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.uint32)
        n_counted = 0
        for (texts,) in (
            sub_batch
            for batch in batches
            for sub_batch in iter_sub_batches(batch["text"])
        ):
            hashes, _ = hash_shingles(texts, width)
            np.add.at(counts, _cells(hashes, cell_bits), np.uint32(1))
            n_counted += len(hashes)
            if n_counted >= MAX_MEAN_COUNT * n_cells:
                yield to_slices(counts)
                counts[:], n_counted = 0, 0
        if n_counted:
            yield to_slices(counts)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["slice"]] = sums.get(row["slice"], 0) + np.frombuffer(
                row["counts"], np.uint8
            ).astype(np.uint32)
        for slice_id, total in sums.items():
            yield pa.record_batch({"slice": [slice_id], "counts": [total.tobytes()]})

    partial_counts = docs.select(encode_utf8("text").alias("text")).mapInArrow(
        count_shingles, schema
    )
    totals = np.zeros((N_SLICES, n_cells // N_SLICES), np.int64)
    for row in (
        partial_counts.repartition("slice").mapInArrow(merge_counts, schema).collect()
    ):
        totals[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return totals.ravel()
