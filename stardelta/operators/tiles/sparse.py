"""Sparse matrix multiplication and top-k selection within a tile, in batches of bounded size."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd

Arrays = dict[str, np.ndarray]

# Maps each result name to its terms: (factor, left matrix value name, right matrix value name).
Sums = Mapping[str, Sequence[tuple[float, str, str]]]

# Cells or entries per batch, sized so temporary arrays fit in the CPU cache.
BATCH = 1 << 18
# Density at which dense multiplication becomes faster than sparse multiplication.
DENSE_FROM = 0.04
# Maximum number of cells in a densified matrix.
DENSE_LIMIT = 1 << 22
# Initial size of ID hash tables, which grow as needed. The default would allocate one slot per entry.
FEW_IDS = 1 << 12


def find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup ID in the distinct ``ids``, or -1 if it is missing."""
    return pd.Index(ids).get_indexer(lookup_ids)


def _encode_ids(
    ids: np.ndarray, uniques: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize IDs into (codes, uniques). If ``uniques`` is None, use the sorted distinct ``ids``."""
    return (
        pd.factorize(ids, sort=True, size_hint=FEW_IDS)
        if uniques is None
        else (find_indices(uniques, ids), uniques)
    )


def row_batches(n_rows: int, width: int) -> Iterator[slice]:
    """Return consecutive row slices, each covering about ``BATCH`` dense cells."""
    step = max(1, BATCH // max(1, width))
    return (
        slice(start, min(start + step, n_rows))
        for start in range(0, n_rows if width else 0, step)
    )


class SparseMatrix(ABC):
    """Sparse matrix with named values for each distinct (row ID, column ID) entry.

    Attributes:
        row_ids, column_ids: Sorted distinct IDs. A "row" or "column" is an index into these arrays.
        lengths: Number of entries in each row.
    """

    row_ids: np.ndarray
    column_ids: np.ndarray
    lengths: np.ndarray

    @abstractmethod
    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, Arrays]]:
        """Yield (rows, columns, values) for all entries in storage order, in one or more bounded chunks."""

    @abstractmethod
    def grouped(self, row_mask: np.ndarray) -> "Sparse":
        """Return a CSR matrix with the same IDs and at least the entries of the rows selected by ``row_mask``."""

    def finder(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a function mapping each (row, column) to its entry index, or -1 if missing. Row -1 has no entries."""
        height = len(self.row_ids)
        width = len(self.column_ids)
        if height * width > DENSE_LIMIT:
            index = pd.Index(
                np.concatenate(
                    [rows * width + columns for rows, columns, _ in self.pieces()]
                )
            )
            return lambda rows, columns: index.get_indexer(rows * width + columns)
        lookup_table = np.full((height + 1, width), -1, np.int32)
        offset = 0
        for rows, columns, _ in self.pieces():
            lookup_table[rows, columns] = np.arange(offset, offset + len(rows))
            offset += len(rows)
        return lambda rows, columns: lookup_table[rows, columns]


class Sparse(SparseMatrix):
    """Sparse matrix with entries grouped by row, in compressed sparse row (CSR) layout.

    Attributes:
        rows, columns, values: Row index, column index and named values of each entry.
        starts: Offset of each row's first entry.
    """

    def __init__(
        self,
        row_ids: np.ndarray,
        column_ids: np.ndarray,
        values: Arrays,
        parent: SparseMatrix | None = None,
    ):
        """Derive the row and column IDs from the entries, or reuse those of a ``parent`` matrix containing them."""
        rows, self.row_ids = _encode_ids(row_ids, parent and parent.row_ids)
        self.lengths = np.bincount(rows, minlength=len(self.row_ids))
        order = np.argsort(
            rows.astype(np.min_scalar_type(len(self.row_ids))), kind="stable"
        )
        del rows
        self.columns, self.column_ids = _encode_ids(
            column_ids[order], parent and parent.column_ids
        )
        self.values = {name: value[order] for name, value in values.items()}
        del order
        self.rows = np.repeat(np.arange(len(self.row_ids)), self.lengths)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))

    @classmethod
    def of(cls, table: Arrays, row: str, column: str) -> Self:
        """Build a matrix from a table, using ``row`` and ``column`` as the ID columns and the rest as values."""
        return cls(
            table[row],
            table[column],
            {name: table[name] for name in table.keys() - {row, column}},
        )

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (position in ``rows``, entry index) arrays for all entries in the given rows."""
        lengths = self.lengths[rows]
        positions = np.repeat(np.arange(len(rows)), lengths)
        return positions, (self.starts[rows + 1] - np.cumsum(lengths))[
            positions
        ] + np.arange(len(positions))

    def entries_between(self, rows: slice) -> np.ndarray:
        """Return the entry indices for a range of rows."""
        return np.arange(self.starts[rows.start], self.starts[rows.stop])

    def entry_batches(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``entries`` in batches of about ``BATCH``, never splitting a row across batches."""
        boundaries = np.flatnonzero(
            np.diff(np.cumsum(self.lengths[rows]) // BATCH, prepend=-1)
        )
        for start, stop in zip(boundaries, [*boundaries[1:], len(rows)]):
            positions, entries = self.entries(rows[start:stop])
            yield positions + start, entries

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, Arrays]]:
        for start in range(0, max(1, len(self.rows)), BATCH):
            chunk = slice(start, start + BATCH)
            yield self.rows[chunk], self.columns[chunk], {
                name: value[chunk] for name, value in self.values.items()
            }

    def grouped(self, row_mask: np.ndarray) -> Self:
        return self


class ChunkedCooMatrix(SparseMatrix):
    """Coordinate-format (COO) matrix backed by one or more input batches, without sorting or copying them."""

    def __init__(self, batches: Sequence[Arrays], row: str, column: str):
        self._batches = batches
        self._row = row
        self._column = column
        self._names = batches[0].keys() - {row, column}
        self.row_ids, self.column_ids = (
            np.unique(np.concatenate([pd.unique(batch[name]) for batch in batches]))
            for name in (row, column)
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        rows_per_batch = (
            find_indices(self.row_ids, batch[self._row]) for batch in self._batches
        )
        return sum(
            np.bincount(rows, minlength=len(self.row_ids)) for rows in rows_per_batch
        )

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, Arrays]]:
        for batch in self._batches:
            rows = find_indices(self.row_ids, batch[self._row])
            columns = find_indices(self.column_ids, batch[self._column])
            yield rows, columns, {name: batch[name] for name in self._names}

    def grouped(self, row_mask: np.ndarray) -> Sparse:
        masks = [
            row_mask[find_indices(self.row_ids, batch[self._row])]
            for batch in self._batches
        ]

        def gather(name: str) -> np.ndarray:
            return np.concatenate(
                [batch[name][mask] for batch, mask in zip(self._batches, masks)]
            )

        return Sparse(
            gather(self._row),
            gather(self._column),
            {name: gather(name) for name in self._names},
            self,
        )

    def copy_values(self) -> Arrays:
        """Return a copy of all entry values, in storage order."""
        return {
            name: np.concatenate([batch[name] for batch in self._batches])
            for name in self._names
        }


class RightOperand:
    """Right-hand matrix preprocessed for repeated multiplication.

    The densest rows are stored as a dense array for BLAS; the sparse long tail is accumulated entry by entry.
    """

    def __init__(self, matrix: SparseMatrix, sums: Sums):
        self.column_ids = matrix.column_ids
        self._sums = sums
        self._names = sorted({name for terms in sums.values() for _, _, name in terms})
        self._dense, self._slots = _densify_top_rows(matrix, self._names)
        self._tail = matrix.grouped(self._slots < 0)

    def products(self, left: Sparse) -> Iterator[tuple[slice, Arrays]]:
        """Multiply ``left`` by this matrix. See ``multiply`` for the output format."""
        sums = self._sums
        names = self._names
        slots = self._slots
        width = len(self.column_ids)
        right_row_lookup = find_indices(self._tail.row_ids, left.column_ids)
        for rows in _product_batches(left, width):
            entries = left.entries_between(rows)
            entries = entries[right_row_lookup[left.columns[entries]] >= 0]
            block_rows = left.rows[entries] - rows.start
            right_rows = right_row_lookup[left.columns[entries]]
            weights = _entry_weights(left, entries, sums, names)
            is_dense = slots[right_rows] >= 0
            blocks = np.zeros((len(sums), rows.stop - rows.start, width))
            _fill_from_dense(
                blocks,
                block_rows[is_dense],
                weights[is_dense],
                self._dense,
                slots[right_rows[is_dense]],
            )
            _add_from_sparse(
                blocks,
                block_rows[~is_dense],
                weights[~is_dense],
                self._tail,
                names,
                right_rows[~is_dense],
            )
            yield rows, dict(zip(sums, blocks))


def multiply(left: Sparse, right: Sparse, sums: Sums) -> Iterator[tuple[slice, Arrays]]:
    """Compute matrix products, matching the column IDs of ``left`` to the row IDs of ``right``.

    Yields a slice of left rows and, for each result in ``sums``, a dense block spanning all right columns.
    """
    yield from RightOperand(right, sums).products(left)


def _product_batches(left: Sparse, width: int) -> Iterator[slice]:
    """Yield the slices from ``row_batches``, splitting any with more than about ``BATCH`` entries."""
    for rows in row_batches(len(left.row_ids), width):
        offsets = left.starts[rows] - left.starts[rows.start]
        boundaries = rows.start + np.flatnonzero(np.diff(offsets // BATCH, prepend=-1))
        yield from (
            slice(start, stop)
            for start, stop in pairwise([*boundaries.tolist(), rows.stop])
        )


def _densify_top_rows(
    matrix: SparseMatrix, names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the densest rows as a (slot, value, column) array, plus each row's slot (-1 if it stays sparse)."""
    width = len(matrix.column_ids)
    densest_rows = np.argsort(-matrix.lengths)[: DENSE_LIMIT // max(1, width)]
    densest_rows = densest_rows[matrix.lengths[densest_rows] >= DENSE_FROM * width]
    slots = find_indices(densest_rows, np.arange(len(matrix.row_ids)))
    dense = np.zeros((len(densest_rows), len(names), width))
    for rows, columns, values in matrix.pieces():
        entries = np.flatnonzero(slots[rows] >= 0)
        base_offsets = slots[rows[entries]] * len(names) * width + columns[entries]
        for position, name in enumerate(names):
            dense.ravel()[base_offsets + position * width] = values[name][entries]
    return dense, slots


def _entry_weights(
    left: Sparse, entries: np.ndarray, sums: Sums, names: list[str]
) -> np.ndarray:
    """Return the weights that left entries apply to their right rows, as an (entry, result, right value) array."""
    weights = np.zeros((len(entries), len(sums), len(names)))
    for result_index, terms in enumerate(sums.values()):
        for factor, left_name, right_name in terms:
            weights[:, result_index, names.index(right_name)] += (
                factor * left.values[left_name][entries]
            )
    return weights


def _fill_from_dense(
    blocks: np.ndarray,
    block_rows: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    slots: np.ndarray,
) -> None:
    """Set each row of ``blocks`` to the weighted sum of the dense rows that its entries reference."""
    n_results, n_rows, width = blocks.shape
    if len(block_rows) > DENSE_FROM * n_rows * len(dense):
        left = np.zeros((n_results, n_rows, *dense.shape[:2]))
        left[:, block_rows, slots] = weights.swapaxes(0, 1)
        np.matmul(
            left.reshape(n_results * n_rows, -1),
            dense.reshape(-1, width),
            out=blocks.reshape(-1, width),
        )
        return
    # Batch rows with the same entry count, multiplying each by only the dense rows it references.
    lengths = np.bincount(block_rows)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        same_length_rows = np.flatnonzero(lengths == length)
        for batch in row_batches(len(same_length_rows), length * dense[0].size):
            rows = same_length_rows[batch]
            entries = starts[rows, None] + np.arange(length)
            left = weights[entries].swapaxes(1, 2).reshape(len(rows), n_results, -1)
            blocks[:, rows] = (
                left @ dense[slots[entries]].reshape(len(rows), -1, width)
            ).swapaxes(0, 1)


def _add_from_sparse(
    blocks: np.ndarray,
    block_rows: np.ndarray,
    weights: np.ndarray,
    right: Sparse,
    names: list[str],
    rows: np.ndarray,
) -> None:
    """Scatter-add the weighted ``rows`` of the right matrix into ``blocks``."""
    for positions, entries in right.entry_batches(rows):
        flat_indices = (block_rows * blocks.shape[2])[positions] + right.columns[
            entries
        ]
        values = [right.values[name][entries] for name in names]
        for block, factors in zip(blocks, weights.transpose(1, 2, 0)):
            terms = [
                factor[positions] * value
                for factor, value in zip(factors, values)
                if factor.any()
            ]
            if terms:
                np.add.at(block.ravel(), flat_indices, reduce(np.add, terms))


def position_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted ascending."""
    sizes = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of each row's top ``k`` scores, excluding -inf. Ties go to the lower column index."""
    kth = max(0, scores.shape[1] - k)
    thresholds = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth], np.finfo(float).min
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    is_top_k = scores[rows, columns] > thresholds[rows]
    n_remaining = k - np.bincount(rows[is_top_k], minlength=len(scores))
    tied = np.flatnonzero(~is_top_k)
    is_top_k[tied] = position_in_group(rows[tied]) < n_remaining[rows[tied]]
    return rows[is_top_k], columns[is_top_k]


def ranked_top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows and columns from ``top_k_per_row`` with each score's 1-based rank within its row."""
    rows, columns = top_k_per_row(scores, k)
    order = np.lexsort((-scores[rows, columns], rows))
    return rows, columns[order], position_in_group(rows) + 1
