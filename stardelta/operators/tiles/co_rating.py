"""Co-rating sums for every pair of movies with at least one user in common.

Movies are hashed into blocks and users into shards. A tile holds one shard's rows in two blocks
and multiplies them as matrices, so rating pairs are never materialised as rows, and only two blocks
of a user's history are in memory at a time. Spark sums the partial results across shards.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardelta.functions.ratings import CELL_KEYS, PAIR_KEYS
from stardelta.limits import Limits
from stardelta.operators.profiles import Profiles
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.blocks import partition_into_tiles
from stardelta.operators.tiles.half_matrix import HalfMatrix
from stardelta.operators.tiles.kernels import run_tiles, to_arrays
from stardelta.operators.tiles.packing import release_memory
from stardelta.operators.tiles.sparse import Arrays, Sparse, Sums, multiply


@dataclass(frozen=True)
class CellFormula:
    """The aggregates to compute for each matrix cell.

    Attributes:
        sums: the output columns and their terms, each (factor, profile value for i, profile value for j).
        counts: the output columns that are integers.
        signed: the output columns that change sign when the two movies are swapped; the others are symmetric.
    """

    sums: Sums
    counts: Collection[str] = ()
    signed: Collection[str] = ()


def co_rating_sums(profiles: Profiles, formula: CellFormula) -> DataFrame:
    """Compute the formula's sums over the common users of each ``movie_i < movie_j`` pair, omitting all-zero rows."""
    return _cells(profiles, formula, may_pack=False)


def co_rating_matrix(
    profiles: Profiles, formula: CellFormula, reused: bool = False
) -> HalfMatrix:
    """Build a matrix for scoring from the cells of ``co_rating_sums``, with an upper bound on the cell count.

    If the matrix is not reused and would fit in one tile even when dense, the dense size is the bound and the
    cells are evaluated lazily. Otherwise they are materialised and counted, as large matrices are sparse.
    """
    if reused or profiles.n_movies**2 > Limits.of(profiles.spark).tile_cells:
        return HalfMatrix(
            SizedFrame.store(co_rating_sums(profiles, formula), profiles.n_scenarios),
            formula.signed,
        )
    cells_df = _cells(profiles, formula, may_pack=True)
    cells = SizedFrame(
        rows=cells_df,
        n_rows=profiles.n_movies**2 // 2,
        n_scenarios=profiles.n_scenarios,
    )
    return HalfMatrix(cells, formula.signed)


def _cells(profiles: Profiles, formula: CellFormula, may_pack: bool) -> DataFrame:
    """Compute the matrix cells. With ``may_pack``, return them packed unless they must be summed across shards."""
    value_columns = sorted(
        {
            name
            for terms in formula.sums.values()
            for _, *names in terms
            for name in names
        }
    )
    tiles = partition_into_tiles(profiles.select(*PAIR_KEYS, *value_columns))
    result_fields = (
        f"{name} {'long' if name in formula.counts else 'double'}"
        for name in formula.sums
    )
    cells = run_tiles(
        partial(_tile_sums, formula),
        ", ".join(["movie_i long", "movie_j long", *result_fields]),
        [tiles.rows],
        tiles.n_tiles,
        profiles.n_scenarios,
        pack_by="movie_i" if may_pack and not tiles.is_sharded else None,
    )
    if not tiles.is_sharded:
        return cells
    totals = cells.groupBy(*profiles.by, *CELL_KEYS).agg(
        *(F.sum(name).alias(name) for name in formula.sums)
    )
    return totals.where(" OR ".join(f"{name} != 0" for name in formula.sums))


def _tile_sums(formula: CellFormula, table: pa.Table) -> Iterator[Arrays]:
    rows = to_arrays(table)
    del table
    side = rows.pop("side")
    is_diagonal = side[0] == 0
    # In a diagonal tile (a block paired with itself) both operands use all rows, so slice to avoid a copy.
    in_left, in_right = (
        (slice(None), slice(None)) if is_diagonal else (side < 0, side > 0)
    )
    release_memory()
    left = Sparse.of(
        {name: column[in_left] for name, column in rows.items()}, "movie_id", "user_id"
    )
    right = Sparse.of(
        {name: column[in_right] for name, column in rows.items()}, "user_id", "movie_id"
    )
    del rows
    release_memory()
    for batch, products in multiply(left, right, formula.sums):
        output_mask = np.logical_or.reduce(
            [product != 0 for product in products.values()]
        )
        if is_diagonal:
            output_mask &= left.row_ids[batch, None] < right.column_ids
        indices = np.nonzero(output_mask)
        left_ids, right_ids = (
            left.row_ids[batch][indices[0]],
            right.column_ids[indices[1]],
        )
        cells = {name: product[indices] for name, product in products.items()}
        cells |= {
            name: np.where(left_ids < right_ids, cells[name], 0.0 - cells[name])
            for name in formula.signed
        }
        yield {
            "movie_i": np.minimum(left_ids, right_ids),
            "movie_j": np.maximum(left_ids, right_ids),
            **cells,
        }
