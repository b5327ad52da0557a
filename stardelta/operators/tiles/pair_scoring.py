"""Score requested (user, movie) pairs against a movie-by-movie matrix.

A pair's sources are the movies in the user's profile that share a matrix cell with the target movie.
Each pair is partitioned into the tile for its user and movie, co-located with the profile and the
matrix cells, so its sources can be looked up locally.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stardelta.functions.ratings import PAIR_KEYS
from stardelta.operators.profiles import PROFILE_COLUMNS, Profiles
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.grid import FEW_PARTS, Grid, replicate_to_partitions
from stardelta.operators.tiles.half_matrix import HalfMatrix
from stardelta.operators.tiles.kernels import to_array_batches, to_arrays
from stardelta.operators.tiles.packing import unpack
from stardelta.operators.tiles.sparse import (
    Arrays,
    ChunkedCooMatrix,
    Sparse,
    find_indices,
    position_in_group,
)


@dataclass(frozen=True)
class Sources:
    """All source movies for a batch of pairs.

    Attributes:
        owners: Index of each source's pair within the tile, in ascending order.
        columns: ``source_movie_id`` plus the profile and matrix cell columns of each source.
    """

    owners: np.ndarray
    columns: Arrays

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def ranks(self, strengths: np.ndarray) -> np.ndarray:
        """Rank each pair's sources by descending strength, starting at 1. Ties go to the lower movie ID."""
        ranks = np.empty(len(self.owners), np.int64)
        ranks[np.lexsort((self["source_movie_id"], -strengths, self.owners))] = (
            position_in_group(self.owners) + 1
        )
        return ranks


@dataclass(frozen=True)
class _StripeIndex:
    """Minimal lookup index over the matrix cells in a stripe."""

    row_ids: np.ndarray
    column_ids: np.ndarray
    values: Arrays
    find: Callable[[np.ndarray, np.ndarray], np.ndarray]


def sum_over_sources(
    profiles: Profiles,
    matrix: HalfMatrix,
    pairs: SizedFrame,
    sum_cols: Sequence[str],
    terms_fn: Callable[[Sources], Arrays],
) -> DataFrame:
    """Append sums over each pair's sources to ``pairs``, which must be distinct. Pairs without sources get 0.

    ``terms_fn`` returns each source's contribution to each column in ``sum_cols``.
    """

    def aggregate_sources(
        tile_pairs: pa.Table, batches: Iterator[Sources]
    ) -> Iterator[Arrays]:
        sums = {name: np.zeros(tile_pairs.num_rows) for name in sum_cols}
        for sources in batches:
            for name, term in terms_fn(sources).items():
                sums[name] += np.bincount(sources.owners, term, tile_pairs.num_rows)
        yield dict(zip(tile_pairs.column_names, tile_pairs.columns)) | sums

    pair_fields = [
        f"`{name}` {data_type}"
        for name, data_type in pairs.rows.dtypes
        if name not in pairs.by
    ]
    return _score_pairs(
        profiles,
        matrix,
        pairs,
        aggregate_sources,
        [*pair_fields, *(f"{name} double" for name in sum_cols)],
    )


def top_k_sources(
    profiles: Profiles,
    matrix: HalfMatrix,
    pairs: SizedFrame,
    k: int,
    strength_fn: Callable[[Sources], np.ndarray],
) -> DataFrame:
    """Return each pair's top ``k`` sources by strength, with their ``rank`` and their profile and cell columns.

    ``total_strength`` is summed over all of the pair's sources, including those outside the top ``k``.
    """

    def select_top_k(
        tile_pairs: pa.Table, batches: Iterator[Sources]
    ) -> Iterator[Arrays]:
        for sources in batches:
            strengths = strength_fn(sources)
            ranks = sources.ranks(strengths)
            is_top_k = ranks <= k
            pair_indices = sources.owners[is_top_k]
            yield {
                **{name: tile_pairs[name].take(pair_indices) for name in PAIR_KEYS},
                **{name: column[is_top_k] for name, column in sources.columns.items()},
                "rank": ranks[is_top_k],
                "total_strength": np.bincount(sources.owners, strengths)[pair_indices],
            }

    output_fields = [
        "user_id long, movie_id long, rank int, total_strength double",
        "source_movie_id long, n_ratings long, rating_sum double",
        *matrix.value_fields,
    ]
    return _score_pairs(
        profiles, matrix, pairs.select(*PAIR_KEYS), select_top_k, output_fields
    )


def _score_pairs(
    profiles: Profiles,
    matrix: HalfMatrix,
    pairs: SizedFrame,
    score_fn: Callable[[pa.Table, Iterator[Sources]], Iterator[Arrays]],
    output_fields: Sequence[str],
) -> DataFrame:
    """Apply ``score_fn`` to each tile's pairs and their sources. Its results must match ``output_fields``."""

    def kernel(user_side: pa.Table, stripe_index: _StripeIndex) -> Iterator[Arrays]:
        unpacked = unpack(user_side)
        tile_pairs = unpacked.filter(unpacked["is_asked"].is_valid())
        tile_profiles = unpacked.select(PROFILE_COLUMNS).filter(
            unpacked["is_asked"].is_null()
        )
        profile_matrix = Sparse.of(to_arrays(tile_profiles), "user_id", "movie_id")
        return score_fn(
            tile_pairs,
            _find_sources(
                to_arrays(tile_pairs.select(PAIR_KEYS)), profile_matrix, stripe_index
            ),
        )

    grid = Grid.plan(
        profiles.spark,
        profiles.n_rows + pairs.n_rows,
        matrix.n_cells,
        n_scenarios=profiles.n_scenarios,
    )
    pairs_df = grid.in_own_stripe(pairs.rows).withColumn("is_asked", lit(True))
    profiles_df = profiles.select(*PROFILE_COLUMNS).rows
    run_kernel = grid.run
    if grid.n_stripes > FEW_PARTS:
        profiles_df = replicate_to_partitions(profiles_df, pairs_df, "stripe")
        run_kernel = grid.run_by_load
    user_side_df = profiles_df.unionByName(pairs_df, allowMissingColumns=True)
    return run_kernel(
        kernel,
        ", ".join(output_fields),
        user_side_df,
        matrix.in_stripes(grid.n_stripes),
        _index_stripe,
    )


def _index_stripe(movie_side: pa.Table) -> _StripeIndex:
    cells = ChunkedCooMatrix(to_array_batches(movie_side), "movie_j", "movie_i")
    return _StripeIndex(
        cells.row_ids, cells.column_ids, cells.copy_values(), cells.finder()
    )


def _find_sources(
    pairs: Arrays, profiles: Sparse, index: _StripeIndex
) -> Iterator[Sources]:
    """Yield the pairs' sources in bounded batches, never splitting a pair across batches."""
    source_rows = find_indices(index.row_ids, profiles.column_ids)[profiles.columns]
    user_rows = find_indices(profiles.row_ids, pairs["user_id"])
    target_columns = find_indices(index.column_ids, pairs["movie_id"])
    matched_pairs = np.flatnonzero((user_rows >= 0) & (target_columns >= 0))
    for positions, entries in profiles.entry_batches(user_rows[matched_pairs]):
        pair_indices = matched_pairs[positions]
        cell_indices = index.find(source_rows[entries], target_columns[pair_indices])
        has_cell = cell_indices >= 0
        entries, cell_indices = entries[has_cell], cell_indices[has_cell]
        columns = {
            "source_movie_id": profiles.column_ids[profiles.columns[entries]],
            **{name: column[entries] for name, column in profiles.values.items()},
            **{name: column[cell_indices] for name, column in index.values.items()},
        }
        yield Sources(pair_indices[has_cell], columns)
