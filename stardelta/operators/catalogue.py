"""Deviation model predictions for every user and every movie that can be predicted for them.

The user-movie cross product is too large to shuffle, so each group of tiles reduces its
predictions locally, to top-N lists or counts, and Spark merges the partial results.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
)

from stardelta.functions.metrics import null_to_zero
from stardelta.limits import Limits, count_partitions
from stardelta.operators.deviation import PREDICTION_SUMS, DeviationModel
from stardelta.operators.profiles import PROFILE_COLUMNS
from stardelta.operators.relational import top_per_group
from stardelta.operators.tiles.grid import Grid
from stardelta.operators.tiles.kernels import to_array_batches, to_arrays
from stardelta.operators.tiles.packing import PACKED
from stardelta.operators.tiles.sparse import (
    Arrays,
    RightOperand,
    ChunkedCooMatrix,
    Sparse,
    find_indices,
    position_in_group,
    ranked_top_k_per_row,
)
from stardelta.sources.scratch import store_with_metrics

PREDICTION_FIELDS = "user_id long, movie_id long, predicted_rating double"
LIST_FIELDS = "rank int, movie_id long, predicted_rating double"
# Sorting candidate users costs more than scoring a block, so candidates from up to this many blocks are ranked together.
BLOCKS_PER_RANKING = 64


class _PredictionBlock(NamedTuple):
    """Predictions for a batch of users (rows) and a stripe's movies (columns), both sorted by ascending id."""

    user_ids: np.ndarray
    movie_ids: np.ndarray
    unclipped: np.ndarray
    predicted: np.ndarray
    support: np.ndarray
    seen: np.ndarray

    def candidates(self) -> np.ndarray:
        """Return the predictions with seen movies and undefined entries masked as -inf."""
        return np.where((self.support > 0) & ~self.seen, self.predicted, -np.inf)

    def pick(self, rows: np.ndarray, columns: np.ndarray) -> Arrays:
        """Return the ids and predictions at the given row and column indices."""
        return {
            "user_id": self.user_ids[rows],
            "movie_id": self.movie_ids[columns],
            "predicted_rating": self.predicted[rows, columns],
        }


# Takes the blocks of one tile group and the categories of its movies, and yields batches of result columns.
_Reducer = Callable[[Iterable[_PredictionBlock], pa.Table], Iterator[Arrays]]


def predict_catalogue(model: DeviationModel) -> DataFrame:
    """Return every defined prediction, including those for movies the user has already rated.

    ``seen`` indicates whether the user has rated the movie; ``clipped`` is -1 or 1 if the prediction
    fell below or above the rating scale, and 0 otherwise.
    """

    def flatten_predictions(blocks: Iterable[_PredictionBlock], _) -> Iterator[Arrays]:
        for block in blocks:
            has_support = block.support > 0
            clipped = np.sign((block.unclipped - block.predicted)[has_support]).astype(
                np.int8
            )
            yield block.pick(*np.nonzero(has_support)) | {
                "seen": block.seen[has_support],
                "clipped": clipped,
            }

    profiles = model.profiles
    min_tiles = count_partitions(
        profiles.n_users * profiles.n_movies, 2 * Limits.of(profiles.spark).tile_cells
    )
    grid = _plan_grid(model, min_tiles=min_tiles)
    return _score_tiles(
        model,
        grid,
        flatten_predictions,
        f"{PREDICTION_FIELDS}, seen boolean, clipped byte",
    )


def summarise_predictions(predictions: DataFrame) -> DataFrame:
    """Aggregate the output of ``predict_catalogue`` into per-user counts, ranges and clipping statistics."""
    return predictions.groupBy("user_id").agg(
        count("*").alias("n_predictions"),
        count_if(~col("seen")).alias("n_unseen"),
        count_if(col("clipped") < 0).alias("n_clipped_low"),
        count_if(col("clipped") > 0).alias("n_clipped_high"),
        F.min("predicted_rating").alias("min_prediction"),
        avg("predicted_rating").alias("mean_prediction"),
        F.max("predicted_rating").alias("max_prediction"),
    )


def count_predictions_by_bin(
    model: DeviationModel, bin_width: float = 0.5
) -> DataFrame:
    """Return a histogram of all defined predictions, including empty bins. Bins include their lower edge."""
    first_bin, last_bin = (int(bound / bin_width) for bound in model.scale)

    def count_by_bin(blocks: Iterable[_PredictionBlock], _) -> Iterator[Arrays]:
        counts = np.zeros(last_bin + 1, np.int64)
        for block in blocks:
            counts += np.bincount(
                (block.predicted[block.support > 0] / bin_width).astype(np.int64),
                minlength=last_bin + 1,
            )
        yield {"bin": np.arange(last_bin + 1), "n": counts}

    counts = (
        _score_tiles(model, _plan_grid(model), count_by_bin, "bin long, n long")
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
    )
    counts, metrics = store_with_metrics(counts, total=F.sum("n"))
    bins = (
        model.profiles.spark.range(first_bin, last_bin + 1)
        .toDF("bin")
        .join(counts, "bin", "left")
    )
    return bins.select(
        (col("bin") * bin_width).alias("bin_start"),
        null_to_zero("n").alias("n_predictions"),
        try_divide(null_to_zero("n"), lit(metrics["total"] or 0)).alias("share"),
    )


def recommend(model: DeviationModel, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` unseen movies by clipped prediction, breaking ties by ascending movie id."""

    def select_top_n(blocks: Iterable[_PredictionBlock], _) -> Iterator[Arrays]:
        for block in blocks:
            rows, columns, ranks = ranked_top_k_per_row(block.candidates(), n)
            yield block.pick(rows, columns) | {"rank": ranks}

    grid = _plan_grid(model, results_per_user=n)
    top_movies = _score_tiles(model, grid, select_top_n, f"user_id long, {LIST_FIELDS}")
    return (
        top_movies if grid.n_stripes == 1 else rank_movies(top_movies, ["user_id"], n)
    )


def recommend_per_category(
    model: DeviationModel, categories: DataFrame, n: int = 3
) -> DataFrame:
    """Like ``recommend``, but per category. ``categories`` has distinct pairs of ``shelf`` (category name) and ``movie_id``."""

    def select_top_n(
        blocks: Iterable[_PredictionBlock], movie_categories: pa.Table
    ) -> Iterator[Arrays]:
        category_indices = None
        for block in blocks:
            category_indices = (
                _get_category_indices(movie_categories, block.movie_ids)
                if category_indices is None
                else category_indices
            )
            candidates = block.candidates()
            for category, columns in category_indices.items():
                rows, top_indices, ranks = ranked_top_k_per_row(
                    candidates.take(columns, axis=1), n
                )
                yield block.pick(rows, columns[top_indices]) | {
                    "shelf": category,
                    "rank": ranks,
                }

    categories = categories.select("shelf", "movie_id").dropna()
    categories, metrics = store_with_metrics(
        categories, n_shelves=approx_count_distinct("shelf")
    )
    grid = _plan_grid(model, results_per_user=n * metrics["n_shelves"])
    top_movies = _score_tiles(
        model,
        grid,
        select_top_n,
        f"user_id long, shelf string, {LIST_FIELDS}",
        categories,
    )
    return (
        top_movies
        if grid.n_stripes == 1
        else rank_movies(top_movies, ["user_id", "shelf"], n)
    )


def recommend_users(model: DeviationModel, n: int = 50) -> DataFrame:
    """Return each movie's top ``n`` users who have not rated it, ranked by prediction, support, then ascending id."""
    candidates = _score_tiles(
        model,
        _plan_grid(model),
        lambda blocks, _: _leaders(blocks, n),
        f"{PREDICTION_FIELDS}, support long",
    )
    ranked = top_per_group(
        candidates,
        ["movie_id"],
        [desc("predicted_rating"), desc("support"), "user_id"],
        n,
    )
    return ranked.select("movie_id", "rank", "user_id", "predicted_rating", "support")


def rank_movies(predictions: DataFrame, group_keys: list[str], n: int) -> DataFrame:
    """Return the top ``n`` predictions per group with their ``rank``, breaking ties by ascending movie id."""
    ranked = top_per_group(
        predictions, group_keys, [desc("predicted_rating"), "movie_id"], n
    )
    return ranked.select(*group_keys, "rank", "movie_id", "predicted_rating")


def _plan_grid(
    model: DeviationModel, results_per_user: int = 0, min_tiles: int = 0
) -> Grid:
    profiles = model.profiles
    n_cells = model.matrix.n_cells
    result_rows = results_per_user * profiles.n_users
    return Grid.plan(
        profiles.spark,
        profiles.n_rows,
        n_cells,
        result_rows=result_rows,
        min_tiles=min_tiles,
    )


def _score_tiles(
    model: DeviationModel,
    grid: Grid,
    reducer: _Reducer,
    schema: str,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Run a reducer on each tile's predictions. Categories are unioned with the matrix as rows with null cell data."""
    movie_side = model.matrix.in_stripes(grid.n_stripes)
    scale = model.scale
    if categories is not None:
        movie_side = movie_side.unionByName(
            grid.in_own_stripe(categories), allowMissingColumns=True
        )

    def kernel(
        user_slices: Iterable[pa.Table], stripe: tuple[RightOperand, pa.Table]
    ) -> Iterator[Arrays]:
        cells, movie_categories = stripe
        return reducer(
            (
                block
                for users in user_slices
                for block in _iter_prediction_blocks(users, cells, scale)
            ),
            movie_categories,
        )

    return grid.sweep(
        kernel,
        schema,
        model.profiles.rows.select(*PROFILE_COLUMNS),
        movie_side,
        _prepare_stripe,
    )


def _prepare_stripe(movies: pa.Table) -> tuple[RightOperand, pa.Table]:
    """Split a stripe into its matrix operand, reused for all users in a tile group, and its category rows."""
    cells = ChunkedCooMatrix(
        to_array_batches(movies.select([PACKED])), "movie_j", "movie_i"
    )
    return RightOperand(cells, PREDICTION_SUMS), movies.filter(movies[PACKED].is_null())


def _get_category_indices(
    movie_categories: pa.Table, movie_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Map each category to the sorted indices of its movies in ``movie_ids``, omitting categories with no match."""
    columns = pd.Series(
        find_indices(movie_ids, movie_categories["movie_id"].to_numpy()),
        movie_categories["shelf"].to_numpy(),
    )
    return {
        category: np.sort(indices)
        for category, indices in columns[columns >= 0].groupby(level=0)
    }


def _leaders(blocks: Iterable[_PredictionBlock], n: int) -> Iterator[Arrays]:
    """Yield each movie's top ``n`` users across all blocks, regardless of block order."""
    batches, cutoffs = [], None
    for block in blocks:
        n_movies = len(block.movie_ids)
        batches.append(_filter_by_cutoff(block, cutoffs))
        if (
            len(batches) > BLOCKS_PER_RANKING
            or sum(len(batch["column"]) for batch in batches) > 2 * n * n_movies
        ):
            batches = [_merge_top_n(batches, n)]
            cutoffs = _get_top_n_cutoffs(batches[0], n, n_movies)
    if batches:
        yield _merge_top_n(batches, n)


def _filter_by_cutoff(block: _PredictionBlock, cutoffs: Arrays | None) -> Arrays:
    """Return the candidates that rank above their movie's cutoff, or all candidates if there are no cutoffs yet."""
    candidates = block.candidates()
    above_cutoff = candidates > -np.inf
    if cutoffs:
        has_smaller_id = block.user_ids[:, None] < cutoffs["user_id"]
        wins_tie = (block.support > cutoffs["support"]) | (
            (block.support == cutoffs["support"]) & has_smaller_id
        )
        above_cutoff &= (candidates > cutoffs["predicted_rating"]) | (
            (candidates == cutoffs["predicted_rating"]) & wins_tie
        )
    rows, columns = np.nonzero(above_cutoff)
    return block.pick(rows, columns) | {
        "support": block.support[rows, columns],
        "column": columns,
    }


def _merge_top_n(batches: list[Arrays], n: int) -> Arrays:
    """Merge candidate batches and return each movie's top ``n`` users in rank order."""
    merged = {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }
    order = np.lexsort(
        (
            merged["user_id"],
            -merged["support"],
            -merged["predicted_rating"],
            merged["column"],
        )
    )
    top_indices = order[position_in_group(merged["column"][order]) < n]
    return {name: column[top_indices] for name, column in merged.items()}


def _get_top_n_cutoffs(top_users: Arrays, n: int, n_movies: int) -> Arrays:
    """Return each movie's entry at rank ``n``. The cutoff rating is -inf for movies with fewer than ``n`` users."""
    is_cutoff = position_in_group(top_users["column"]) == n - 1
    cutoffs = {
        "predicted_rating": np.full(n_movies, -np.inf),
        "support": np.zeros(n_movies),
        "user_id": np.zeros(n_movies, int),
    }
    for name, values in cutoffs.items():
        values[top_users["column"][is_cutoff]] = top_users[name][is_cutoff]
    return cutoffs


def _iter_prediction_blocks(
    users: pa.Table, cells: RightOperand, scale: tuple[float, float]
) -> Iterator[_PredictionBlock]:
    ratings = Sparse.of(to_arrays(users), "user_id", "movie_id")
    stripe_columns = find_indices(cells.column_ids, ratings.column_ids)[ratings.columns]
    for rows, sums in cells.products(ratings):
        unclipped = sums["numerator"] / np.maximum(sums["support"], 1)
        entries = ratings.entries_between(rows)
        entries = entries[stripe_columns[entries] >= 0]
        seen = np.zeros(unclipped.shape, bool)
        seen[ratings.rows[entries] - rows.start, stripe_columns[entries]] = True
        yield _PredictionBlock(
            ratings.row_ids[rows],
            cells.column_ids,
            unclipped,
            unclipped.clip(*scale),
            sums["support"],
            seen,
        )
