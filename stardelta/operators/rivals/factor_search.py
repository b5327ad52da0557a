"""Top-N recommendation and hyperparameter tuning for the factor model."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, desc, inline, lit, struct, when

from stardelta.functions.hashing import bucket_threshold
from stardelta.functions.metrics import coverage_and_rmse, null_to_zero
from stardelta.functions.ratings import PAIR_KEYS
from stardelta.limits import Limits, count_partitions
from stardelta.operators.profiles import Profiles
from stardelta.operators.relational import top_per_group
from stardelta.operators.rivals.factors import FactorModel
from stardelta.operators.rivals.least_squares import FactorSettings
from stardelta.operators.sampling import SEED, TRAIN_SHARE, bucketed_profiles
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.grid import Grid
from stardelta.operators.tiles.kernels import to_arrays, to_matrix
from stardelta.operators.tiles.packing import unpack
from stardelta.operators.tiles.sparse import (
    Arrays,
    find_indices,
    ranked_top_k_per_row,
    row_batches,
)
from stardelta.sources.scratch import store

# A tile may compute this many dot products for each cell that it is allowed to hold.
PRODUCTS_PER_CELL = 64


def recommend_by_factors(model: FactorModel, seen: Profiles, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` unseen movies by unclipped ``score``, using the model's first candidate."""
    model = model.only(0)
    # Pair each bias with a 1 in the other vector, so that the dot product gives the full prediction.
    bias = col("vector")[0]
    factors = F.slice("vector", 2, model.settings[0].n_factors)
    users = model.users.select(
        "user_id", concat(array(bias + model.mean, lit(1.0)), factors).alias("vector")
    )
    movies = model.movies.select(
        "movie_id", concat(array(lit(1.0), bias), factors).alias("vector")
    )
    return _top_n_by_dot_product(
        SizedFrame(rows=users, n_rows=model.n_users), movies, seen, model, n
    )


def tune_factors(
    ratings: DataFrame,
    settings: Sequence[FactorSettings],
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> tuple[DataFrame, FactorModel]:
    """Tune hyperparameters on a validation split of the training set; evaluate only the best on the test set.

    Returns a report with one row per setting, and the best model. Ties go to the simpler setting.
    """
    settings = sorted(
        settings, key=lambda params: (params.n_factors, params.regularisation)
    )
    is_train = col("bucket") < bucket_threshold(train_share**2)
    is_test = col("bucket") >= bucket_threshold(train_share)
    pairs = bucketed_profiles(ratings, seed)
    model = FactorModel.fit(pairs.where(is_train), settings)
    validation_metrics = (
        model.predict(pairs.rows.where(~is_train & ~is_test))
        .groupBy("candidate")
        .agg(*coverage_and_rmse())
    )
    validation_metrics = store(
        validation_metrics.withColumnsRenamed(
            {"n_test": "n_validation", "rmse": "validation_rmse"}
        )
    )
    best_row = validation_metrics.orderBy("validation_rmse", "candidate").first()
    best_candidate = best_row.candidate if best_row else 0
    best_model = model.only(best_candidate)
    test_metrics = best_model.predict(pairs.rows.where(is_test)).agg(
        *coverage_and_rmse()
    )
    candidate_structs = (
        struct(
            lit(index).alias("candidate"),
            *(lit(value).alias(name) for name, value in vars(params).items())
        )
        for index, params in enumerate(settings)
    )
    is_best = col("candidate") == best_candidate
    report = test_metrics.select("*", inline(array(*candidate_structs))).join(
        validation_metrics, "candidate", "left"
    )
    report = report.select(
        "n_factors",
        "regularisation",
        null_to_zero("n_validation").alias("n_validation"),
        "n_test",
        "validation_rmse",
        when(is_best, col("rmse")).alias("test_rmse"),
        is_best.alias("chosen"),
    )
    return report, best_model


def _top_n_by_dot_product(
    users: SizedFrame,
    movies: DataFrame,
    excluded: SizedFrame,
    model: FactorModel,
    n: int,
) -> DataFrame:
    """Return the exact top ``n`` movies per user by dot product, skipping the excluded pairs."""
    n_tiles = count_partitions(
        users.n_rows * model.n_movies,
        PRODUCTS_PER_CELL * Limits.of(users.spark).tile_cells,
    )
    n_cells = model.n_movies * model.settings[0].n_factors
    n_user_rows = users.n_rows + excluded.n_rows
    grid = Grid.plan(
        users.spark,
        n_user_rows,
        n_cells,
        result_rows=n * users.n_rows,
        min_tiles=n_tiles,
    )
    # Empty arrays transfer to Python much faster than null arrays.
    excluded_pairs = excluded.rows.select(*PAIR_KEYS, array().alias("vector"))
    user_side = users.rows.unionByName(
        grid.in_own_stripe(excluded_pairs), allowMissingColumns=True
    )
    schema = "user_id long, rank int, movie_id long, score double"
    tile_top_n = grid.run(
        partial(_top_n_in_tile, n), schema, user_side, grid.in_own_stripe(movies)
    )
    return (
        tile_top_n
        if grid.n_stripes == 1
        else top_per_group(tile_top_n, ["user_id"], [desc("score"), "movie_id"], n)
    )


def _top_n_in_tile(
    n: int, user_side: pa.Table, movie_side: pa.Table
) -> Iterator[Arrays]:
    """Yield a tile's top ``n`` movies per user. Rows of ``user_side`` with an empty ``vector`` are excluded pairs."""
    user_rows = unpack(user_side)
    has_vector = pc.greater(pc.list_value_length(user_rows["vector"]), 0)
    users = user_rows.filter(has_vector)
    movies = movie_side.sort_by("movie_id")
    if not (users.num_rows and movies.num_rows):
        return
    user_ids = users["user_id"].to_numpy()
    user_vectors = to_matrix(users["vector"])
    movie_ids = movies["movie_id"].to_numpy()
    movie_vectors = to_matrix(movies["vector"])

    pairs = to_arrays(user_rows.filter(pc.invert(has_vector)).select(PAIR_KEYS))
    excluded_rows = find_indices(user_ids, pairs["user_id"])
    excluded_columns = find_indices(movie_ids, pairs["movie_id"])
    is_in_tile = (excluded_rows >= 0) & (excluded_columns >= 0)
    excluded_cells = np.sort(
        excluded_rows[is_in_tile] * len(movie_ids) + excluded_columns[is_in_tile]
    )

    for batch in row_batches(len(user_ids), len(movie_ids)):
        scores = user_vectors[batch] @ movie_vectors.T
        first_cell = batch.start * len(movie_ids)
        start, stop = excluded_cells.searchsorted(
            [first_cell, first_cell + scores.size]
        )
        scores.flat[excluded_cells[start:stop] - first_cell] = -np.inf
        rows, columns, ranks = ranked_top_k_per_row(scores, n)
        top_pairs = {"user_id": user_ids[batch][rows], "movie_id": movie_ids[columns]}
        yield top_pairs | {"rank": ranks, "score": scores[rows, columns]}
