"""Alternating least squares (Zhou et al., 2008) with bias terms, for fitting user and movie vectors.

MLlib's ALS needs 32-bit ids and gathers all ratings of a movie in one task. Here ratings stay
sharded by user: each shard solves for its user vectors and returns partial normal equations per
movie, which have a fixed size however popular the movie is.

Repeated ratings of a user-movie pair are averaged, and every pair has equal weight: a movie
that a user rates many times would otherwise dominate that user's vector.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    get,
    lit,
    sequence,
    transform,
)

from stardelta.functions.hashing import hash_partition_id, uniform_hash
from stardelta.functions.ratings import PAIR_KEYS
from stardelta.limits import Limits
from stardelta.operators.iteration import iterate_with_checkpoints
from stardelta.operators.profiles import Profiles, mean_rating
from stardelta.operators.relational import replicate_rows, fan_out, lookup_join
from stardelta.operators.tiles.grid import choose_tile_count
from stardelta.operators.tiles.kernels import run_tiles, to_arrays, to_matrix
from stardelta.operators.tiles.packing import pack_if_low_cardinality
from stardelta.operators.tiles.sparse import Arrays, Sparse, find_indices
from stardelta.sources.scratch import store

# The factor penalty scales with the rating count plus this pseudo-count, to limit overfitting on few ratings.
PRIOR_RATINGS = 20
BIAS_PENALTY = 3.0
INIT_SCALE = 0.5
# The per-tile cell limit assumes this many values per cell.
NUMBERS_PER_CELL = 4

PARTIAL_EQUATIONS_SCHEMA = "candidate int, movie_id long, equations array<double>"


@dataclass(frozen=True)
class FactorSettings:
    """Factor model hyperparameters: the number of latent factors and the L2 regularisation strength."""

    n_factors: int = 8
    regularisation: float = 0.05

    @property
    def equation_size(self) -> int:
        """The number of values in the normal equations for one vector."""
        return (self.n_factors + 1) * (self.n_factors + 2)


def vectors_schema(id_col: str) -> str:
    """Return the DDL schema for user or movie vectors keyed by ``id_col``."""
    return f"candidate int, {id_col} long, vector array<double>"


def fit_als(
    train: Profiles,
    mean: float,
    settings: Sequence[FactorSettings],
    n_iterations: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie vectors to the residuals from ``mean`` for each setting, and return them materialised."""
    shards = _Shards(train, mean, settings)
    movies = iterate_with_checkpoints(
        shards.improve_movies,
        _init_movie_vectors(train, settings, mean, seed),
        n_iterations,
    )
    return store(shards.solve_users(movies)), movies


class _Shards:
    """Ratings sharded by user, with each shard small enough for its partial equations to fit in a tile."""

    def __init__(
        self, train: Profiles, mean: float, settings: Sequence[FactorSettings]
    ):
        spark = train.spark
        limits = Limits.of(train.spark)
        partials_per_tile = (
            NUMBERS_PER_CELL
            * limits.tile_cells
            / sum(params.equation_size for params in settings)
        )
        # A shard returns partial equations for each of its movies, so with a large catalogue it must hold fewer rows.
        is_small_catalogue = train.n_movies <= partials_per_tile
        rows_per_shard = (
            limits.tile_rows
            if is_small_catalogue
            else min(limits.tile_rows, partials_per_tile)
        )
        self._settings = settings
        self._n_shards = choose_tile_count(spark, train.n_rows / rows_per_shard)
        # A popular movie gets partial equations from every shard. Pre-aggregate in Spark if they exceed half a tile.
        self._merges_shares = self._n_shards > partials_per_tile / 2
        n_partials = (
            train.n_movies
            if self._merges_shares
            else min(train.n_rows, self._n_shards * train.n_movies)
        )
        self._n_stripes = choose_tile_count(spark, n_partials / partials_per_tile)

        residual = mean_rating() - mean
        shard_id = hash_partition_id(self._n_shards, "user_id")
        ratings = train.rows.select(
            *PAIR_KEYS, residual.alias("surplus"), shard_id.alias("tile")
        )
        self._ratings = pack_if_low_cardinality(ratings, ["tile"], self._n_shards)
        self._needs = (
            None
            if is_small_catalogue
            else store(ratings.select("movie_id", "tile").distinct())
        )

    def solve_users(self, movies: DataFrame) -> DataFrame:
        """Solve for the user vectors with the movie vectors held fixed."""
        return self._run(_compute_user_vectors, vectors_schema("user_id"), movies)

    def improve_movies(self, movies: DataFrame) -> DataFrame:
        """Run one ALS iteration: solve for user vectors as in ``solve_users``, then return updated movie vectors."""
        partials = self._run(_partial_movie_equations, PARTIAL_EQUATIONS_SCHEMA, movies)
        if self._merges_shares:
            max_equation_size = max(params.equation_size for params in self._settings)
            sums = array(
                *(F.sum(get("equations", index)) for index in range(max_equation_size))
            )
            partials = partials.groupBy("candidate", "movie_id").agg(
                array_compact(sums).alias("equations")
            )
        partials = partials.withColumn(
            "tile", hash_partition_id(self._n_stripes, "movie_id")
        )
        return run_tiles(
            partial(_compute_movie_vectors, self._settings),
            vectors_schema("movie_id"),
            [partials],
            self._n_stripes,
        )

    def _run(
        self, kernel: Callable[..., Iterator[Arrays]], schema: str, movies: DataFrame
    ) -> DataFrame:
        if self._needs is None:
            replicated_movies = fan_out(
                movies, "tile", self._n_shards, most=self._n_shards, by=["movie_id"]
            )
        else:
            replicated_movies = lookup_join(self._needs, movies, "movie_id", "inner")
        return run_tiles(
            partial(kernel, self._settings),
            schema,
            [self._ratings, replicated_movies],
            self._n_shards,
        )


def _init_movie_vectors(
    train: Profiles, settings: Sequence[FactorSettings], mean: float, seed: int
) -> DataFrame:
    """Initialise each movie's bias to its damped mean residual and its factors to small hash-based random values."""

    def init_factor(index: Column) -> Column:
        return (uniform_hash("movie_id", index, lit(seed)) - 0.5) * INIT_SCALE

    bias = (col("rating_sum") - col("n_ratings") * mean) / (
        col("n_ratings") + BIAS_PENALTY
    )
    n_factors = get(lit([params.n_factors for params in settings]), "candidate")
    vector = concat(array(bias), transform(sequence(lit(1), n_factors), init_factor))
    movies = replicate_rows(train.totals("movie_id"), "candidate", len(settings))
    return movies.select("candidate", "movie_id", vector.alias("vector"))


def _compute_user_vectors(
    settings: Sequence[FactorSettings], rated: pa.Table, movies: pa.Table
) -> Iterator[Arrays]:
    ratings = Sparse.of(to_arrays(rated), *PAIR_KEYS)
    for candidate, params in enumerate(settings):
        for user_ids, vectors, *_ in _solve_users(candidate, params, ratings, movies):
            yield {"candidate": candidate, "user_id": user_ids, "vector": vectors}


def _partial_movie_equations(
    settings: Sequence[FactorSettings], rated: pa.Table, movies: pa.Table
) -> Iterator[Arrays]:
    ratings = Sparse.of(to_arrays(rated), *PAIR_KEYS)
    for candidate, params in enumerate(settings):
        partials = np.zeros((len(ratings.column_ids), params.equation_size))
        for _, vectors, user_indices, entries in _solve_users(
            candidate, params, ratings, movies
        ):
            group_indices, columns = pd.factorize(ratings.columns[entries])
            equations = _build_normal_equations(
                group_indices,
                vectors.T.take(user_indices, axis=1),
                ratings.values["surplus"][entries],
            )
            partials[columns] += equations.reshape(len(columns), -1)
        yield {
            "candidate": candidate,
            "movie_id": ratings.column_ids,
            "equations": partials,
        }


def _compute_movie_vectors(
    settings: Sequence[FactorSettings], shares: pa.Table
) -> Iterator[Arrays]:
    for candidate, params in enumerate(settings):
        partials = shares.filter(pc.equal(shares["candidate"], candidate)).sort_by(
            "movie_id"
        )
        movie_ids, starts = np.unique(
            partials["movie_id"].to_numpy(), return_index=True
        )
        equations = np.add.reduceat(to_matrix(partials["equations"]), starts).reshape(
            len(movie_ids), params.n_factors + 1, -1
        )
        yield {
            "candidate": candidate,
            "movie_id": movie_ids,
            "vector": _solve_normal_equations(equations, params),
        }


def _solve_users(
    candidate: int, settings: FactorSettings, ratings: Sparse, movies: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of user ids and solved vectors, with each rating's in-batch user index and sparse entry index."""
    if not len(ratings.row_ids):
        return
    candidate_rows = movies.filter(pc.equal(movies["candidate"], candidate))
    movie_vectors = to_matrix(candidate_rows["vector"]).T.take(
        find_indices(candidate_rows["movie_id"].to_numpy(), ratings.column_ids), axis=1
    )
    for rows, entries in ratings.entry_batches(np.arange(len(ratings.row_ids))):
        user_indices = rows - rows[0]
        residuals = ratings.values["surplus"][entries]
        vectors = _solve_normal_equations(
            _build_normal_equations(
                user_indices,
                movie_vectors.take(ratings.columns[entries], axis=1),
                residuals,
            ),
            settings,
        )
        yield ratings.row_ids[rows[0] : rows[-1] + 1], vectors, user_indices, entries


def _build_normal_equations(
    group_indices: np.ndarray, fixed_vectors: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Build the normal equations [X'X | X'y] per user or movie; ``fixed_vectors`` has one column per rating."""
    vector_size = len(fixed_vectors)
    columns = [
        np.ones(len(group_indices)),
        *fixed_vectors[1:],
        residuals - fixed_vectors[0],
    ]
    sums = np.empty((group_indices.max() + 1, vector_size + 1, vector_size + 1))
    for a in range(vector_size):
        for b in range(a, vector_size + 1):
            sums[:, a, b] = sums[:, b, a] = np.bincount(
                group_indices, columns[a] * columns[b]
            )
    return sums[:, :vector_size]


def _solve_normal_equations(
    equations: np.ndarray, settings: FactorSettings
) -> np.ndarray:
    penalty = settings.regularisation * (equations[:, 0, 0] + PRIOR_RATINGS)
    ridge = penalty[:, None, None] * np.eye(settings.n_factors + 1)
    ridge[:, 0, 0] = BIAS_PENALTY
    return np.linalg.solve(equations[:, :, :-1] + ridge, equations[:, :, -1:])[:, :, 0]
