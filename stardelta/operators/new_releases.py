"""Cold-start recommendations for unrated movies, based on each user's genre affinities."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from stardelta.functions.labels import parse_genres
from stardelta.functions.metrics import null_to_zero
from stardelta.functions.ratings import MAX_RATING, MIN_RATING, PAIR_KEYS
from stardelta.operators.profiles import Profiles, mean_rating
from stardelta.operators.relational import (
    lookup_join,
    repartition_by_row_count,
    top_per_group,
)
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.grid import Grid
from stardelta.operators.tiles.kernels import to_arrays
from stardelta.operators.tiles.sparse import (
    Arrays,
    Sparse,
    multiply,
    ranked_top_k_per_row,
)

# Predictions are ranked at this precision so that floating-point error does not break ties.
RANKING_DECIMALS = 9
# Sentinel genre added to every movie to carry the user's baseline. No real genre has an empty name.
ANY_GENRE = ""


def recommend_unrated(
    profiles: Profiles, movies: DataFrame, n: int = 10, damping: float = 10
) -> DataFrame:
    """Return each user's top ``n`` movies among those with a genre but no ratings; ties go to the smaller id.

    A user's affinity for a genre is their mean residual (rating minus movie mean) in that genre, shrunk
    towards their overall bias with a pseudo-count of ``damping``. A prediction is the overall mean
    plus the user's mean affinity for the movie's genres.
    """
    genres = SizedFrame.store(
        movies.select(
            "movie_id", sort_array(parse_genres(col("genres"))).alias("genres")
        )
    )
    affinities = SizedFrame.store(_compute_genre_affinities(profiles, genres, damping))
    genre_weights = SizedFrame.store(_select_candidates(profiles, genres, n))
    grid = Grid.plan(
        profiles.spark,
        affinities.n_rows,
        genre_weights.n_rows,
        result_rows=n * profiles.n_users,
    )
    schema = (
        "user_id long, rank int, movie_id long, predicted_rating double, rounded double"
    )
    recommendations = grid.run(
        partial(_top_n_in_tile, n),
        schema,
        affinities.rows,
        grid.in_own_stripe(genre_weights.rows),
    )
    if grid.n_stripes > 1:
        recommendations = top_per_group(
            recommendations, ["user_id"], [desc("rounded"), "movie_id"], n
        )
    return recommendations.drop("rounded")


def _compute_genre_affinities(
    profiles: Profiles, genres: SizedFrame, damping: float
) -> DataFrame:
    """Return ``user_id, genre, taste``: each user's baseline and an offset for each genre they have rated."""
    rated = profiles.annotate(
        profiles.rows, "movie_id", mean_rating().alias("movie_mean")
    )
    residual_sum = col("rating_sum") - col("n_ratings") * col("movie_mean")
    rated = rated.select(*PAIR_KEYS, "n_ratings", residual_sum.alias("surplus"))
    with_genres = lookup_join(rated, genres.rows, "movie_id", table_rows=genres.n_rows)
    genre = explode(array_append(coalesce("genres", array()), ANY_GENRE))
    sums = F.sum("surplus").alias("surplus"), F.sum("n_ratings").alias("n_ratings")
    genres_per_movie = (
        1 + genres.rows.agg(null_to_zero(ceil(avg(array_size("genres"))))).first()[0]
    )
    by_user = repartition_by_row_count(
        with_genres.drop("movie_id"), genres_per_movie * profiles.n_rows, "user_id"
    )
    totals = by_user.withColumn("genre", genre).groupBy("user_id", "genre").agg(*sums)

    is_baseline = col("genre") == ANY_GENRE
    n_ratings = col("n_ratings")
    user_bias = F.max(when(is_baseline, col("surplus") / n_ratings)).over(
        Window.partitionBy("user_id")
    )
    genre_offset = (col("surplus") - n_ratings * col("level")) / (n_ratings + damping)
    affinity = when(is_baseline, col("level") + lit(profiles.overall_mean())).otherwise(
        genre_offset
    )
    with_bias = totals.withColumn("level", user_bias)
    return with_bias.select(
        "user_id", xxhash64("genre").alias("genre"), affinity.alias("taste")
    )


def _select_candidates(profiles: Profiles, genres: SizedFrame, n: int) -> DataFrame:
    """Return the genre weights of unrated candidate movies as ``movie_id, genre, share``.

    Movies with identical genres always tie, so only the first ``n`` per genre combination can be recommended.
    """
    rated = profiles.rows.select("movie_id").distinct()
    unrated = genres.rows.where(size("genres") > 0).join(rated, "movie_id", "left_anti")
    candidates = top_per_group(unrated, ["genres"], ["movie_id"], n)
    exploded = candidates.withColumn(
        "genre", explode(array_append("genres", ANY_GENRE))
    )
    genre_weight = when(col("genre") == ANY_GENRE, 1.0).otherwise(1 / size("genres"))
    return exploded.select(
        "movie_id", xxhash64("genre").alias("genre"), genre_weight.alias("share")
    )


def _top_n_in_tile(
    n: int, user_side: pa.Table, movie_side: pa.Table
) -> Iterator[Arrays]:
    affinities = Sparse.of(to_arrays(user_side), "user_id", "genre")
    genre_weights = Sparse.of(to_arrays(movie_side), "genre", "movie_id")
    for users, sums in multiply(
        affinities, genre_weights, {"rating": [(1.0, "taste", "share")]}
    ):
        predicted = sums["rating"].clip(MIN_RATING, MAX_RATING)
        rounded = np.round(predicted, RANKING_DECIMALS)
        rows, columns, ranks = ranked_top_k_per_row(rounded, n)
        top_n = {
            "user_id": affinities.row_ids[users][rows],
            "rank": ranks,
            "movie_id": genre_weights.column_ids[columns],
        }
        yield top_n | {
            "predicted_rating": predicted[rows, columns],
            "rounded": rounded[rows, columns],
        }
