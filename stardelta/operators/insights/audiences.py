"""Distinct user counts for movies and movie pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from stardelta.functions.ratings import PAIR_KEYS
from stardelta.operators.profiles import Profiles
from stardelta.operators.relational import lookup_join
from stardelta.operators.tiles.co_rating import CellFormula, co_rating_sums

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, with a standard error of about 1.2 percent.
SKETCH_PRECISION = 13


def build_audience_sketches(ratings: DataFrame, source: str) -> DataFrame:
    """Return each movie's row count and a storable, mergeable HyperLogLog sketch of its users for one source."""
    sketch = hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users_sketch")
    return ratings.groupBy("movie_id").agg(
        lit(source).alias("source"), count("*").alias("n_rows"), sketch
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Merge sketches into a row count and approximate distinct user count per movie, without reading the ratings."""
    approx_users = hll_sketch_estimate(hll_union_agg("users_sketch"))
    return sketches.groupBy("movie_id").agg(
        F.sum("n_rows").alias("n_rows"), approx_users.alias("approx_users")
    )


def find_frequent_pairs(profiles: Profiles, min_support: float = 0.01) -> DataFrame:
    """Return the movie pairs co-rated by at least a ``min_support`` fraction of users, with their ``n_users``.

    A pair cannot be more frequent than either of its movies, so only pairs of frequent movies are counted.
    There are at most (mean history length / ``min_support``) frequent movies, regardless of catalogue size.
    """
    min_users = (
        min_support
        * profiles.rows.agg(count_distinct("user_id")).first()[0]
        * (1 - 1e-12)
    )
    frequent_movies = (
        profiles.rows.groupBy("movie_id").count().where(col("count") >= min_users)
    )
    filtered = lookup_join(
        profiles.rows, frequent_movies, "movie_id", "left_semi", profiles.n_movies
    )
    candidates = Profiles.store(filtered.select(*PAIR_KEYS, lit(True).alias("rated")))
    cells = co_rating_sums(
        candidates,
        CellFormula({"n_users": [(1.0, "rated", "rated")]}, counts=["n_users"]),
    )
    return cells.where(col("n_users") >= min_users)
