"""User profiles: the aggregated ratings used as input to every model.

Profiles have one row per user-movie pair, with the count and sum of its ratings.
Repeated ratings are all included, but rows per user are bounded by the number of movies
and rows per movie by the number of users, regardless of the raw row count.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    lit,
    try_divide,
)

from stardelta.functions.ratings import PAIR_KEYS, has_ids
from stardelta.limits import Limits
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame, scenario_columns
from stardelta.sources.partitioning import BY_USER

PROFILE_SCHEMA = "user_id long, movie_id long, n_ratings long, rating_sum double"
PROFILE_COLUMNS = [*PAIR_KEYS, "n_ratings", "rating_sum"]


@dataclass(frozen=True, kw_only=True)
class Profiles(SizedFrame):
    """One row per user-movie pair, with approximate distinct user and movie counts."""

    n_users: int
    n_movies: int

    @classmethod
    def of(
        cls, ratings: DataFrame, n_scenarios: int = 1, path: str | None = None
    ) -> Self:
        """Build profiles from valid ratings."""
        return cls.store(aggregate_ratings(ratings), n_scenarios, path)

    @classmethod
    def from_tallies(cls, partial_totals: DataFrame, n_scenarios: int = 1) -> Self:
        """Build profiles by merging partial aggregates, which may contain multiple rows per pair."""
        return cls.store(
            sum_rating_totals(
                partial_totals, *scenario_columns(partial_totals), *PAIR_KEYS
            ),
            n_scenarios,
        )

    @classmethod
    def _measures(cls, n_scenarios: int) -> dict[str, Column]:
        distinct_counts = {
            "n_users": approx_count_distinct("user_id"),
            "n_movies": approx_count_distinct("movie_id"),
        }
        return super()._measures(n_scenarios) | distinct_counts

    def for_users(self, users: SizedFrame) -> Self:
        """Filter the profiles to the given users, or return them unchanged if they are too small to benefit."""
        if self.n_rows <= Limits.of(self.spark).tile_rows:
            return self
        return self.store(self.rows_of(users))

    def rows_of(self, users: SizedFrame) -> DataFrame:
        """Return only the given users' rows. For profiles stored for serving, only the matching buckets are read."""
        return filter_by_users(
            BY_USER.narrow(self.rows, users.rows).select(*PROFILE_COLUMNS), users
        )

    def totals(self, *keys: str) -> DataFrame:
        """Sum ``n_ratings`` and ``rating_sum`` per user, per movie, or overall if no keys are given."""
        return sum_rating_totals(self.rows, *keys)

    def annotate(self, df: DataFrame, key: str, statistic: Column) -> DataFrame:
        """Add a statistic computed from the totals per ``user_id`` or ``movie_id``; null for unmatched keys."""
        n_keys = {"user_id": self.n_users, "movie_id": self.n_movies}[key]
        return lookup_join(
            df, self.totals(key).select(key, statistic), key, table_rows=n_keys
        )

    def overall_mean(self) -> float | None:
        """Return the mean of all ratings, or None if there are none."""
        return self.totals().select(mean_rating()).first()[0]


def aggregate_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ratings into one profile row per pair, including any ``extra_aggs``."""
    pairs = ratings.groupBy(*scenario_columns(ratings), *PAIR_KEYS)
    return pairs.agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"), *extra_aggs
    )


def aggregate_ratings_for_evaluation(
    ratings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build profile rows with the statistics needed to measure error and relevance without rereading the ratings.

    ``scatter`` is the sum of squared deviations from the pair's mean rating; ``top_rating`` is its maximum rating.
    """
    sum_of_squares = greatest(
        F.sum(col("rating") ** 2) - F.sum("rating") ** 2 / count("*"), lit(0.0)
    )
    return aggregate_ratings(
        ratings,
        sum_of_squares.alias("scatter"),
        F.max("rating").alias("top_rating"),
        *extra_aggs
    )


def sum_rating_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``n_ratings`` and ``rating_sum``, grouped by ``keys``."""
    return df.groupBy(*keys).agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )


def mean_rating() -> Column:
    """Return the mean rating of a profile row or an aggregate of profile rows."""
    return try_divide("rating_sum", "n_ratings")


def filter_by_users(df: DataFrame, users: SizedFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``, which is broadcast when small to avoid shuffling ``df``."""
    return lookup_join(
        df,
        users.rows.select("user_id").distinct(),
        "user_id",
        "left_semi",
        users.n_rows,
    )


def distinct_users(df: DataFrame) -> SizedFrame:
    """Return the distinct user ids."""
    return SizedFrame.store(df.select("user_id").distinct())


def distinct_pairs(df: DataFrame) -> SizedFrame:
    """Return the distinct user-movie pairs, excluding those with a null id."""
    return SizedFrame.store(df.where(has_ids()).select(*PAIR_KEYS).distinct())
