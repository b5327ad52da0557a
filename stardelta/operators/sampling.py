"""Reproducible splits and samples.

A rating's assignment depends only on a hash of its user and movie, not on row order, file layout or
cluster size. All ratings of a user-movie pair stay together, which prevents train/test leakage.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stardelta.functions.hashing import bucket_threshold, pair_bucket
from stardelta.functions.ratings import PAIR_KEYS
from stardelta.operators.profiles import (
    Profiles,
    mean_rating,
    aggregate_ratings_for_evaluation,
)
from stardelta.operators.relational import lookup_join

# The default split: its seed, and the fraction of pairs in the training set.
SEED = 42
TRAIN_SHARE = 0.8


def with_split_label(
    ratings: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column that labels each rating as 'train' or 'test'."""
    return ratings.withColumn(
        "side",
        when(pair_bucket(seed) < bucket_threshold(train_fraction), "train").otherwise(
            "test"
        ),
    )


def split(
    ratings: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split the ratings into training and test sets."""
    is_train = pair_bucket(seed) < bucket_threshold(train_fraction)
    return ratings.where(is_train), ratings.where(~is_train)


def sample_bucket(seed: int = SEED) -> Column:
    """Return the hash bucket used for sampling, which is independent of the split bucket."""
    return pair_bucket(f"sample{seed}")


def sample(ratings: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample the ratings of about ``fraction`` of all pairs. Smaller samples are subsets of larger ones."""
    return ratings.where(sample_bucket(seed) < bucket_threshold(fraction))


def with_bucket(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the ``bucket`` column used for splits and folds: low buckets are for training, high ones for testing."""
    return df.withColumn("bucket", pair_bucket(seed))


def bucketed_profiles(ratings: DataFrame, seed: int = SEED) -> Profiles:
    """Build profiles with the split ``bucket``, hashing once per pair instead of once per rating."""
    return Profiles.store(with_bucket(aggregate_ratings_for_evaluation(ratings), seed))


@dataclass(frozen=True)
class Holdout:
    """A train/test split of valid ratings for evaluation.

    ``train`` and ``test`` have one materialised row per pair, as produced by ``aggregate_ratings_for_evaluation``.
    Individual ratings are re-read from the source by the few jobs that need them.
    """

    train: Profiles
    test: Profiles
    train_ratings: DataFrame
    test_ratings: DataFrame

    @classmethod
    def of(
        cls, ratings: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
    ) -> Self:
        """Create a holdout with the same split as ``with_split_label``."""
        is_train = col("bucket") < bucket_threshold(train_fraction)
        return cls.divide(
            bucketed_profiles(ratings, seed), with_bucket(ratings, seed), is_train
        )

    @classmethod
    def divide(cls, profiles: Profiles, ratings: DataFrame, is_train: Column) -> Self:
        """Split ratings and profiles by a predicate, which must resolve on both and keep each pair's ratings together."""
        test_ratings = ratings.where(~is_train).select(*PAIR_KEYS, "rating")
        return cls(
            profiles.where(is_train),
            profiles.where(~is_train),
            ratings.where(is_train),
            test_ratings,
        )

    def ratings_beside(self, predictions: DataFrame) -> DataFrame:
        """Join each test rating to its pair's prediction, which is null if there is no match."""
        return lookup_join(
            self.test_ratings,
            predictions.select(*PAIR_KEYS, "predicted_rating"),
            PAIR_KEYS,
        )

    def test_pairs(self) -> Profiles:
        """Return each test pair's keys and its mean rating as ``rating``."""
        return self.test.select(*PAIR_KEYS, mean_rating().alias("rating"))
