"""Matrix factorisation: a rating is the global mean plus two biases and the dot product of latent factors.

A ``vector`` holds the user or movie bias followed by the latent factors.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from stardelta.functions.metrics import null_to_zero
from stardelta.functions.ratings import clip
from stardelta.operators.profiles import Profiles
from stardelta.operators.relational import lookup_join
from stardelta.operators.rivals.least_squares import (
    FactorSettings,
    fit_als,
    vectors_schema,
)
from stardelta.operators.sampling import SEED
from stardelta.sources import files


@dataclass(frozen=True)
class FactorModel:
    """User and movie vectors for one or more candidates trained together; ``candidate`` indexes ``settings``."""

    users: DataFrame
    movies: DataFrame
    settings: tuple[FactorSettings, ...]
    mean: float
    n_users: int
    n_movies: int

    @classmethod
    def fit(
        cls,
        train: Profiles,
        settings: Sequence[FactorSettings] = (FactorSettings(),),
        n_iterations: int = 6,
        seed: int = SEED,
    ) -> Self:
        """Fit one candidate per entry in ``settings``; all candidates share every pass over the profiles."""
        settings = tuple(settings)
        mean = train.overall_mean() or 0.0
        users, movies = fit_als(train, mean, settings, n_iterations, seed)
        return cls(users, movies, settings, mean, train.n_users, train.n_movies)

    def only(self, candidate: int) -> Self:
        """Return a model containing only the given candidate, reindexed to 0."""

        def select_candidate(vectors: DataFrame) -> DataFrame:
            return vectors.where(col("candidate") == candidate).withColumn(
                "candidate", lit(0)
            )

        settings = (self.settings[candidate],)
        return replace(
            self,
            users=select_candidate(self.users),
            movies=select_candidate(self.movies),
            settings=settings,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return each row once per ``candidate`` with its ``predicted_rating``, dropping unknown users and movies."""
        vector_size = 1 + max(params.n_factors for params in self.settings)
        # For the broadcast limit, every vector element counts as a row.
        values_per_id = vector_size * len(self.settings)
        users = self.users.withColumnRenamed("vector", "user")
        movies = self.movies.withColumnRenamed("vector", "movie")
        joined = lookup_join(
            pairs, users, "user_id", "inner", values_per_id * self.n_users
        )
        joined = lookup_join(
            joined,
            movies,
            ["candidate", "movie_id"],
            "inner",
            values_per_id * self.n_movies,
        )
        products = (
            null_to_zero(get("user", index) * get("movie", index))
            for index in range(1, vector_size)
        )
        prediction = self.mean + col("user")[0] + col("movie")[0] + sum(products)
        return joined.select(
            *pairs.columns, "candidate", clip(prediction).alias("predicted_rating")
        )

    def save(self, path: str) -> None:
        """Write the vectors and model metadata to a new directory."""
        self.users.write.parquet(f"{path}/users")
        self.movies.write.parquet(f"{path}/movies")
        metadata = {
            "settings": [asdict(params) for params in self.settings],
            "mean": self.mean,
            "n_users": self.n_users,
            "n_movies": self.n_movies,
        }
        files.write_json(self.users.sparkSession, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        settings = tuple(
            FactorSettings(**params) for params in metadata.pop("settings")
        )
        users = spark.read.schema(vectors_schema("user_id")).parquet(f"{path}/users")
        movies = spark.read.schema(vectors_schema("movie_id")).parquet(f"{path}/movies")
        return cls(users, movies, settings, **metadata)
