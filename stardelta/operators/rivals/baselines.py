"""Baseline predictors that any real model has to beat: mean ratings, and the global mean plus bias terms."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from stardelta.functions.metrics import has_prediction, mae, null_to_zero, rmse
from stardelta.functions.ratings import PAIR_KEYS, clip, has_ids
from stardelta.limits import Limits, count_partitions
from stardelta.operators.iteration import iterate_with_checkpoints
from stardelta.operators.profiles import Profiles, mean_rating
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame


def compare_with_mean_baselines(
    scored_ratings: DataFrame, train: Profiles, model_name: str
) -> DataFrame:
    """Compute RMSE and MAE for a model and three mean baselines, all on the test ratings that the model covers."""
    df = scored_ratings.where(has_prediction()).withColumnRenamed(
        "predicted_rating", model_name
    )
    df = df.withColumn("global_mean", lit(train.overall_mean()).cast("double"))
    df = train.annotate(df, "user_id", mean_rating().alias("user_mean"))
    df = train.annotate(df, "movie_id", mean_rating().alias("movie_mean"))

    def build_error_metrics(method: str) -> Column:
        metrics = {
            "method": lit(method),
            "n_scored": count("*"),
            "rmse": rmse(method),
            "mae": mae(method),
        }
        return struct(*(metric.alias(name) for name, metric in metrics.items()))

    results = array(
        *map(
            build_error_metrics, (model_name, "global_mean", "user_mean", "movie_mean")
        )
    )
    return df.agg(results.alias("results")).select(inline("results"))


@dataclass(frozen=True)
class BiasModel:
    """Baseline that models a rating as the global mean plus ``user_offset`` and ``movie_offset`` bias terms."""

    mean: float | None
    users: SizedFrame
    movies: SizedFrame

    @classmethod
    def fit(
        cls,
        train: Profiles,
        n_iterations: int = 10,
        movie_damping: float = 25,
        user_damping: float = 10,
    ) -> Self:
        """Fit movie and user biases alternately, each as the damped mean residual with the other held fixed.

        The profiles stay partitioned by user, so an iteration shuffles only partial sums per movie.
        """
        mean = train.overall_mean()
        n_ratings = col("n_ratings")
        residual = (col("rating_sum") - n_ratings * (mean or 0.0)).alias("surplus")
        # Use enough partitions to occupy all cores and to fit each partition's user biases in a hash table.
        n_cores = train.spark.sparkContext.defaultParallelism
        n_partitions = max(
            n_cores, count_partitions(train.n_users, Limits.of(train.spark).tile_rows)
        )
        # Filter null ids explicitly so that all iterations have the same scan and reuse its shuffle.
        residuals_df = (
            train.rows.select(*PAIR_KEYS, n_ratings, residual)
            .where(has_ids())
            .repartition(n_partitions, "user_id")
        )

        def build_bias_expr(fixed_bias_col: str, damping: float) -> Column:
            return F.sum(col("surplus") - n_ratings * col(fixed_bias_col)) / (
                F.sum(n_ratings) + damping
            )

        movie_bias = build_bias_expr("user_offset", movie_damping).alias("movie_offset")
        user_bias = build_bias_expr("movie_offset", user_damping).alias("user_offset")

        def compute_user_biases(movies: DataFrame) -> DataFrame:
            return (
                lookup_join(residuals_df, movies, "movie_id", "inner", train.n_movies)
                .groupBy("user_id")
                .agg(user_bias)
            )

        def update_movie_biases(movies: DataFrame) -> DataFrame:
            joined = residuals_df.join(
                compute_user_biases(movies).hint("shuffle_hash"), "user_id"
            )
            return joined.groupBy("movie_id").agg(movie_bias)

        movies = (
            residuals_df.withColumn("user_offset", lit(0.0))
            .groupBy("movie_id")
            .agg(movie_bias)
        )
        movies = (
            iterate_with_checkpoints(update_movie_biases, movies, n_iterations - 1)
            if n_iterations > 1
            else movies
        )
        users = SizedFrame(rows=compute_user_biases(movies), n_rows=train.n_users)
        return cls(mean, users, SizedFrame(rows=movies, n_rows=train.n_movies))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` to every row. Unknown users and movies get a bias of zero."""
        joined = lookup_join(
            pairs, self.users.rows, "user_id", table_rows=self.users.n_rows
        )
        joined = lookup_join(
            joined, self.movies.rows, "movie_id", table_rows=self.movies.n_rows
        )
        prediction = (
            lit(self.mean).cast("double")
            + null_to_zero("user_offset")
            + null_to_zero("movie_offset")
        )
        return joined.select(*pairs.columns, clip(prediction).alias("predicted_rating"))
