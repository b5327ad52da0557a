"""A learned blend of the deviation prediction with user and movie averages.

The deviation model does not regularise users with few ratings, and cannot predict for cold-start users
or movies. A linear blend learns how much weight to give it based on the user's rating count.

To avoid target leakage, the weights must be fitted on predictions that exclude their own rating. All inputs
are sums, so subtracting each training pair's contribution gives exact leave-one-out values from one model.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stardelta.functions.metrics import null_to_zero
from stardelta.functions.ratings import PAIR_KEYS, clip, damped_mean
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.prediction import predict_leave_one_out
from stardelta.operators.profiles import PROFILE_COLUMNS, Profiles, mean_rating
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame
from stardelta.sources.scratch import store

# Pseudo-counts that shrink averages towards their prior, so that one or two ratings cannot dominate.
MOVIE_DAMPING = 5
USER_DAMPING = 3
# L2 penalty on the blend weights, which keeps the regression solvable with very few ratings.
RIDGE_PENALTY = 1.0


def predict_blended(model: DeviationModel, pairs: SizedFrame) -> DataFrame:
    """Return the distinct pairs with ``deviation_prediction`` (null if undefined) and a blended ``predicted_rating``.

    Pairs in the training set get leave-one-out predictions.
    """
    global_mean = model.profiles.overall_mean()
    all_pairs = _with_movie_means(model.profiles, pairs, global_mean)
    predictions = predict_leave_one_out(model, all_pairs).withColumnRenamed(
        "predicted_rating", "deviation_prediction"
    )
    inputs = store(_with_user_biases(predictions, all_pairs))
    features = _build_features(global_mean or 0.0)
    baseline = col("movie_mean")
    weights = _fit_ridge_regression(
        inputs.where(col("n_ratings") > 0), features, mean_rating() - baseline
    )
    blend = clip(
        baseline + sum(weight * feature for weight, feature in zip(weights, features)),
        *model.scale,
    )
    return inputs.where("asked").select(
        *pairs.rows.columns, "deviation_prediction", blend.alias("predicted_rating")
    )


def _with_movie_means(
    train: Profiles, pairs: SizedFrame, global_mean: float | None
) -> Profiles:
    """Return all training and query (``asked``) pairs with their movie's leave-one-out count and damped mean."""
    query_pairs = pairs.rows.withColumn("asked", lit(True))
    df = (
        train.rows.select(*PROFILE_COLUMNS)
        .join(query_pairs, PAIR_KEYS, "full")
        .fillna({"n_ratings": 0, "rating_sum": 0.0})
    )
    df = train.annotate(
        df, "movie_id", struct("n_ratings", "rating_sum").alias("movie")
    )
    count, total = (
        null_to_zero(f"movie.{name}") - col(name)
        for name in ("n_ratings", "rating_sum")
    )
    movie_mean = damped_mean(
        total, count, lit(global_mean).cast("double"), MOVIE_DAMPING
    )
    return Profiles.store(
        df.withColumns({"movie_n": count, "movie_mean": movie_mean}).drop("movie")
    )


def _with_user_biases(df: DataFrame, pairs: Profiles) -> DataFrame:
    """Add the user's leave-one-out rating count and damped bias relative to the movie means."""
    residual = col("rating_sum") - col("n_ratings") * col("movie_mean")
    user_totals = pairs.rows.groupBy("user_id").agg(
        F.sum("n_ratings").alias("user_n"), F.sum(residual).alias("user_surplus")
    )
    count = col("user_n") - col("n_ratings")
    bias = (col("user_surplus") - residual) / (count + USER_DAMPING)
    joined = lookup_join(df, user_totals, "user_id", table_rows=pairs.n_users)
    return (
        joined.withColumn("user_offset", bias)
        .withColumn("user_n", count)
        .drop("user_surplus")
    )


def _build_features(global_mean: float) -> list[Column]:
    """Build features that predict the residual from the movie mean, some weighted by user or movie rating count."""
    user_bias = col("user_offset")
    predicted_residual = null_to_zero(col("deviation_prediction") - col("movie_mean"))
    user_confidence = col("user_n") / (col("user_n") + USER_DAMPING)
    movie_confidence = col("movie_n") / (col("movie_n") + MOVIE_DAMPING)
    interaction_terms = [
        user_bias * user_confidence,
        predicted_residual * user_confidence,
        predicted_residual * movie_confidence,
    ]
    return [
        lit(1.0),
        col("movie_mean") - global_mean,
        user_bias,
        predicted_residual,
        *interaction_terms,
    ]


def _fit_ridge_regression(
    df: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Aggregate the normal equations in Spark and solve them on the driver, collecting only a few dozen values."""
    names = [f"x{index}" for index in range(len(features) + 1)]
    products = (null_to_zero(F.sum(col(a) * col(b))) for a in names[:-1] for b in names)
    equations = np.reshape(
        df.select(*features, target).toDF(*names).agg(*products).first(),
        (len(features), -1),
    )
    return np.linalg.solve(
        equations[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), equations[:, -1]
    ).tolist()
