"""Prediction error quantiles and bootstrap confidence intervals."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from stardelta.functions.hashing import uniform_hash
from stardelta.functions.metrics import (
    prediction_error,
    has_prediction,
    null_to_zero,
    pair_squared_error,
)
from stardelta.operators.relational import replicate_rows, shuffle_partition_count
from stardelta.operators.sampling import SEED

# CDF of the Poisson(1) distribution at 0, 1, 2, ...; the remaining tail probability is below 1e-9.
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def error_quantiles(
    scored_ratings: DataFrame, quantiles: Sequence[float], rank_error: float = 1e-4
) -> DataFrame:
    """Estimate absolute error quantiles with a mergeable sketch, within a relative rank error of ``rank_error``."""
    abs_error = F.abs(prediction_error())
    estimates = percentile_approx(abs_error, list(quantiles), round(1 / rank_error))
    summary = scored_ratings.agg(
        F.count(abs_error).alias("n_errors"), estimates.alias("estimates")
    )
    exploded = summary.select(
        posexplode(lit(list(quantiles))).alias("position", "quantile"),
        "n_errors",
        "estimates",
    )
    return exploded.select(
        "quantile", "n_errors", get("estimates", "position").alias("abs_error")
    )


def bootstrap_rmse(
    scored: DataFrame,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute the RMSE and its percentile confidence interval using a user-level Poisson bootstrap.

    A user's errors are correlated, so users are resampled rather than ratings. Poisson weights
    need no coordination between tasks and allow all resamples to be computed in one pass.
    """
    user_errors = (
        scored.where(has_prediction())
        .groupBy("user_id")
        .agg(
            F.sum("n_ratings").alias("n"),
            F.sum(pair_squared_error()).alias("squared_error"),
        )
        .repartition(shuffle_partition_count(scored.sparkSession), "user_id")
    )
    is_original = col("resample") == n_resamples
    draws = replicate_rows(user_errors, "resample", n_resamples + 1).withColumn(
        "luck", uniform_hash("user_id", "resample", lit(seed))
    )
    weighted = draws.withColumn(
        "times", when(is_original, 1).otherwise(_poisson_inverse_cdf(col("luck")))
    )
    n = F.sum(col("times") * col("n"))
    squared_error = F.sum(col("times") * col("squared_error"))
    resamples = weighted.groupBy("resample").agg(
        n.alias("n"), sqrt(try_divide(squared_error, n)).alias("rmse")
    )
    resampled_rmse = when(~is_original, col("rmse"))
    tail_probability = (1 - confidence) / 2
    return resamples.agg(
        null_to_zero(F.max(when(is_original, col("n")))).alias("n_covered"),
        F.max(when(is_original, col("rmse"))).alias("rmse"),
        percentile(resampled_rmse, tail_probability).alias("rmse_low"),
        percentile(resampled_rmse, 1 - tail_probability).alias("rmse_high"),
    )


def _poisson_inverse_cdf(probability: Column) -> Column:
    quantile = when(probability < POISSON_CDF[0], 0)
    for count, threshold in enumerate(POISSON_CDF[1:], 1):
        quantile = quantile.when(probability < threshold, count)
    return quantile.otherwise(len(POISSON_CDF))
