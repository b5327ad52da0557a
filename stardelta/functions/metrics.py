"""Prediction error metrics. A prediction is null where the model could not produce one.

Some expressions operate on individual ratings, with a ``rating`` column. Others expect one row per
user-movie pair, with the aggregates ``n_ratings``, ``rating_sum`` and ``scatter`` (sum of squared deviations).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, when

REPORTED_DECIMALS = 4


def has_prediction() -> Column:
    """Return true where ``predicted_rating`` is not null."""
    return col("predicted_rating").isNotNull()


def prediction_error(prediction_col: str = "predicted_rating") -> Column:
    """Return the residual: the actual rating minus the prediction."""
    return col("rating") - col(prediction_col)


def rmse(prediction_col: str = "predicted_rating") -> Column:
    """Compute root mean squared error over individual ratings with a prediction; null if there are none."""
    return sqrt(avg(prediction_error(prediction_col) ** 2))


def mae(prediction_col: str = "predicted_rating") -> Column:
    """Compute mean absolute error over individual ratings with a prediction; null if there are none."""
    return avg(F.abs(prediction_error(prediction_col)))


def pair_squared_error(prediction_col: str = "predicted_rating") -> Column:
    """Compute a pair's sum of squared errors: ``scatter`` plus ``n_ratings`` times the squared error of the mean."""
    n_ratings = col("n_ratings")
    return (
        col("scatter")
        + n_ratings * (col("rating_sum") / n_ratings - col(prediction_col)) ** 2
    )


def coverage_and_rmse() -> list[Column]:
    """Aggregate pairs into ``n_test``, ``n_covered`` and ``rmse``. RMSE alone can mislead without coverage."""
    n_covered = F.sum(when(has_prediction(), col("n_ratings")))
    return [
        null_to_zero(F.sum("n_ratings")).alias("n_test"),
        null_to_zero(n_covered).alias("n_covered"),
        sqrt(F.sum(pair_squared_error()) / n_covered).alias("rmse"),
    ]


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, e.g. after an outer join or a sum over no rows."""
    return coalesce(value, lit(0))


def round_metrics(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that rounds the named metrics to ``REPORTED_DECIMALS`` places."""
    return {name: F.round(name, REPORTED_DECIMALS) for name in names}
