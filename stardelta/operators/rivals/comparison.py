"""Evaluation of the deviation model and alternative methods on the same train/test split."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from stardelta.functions.ratings import PAIR_KEYS
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.evaluation.measures import compute_quality_metrics
from stardelta.operators.prediction import predict_pairs
from stardelta.operators.profiles import Profiles
from stardelta.operators.rivals.factors import FactorModel
from stardelta.operators.rivals.item_neighbours import (
    RANKING_DECIMALS,
    predict_item_based,
)
from stardelta.operators.rivals.user_neighbours import predict_user_based
from stardelta.operators.sampling import Holdout
from stardelta.operators.sized import SizedFrame
from stardelta.sources.scratch import (
    scratch_path,
    short_lived_scratch,
    short_lived_shuffles,
    store,
)

# Trains on profiles and returns a ``predicted_rating`` for each pair that it can predict.
Method = Callable[[Profiles, SizedFrame], DataFrame]

DEVIATION_METHOD = "weighted_deviation"
METHODS: Mapping[str, Method] = {
    DEVIATION_METHOD: lambda train, pairs: predict_pairs(
        DeviationModel.from_profiles(train), pairs
    ),
    "user_based": predict_user_based,
    "item_based": predict_item_based,
    "factor_model": lambda train, pairs: FactorModel.fit(train).predict(pairs.rows),
}


def compare_methods(
    holdout: Holdout, methods: Mapping[str, Method] = METHODS, k: int = 10
) -> DataFrame:
    """Return one row of ``compute_quality_metrics`` results per ``method``, even if the test set is empty."""
    pairs = holdout.test.select(*PAIR_KEYS)
    rounded_prediction = F.round("predicted_rating", RANKING_DECIMALS).alias(
        "predicted_rating"
    )

    def run_method(name: str) -> DataFrame:
        """Store a method's predictions and clean up, so only one method has intermediate data on disk at a time."""
        path = scratch_path(pairs.spark, "predictions")
        with short_lived_scratch(pairs.spark), short_lived_shuffles(pairs.spark):
            method_predictions = methods[name](holdout.train, pairs)
            return store(
                method_predictions.select(
                    lit(name).alias("method"), *PAIR_KEYS, rounded_prediction
                ),
                path,
            )

    predictions = map(run_method, methods)
    test = holdout.test.rows.withColumn("method", explode(lit(list(methods))))
    scored = test.join(
        reduce(DataFrame.unionByName, predictions), ["method", *PAIR_KEYS], "left"
    )
    method_names = holdout.test.spark.range(1).select(
        explode(lit(list(methods))).alias("method")
    )
    report = method_names.join(
        compute_quality_metrics(scored, holdout.test.n_movies, [k], by=["method"]),
        "method",
        "left",
    )
    return report.fillna(0, ["n_test", "n_covered", "n_users"])
