"""Compare models with different coverage on the test ratings they can all predict."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    forall,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from stardelta.functions.metrics import round_metrics, null_to_zero, pair_squared_error
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.prediction import predict_pairs
from stardelta.operators.profiles import aggregate_ratings_for_evaluation
from stardelta.operators.sized import SizedFrame


def compare_on_common_ratings(
    models: Mapping[str, DeviationModel], test: DataFrame
) -> DataFrame:
    """Return one row per ``model`` with ``n_train``, ``n_test``, ``n_covered``, ``n_common`` and ``rmse``.

    RMSE is computed over the ``n_common`` test ratings that every model predicts, so that no model is
    penalised for covering harder cases than the others.
    """
    pairs = SizedFrame.store(aggregate_ratings_for_evaluation(test))
    prediction_columns = [f"prediction_{i}" for i in range(len(models))]
    for model, prediction_column in zip(models.values(), prediction_columns):
        scored = predict_pairs(model, pairs).drop("support")
        pairs = SizedFrame.store(
            scored.withColumnRenamed("predicted_rating", prediction_column)
        )
    is_common = forall(array(*prediction_columns), lambda value: value.isNotNull())

    def count_ratings_if(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("n_ratings"))))

    def build_metrics(model_name: str, prediction_column: str) -> Column:
        squared_error = F.sum(when(is_common, pair_squared_error(prediction_column)))
        return struct(
            lit(model_name).alias("model"),
            lit(models[model_name].profiles.totals().first().n_ratings or 0)
            .cast("long")
            .alias("n_train"),
            null_to_zero(F.sum("n_ratings")).alias("n_test"),
            count_ratings_if(col(prediction_column).isNotNull()).alias("n_covered"),
            count_ratings_if(is_common).alias("n_common"),
            sqrt(try_divide(squared_error, count_ratings_if(is_common))).alias("rmse"),
        )

    report = pairs.rows.agg(
        array(*map(build_metrics, models, prediction_columns)).alias("rows")
    ).select(inline("rows"))
    return report.withColumns(round_metrics("rmse"))
