"""Deviation model predictions for given user-movie pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, try_divide

from stardelta.functions.metrics import null_to_zero
from stardelta.functions.ratings import PAIR_KEYS, clip
from stardelta.operators.deviation import PREDICTION_SUMS, DeviationModel, deviation
from stardelta.operators.profiles import Profiles, distinct_pairs, mean_rating
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.pair_scoring import (
    Sources,
    top_k_sources,
    sum_over_sources,
)


def predict(model: DeviationModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` and ``support`` to every row, using null and 0 where no prediction is available.

    Ids may be null and pairs may be duplicated; each pair is scored once. For a small batch, only the profiles of
    its users and the cells of its movies are sent to tiles. With a deployed model, most other data is never read.
    """
    pairs = distinct_pairs(df)
    predictions = predict_pairs(
        model.around(pairs.rows).with_profiles(model.profiles.for_users(pairs)), pairs
    )
    scored = lookup_join(df, predictions, PAIR_KEYS, table_rows=pairs.n_rows)
    return scored.select(
        *df.columns, "predicted_rating", null_to_zero("support").alias("support")
    )


def predict_pairs(model: DeviationModel, pairs: SizedFrame) -> DataFrame:
    """Score distinct pairs with non-null ids. Unlike ``predict``, this needs no join back to the input."""
    predicted = _prediction_from_sums(model, "numerator", "support").alias(
        "predicted_rating"
    )
    return _prediction_sums(model, pairs).select(
        *pairs.rows.columns, predicted, col("support").cast("long")
    )


def predict_leave_one_out(model: DeviationModel, pairs: SizedFrame) -> DataFrame:
    """Add each pair's ``predicted_rating`` as if that pair had been left out of training.

    The pairs must include their training ``n_ratings`` and ``rating_sum``. The model is additive,
    so each pair's contribution is subtracted without retraining.
    """
    n_ratings = col("n_ratings")
    squared_counts = model.profiles.rows.groupBy("user_id").agg(
        F.sum(n_ratings**2).alias("user_squares")
    )
    sums = lookup_join(
        _prediction_sums(model, pairs),
        squared_counts,
        "user_id",
        table_rows=model.profiles.n_users,
    )
    # Counts are squared because the user's ratings of other movies enter twice: in the matrix and as prediction weights.
    held_out_weight = col("user_squares") - n_ratings**2
    numerator = col("numerator") - col("rating_sum") * held_out_weight
    support = col("support") - n_ratings * held_out_weight
    return sums.select(
        *pairs.rows.columns,
        _prediction_from_sums(model, numerator, support).alias("predicted_rating"),
    )


def explain_predictions(
    model: DeviationModel, pairs: SizedFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` highest-weighted source movies for each prediction, with the rating each one predicts."""
    top_sources = top_k_sources(
        model.profiles,
        model.matrix,
        pairs,
        k,
        lambda sources: sources["n_ratings"] * sources["cardinality"],
    )
    weight = col("n_ratings") * col("cardinality")
    return top_sources.select(
        *PAIR_KEYS,
        "rank",
        "source_movie_id",
        weight.alias("weight"),
        (weight / col("total_strength")).alias("weight_share"),
        (deviation() + mean_rating()).alias("contribution"),
    )


def predict_with_min_support(
    model: DeviationModel, pairs: SizedFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Add a ``predictions`` array with one entry per threshold, using only cells of at least that cardinality."""

    def compute_terms(sources: Sources) -> dict:
        return {
            f"{name}_{threshold}": term * (sources["cardinality"] >= threshold)
            for name, term in _weighted_terms(sources).items()
            for threshold in thresholds
        }

    names = [
        f"{name}_{threshold}"
        for name in PREDICTION_SUMS
        for threshold in set(thresholds)
    ]
    predictions = (
        _prediction_from_sums(model, f"numerator_{threshold}", f"support_{threshold}")
        for threshold in thresholds
    )
    sums = sum_over_sources(model.profiles, model.matrix, pairs, names, compute_terms)
    return sums.select(*pairs.rows.columns, array(*predictions).alias("predictions"))


def predict_weighted_and_unweighted(
    model: DeviationModel, pairs: SizedFrame
) -> DataFrame:
    """Return ``weighted`` (by cardinality) and ``unweighted`` predictions for pairs with positive support."""

    def compute_terms(sources: Sources) -> dict:
        unweighted_numerator = (
            sources["n_ratings"] * sources["diff_sum"] / sources["cardinality"]
            + sources["rating_sum"]
        )
        return _weighted_terms(sources) | {
            "suggested": unweighted_numerator,
            "n_sources": sources["n_ratings"],
        }

    names = [*PREDICTION_SUMS, "suggested", "n_sources"]
    sums = sum_over_sources(
        model.profiles, model.matrix, pairs.select(*PAIR_KEYS), names, compute_terms
    )
    return sums.where(col("support") > 0).select(
        *PAIR_KEYS,
        _prediction_from_sums(model, "numerator", "support").alias("weighted"),
        _prediction_from_sums(model, "suggested", "n_sources").alias("unweighted"),
    )


def predict_bipolar(
    ratings: DataFrame, profiles: Profiles, pairs: SizedFrame
) -> DataFrame:
    """Return ``bipolar`` Slope One predictions, which use separate deviations for liked and disliked movies.

    A rating counts as liked above the user's mean and disliked below it. ``profiles`` must be built from
    ``ratings``; the individual ratings are needed because repeated ratings of a pair may fall on both sides.
    """
    rating = col("rating")
    user_mean = col("user_mean")
    histogram = ratings.groupBy(*PAIR_KEYS, "rating").agg(
        count("*").alias("n_ratings"), F.sum(rating).alias("rating_sum")
    )
    non_neutral = profiles.annotate(
        histogram, "user_id", mean_rating().alias("user_mean")
    ).where(rating != user_mean)
    with_polarity = non_neutral.withColumn("scenario", (rating > user_mean).cast("int"))
    model = DeviationModel.from_profiles(
        Profiles.from_tallies(with_polarity, n_scenarios=2)
    )
    sums = _prediction_sums(model, pairs.select(*PAIR_KEYS).in_scenarios(2)).groupBy(
        *PAIR_KEYS
    )
    return sums.agg(
        _prediction_from_sums(model, F.sum("numerator"), F.sum("support")).alias(
            "bipolar"
        )
    )


def _prediction_sums(model: DeviationModel, pairs: SizedFrame) -> DataFrame:
    """Add ``numerator`` and ``support`` to each pair; their ratio is the unclipped prediction."""
    return sum_over_sources(
        model.profiles, model.matrix, pairs, list(PREDICTION_SUMS), _weighted_terms
    )


def _weighted_terms(sources: Sources) -> dict:
    return {
        name: sum(
            factor * sources[profile_col] * sources[cell_col]
            for factor, profile_col, cell_col in terms
        )
        for name, terms in PREDICTION_SUMS.items()
    }


def _prediction_from_sums(
    model: DeviationModel, numerator: str | Column, support: str | Column
) -> Column:
    return clip(try_divide(numerator, support), *model.scale)
