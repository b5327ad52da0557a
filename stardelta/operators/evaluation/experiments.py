"""Experiments that train the deviation model several times.

All models in an experiment run as scenarios of one Spark job, so the ratings are read once and the
cluster stays fully utilised. Only the scalability sweep runs its builds sequentially, because it times them.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from stardelta.functions.hashing import N_HASH_BUCKETS, bucket_threshold
from stardelta.functions.metrics import coverage_and_rmse, null_to_zero
from stardelta.functions.ratings import PAIR_KEYS
from stardelta.operators.deviation import DeviationModel, deviation, deviation_cells
from stardelta.operators.prediction import (
    predict_leave_one_out,
    predict_pairs,
    predict_with_min_support,
)
from stardelta.operators.profiles import (
    Profiles,
    aggregate_ratings,
    aggregate_ratings_for_evaluation,
)
from stardelta.operators.relational import (
    replicate_rows,
    repartition_by_row_count,
    top_per_group,
)
from stardelta.operators.sampling import (
    SEED,
    TRAIN_SHARE,
    Holdout,
    bucketed_profiles,
    with_split_label,
    sample_bucket,
)
from stardelta.operators.sized import SizedFrame
from stardelta.sources.scratch import store

FRACTIONS = (0.25, 0.5, 0.75, 1.0)

log = logging.getLogger(__name__)


def _per_scenario(values: Sequence) -> Column:
    """Look up the element of ``values`` at each row's scenario index."""
    return get(lit(list(values)), "scenario")


def _count_training_ratings(
    train: Profiles, output_column: str = "n_train"
) -> DataFrame:
    """Count the training ratings in each scenario."""
    return train.rows.groupBy("scenario").agg(F.sum("n_ratings").alias(output_column))


def _evaluate_scenarios(model: DeviationModel, test: SizedFrame) -> DataFrame:
    """Compute coverage and RMSE for each scenario's model on its own test pairs."""
    return predict_pairs(model, test).groupBy("scenario").agg(*coverage_and_rmse())


def _build_report(
    label_column: str, labels: Sequence, *metric_dfs: DataFrame
) -> DataFrame:
    """Join metrics into one labelled row per scenario, including empty scenarios. Missing counts become 0."""
    scenario_ids = metric_dfs[0].sparkSession.range(len(labels), numPartitions=1)
    report = scenario_ids.select(col("id").cast("int").alias("scenario"))
    for metric_df in metric_dfs:
        report = report.join(metric_df, "scenario", "left")
    counts = {
        column: null_to_zero(column)
        for column, dtype in report.dtypes
        if dtype == "bigint"
    }
    return report.withColumns(
        counts | {"scenario": _per_scenario(labels)}
    ).withColumnRenamed("scenario", label_column)


def cross_validate(ratings: DataFrame, n_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Run k-fold cross-validation, testing each rating exactly once with a model trained on the other folds."""
    fold = floor(col("bucket") * n_folds / N_HASH_BUCKETS).cast("int")
    profiles = bucketed_profiles(ratings, seed).in_scenarios(n_folds)
    train = profiles.where(col("scenario") != fold)
    test = profiles.where(col("scenario") == fold)
    return _build_report(
        "fold",
        range(n_folds),
        _count_training_ratings(train),
        _evaluate_scenarios(DeviationModel.from_profiles(train), test),
    )


def leave_one_out(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute leave-one-out RMSE and coverage over user-movie pairs from a single training run."""
    profiles = Profiles.store(aggregate_ratings_for_evaluation(ratings))
    return (
        predict_leave_one_out(DeviationModel.from_profiles(profiles), profiles)
        .groupBy(*by)
        .agg(*coverage_and_rmse())
    )


def measure_learning_curve(
    ratings: DataFrame,
    fractions: Sequence[float] = FRACTIONS,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Compute RMSE and coverage on a fixed test set for models trained on nested fractions of the training set."""
    holdout = Holdout.of(ratings, train_share, seed)
    n_scenarios = len(fractions)
    bucket_limit = _per_scenario(
        [bucket_threshold(train_share * fraction) for fraction in fractions]
    )
    train = holdout.train.in_scenarios(n_scenarios).where(col("bucket") < bucket_limit)
    metrics = _evaluate_scenarios(
        DeviationModel.from_profiles(train), holdout.test.in_scenarios(n_scenarios)
    )
    return _build_report("fraction", fractions, _count_training_ratings(train), metrics)


def backtest(ratings: DataFrame, boundaries: Sequence[date]) -> DataFrame:
    """For each period between consecutive boundaries (UTC), train on all earlier ratings and test on the period."""
    timestamps = [
        int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp())
        for day in boundaries
    ]
    n_periods = len(timestamps) - 1
    # Ratings before the first period get index -1 and are only used for training.
    period = (
        sum((col("rated_at") >= timestamp).cast("int") for timestamp in timestamps) - 1
    )
    period_ratings = ratings.where(
        col("rated_at").between(1, timestamps[-1] - 1)
    ).withColumn("scenario", period)
    period_pairs = SizedFrame.store(
        aggregate_ratings_for_evaluation(period_ratings), n_periods
    )
    aggregates = repartition_by_row_count(
        period_pairs.rows, n_periods * period_pairs.rows.count(), *PAIR_KEYS
    )
    history = replicate_rows(
        aggregates.withColumnRenamed("scenario", "period"), "scenario", n_periods
    ).where("period < scenario")
    train = Profiles.from_tallies(history, n_periods)
    metrics = _evaluate_scenarios(
        DeviationModel.from_profiles(train), period_pairs.where(col("scenario") >= 0)
    )
    return _build_report(
        "period_start", boundaries[:-1], _count_training_ratings(train), metrics
    )


def compare_min_support(holdout: Holdout, thresholds: Sequence[int]) -> DataFrame:
    """Compare model size, coverage and RMSE across minimum cardinality thresholds, reusing a single matrix."""
    model = DeviationModel.from_profiles(holdout.train, reused=True)
    n_scenarios = len(thresholds)
    retained_cells = replicate_rows(model.matrix.half(), "scenario", n_scenarios).where(
        col("cardinality") >= _per_scenario(thresholds)
    )
    cell_counts = retained_cells.groupBy("scenario").agg(
        (2 * count("*")).alias("n_cells")
    )
    predictions = posexplode("predictions").alias("scenario", "predicted_rating")
    scored = predict_with_min_support(model, holdout.test, thresholds).select(
        "*", predictions
    )
    return _build_report(
        "min_cardinality",
        thresholds,
        cell_counts,
        scored.groupBy("scenario").agg(*coverage_and_rmse()),
    )


def compare_history_caps(holdout: Holdout, caps: Sequence[int]) -> DataFrame:
    """Compare co-rating pair counts and RMSE when the matrix uses only each user's latest ratings, up to each cap.

    Predictions still use the full profiles.
    """
    n_scenarios = len(caps)
    newest_first = [desc_nulls_last("rated_at"), "movie_id", desc("rating")]
    recent = top_per_group(holdout.train_ratings, ["user_id"], newest_first, max(caps))
    recent = repartition_by_row_count(
        recent.select(*PAIR_KEYS, "rating", "rank"),
        n_scenarios * holdout.train.n_rows,
        *PAIR_KEYS,
    )
    capped_profiles = Profiles.of(
        replicate_rows(recent, "scenario", n_scenarios).where(
            col("rank") <= _per_scenario(caps)
        ),
        n_scenarios,
    )
    model = DeviationModel.from_profiles(capped_profiles, reused=True)
    pair_counts = (
        model.matrix.half()
        .groupBy("scenario")
        .agg((2 * F.sum("cardinality")).alias("n_pairs"))
    )
    metrics = _evaluate_scenarios(
        model.with_profiles(holdout.train.in_scenarios(n_scenarios)),
        holdout.test.in_scenarios(n_scenarios),
    )
    return _build_report(
        "max_history",
        caps,
        _count_training_ratings(capped_profiles, "n_kept"),
        pair_counts,
        metrics,
    )


@dataclass(frozen=True)
class SweepResult:
    """``sizes`` holds rating, cell and pair counts per fraction; ``timings`` holds JSON-serialisable build times in seconds."""

    sizes: DataFrame
    timings: list[dict]


def sweep_fractions(
    ratings: DataFrame,
    fractions: Sequence[float] = FRACTIONS,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> SweepResult:
    """Build the matrix on the training split of increasingly large samples, timing each complete build."""
    pairs = with_split_label(aggregate_ratings(ratings), train_share, seed).withColumn(
        "sample_bucket", sample_bucket(seed)
    )
    return sweep_profiles(Profiles.store(pairs), fractions)


def sweep_profiles(
    profiles: Profiles, fractions: Sequence[float] = FRACTIONS
) -> SweepResult:
    """Like ``sweep_fractions``, but for stored profiles that already have ``side`` and ``sample_bucket`` columns."""
    is_train = col("side") == "train"
    sample_filters = [
        col("sample_bucket") < bucket_threshold(fraction) for fraction in fractions
    ]
    all_sizes = profiles.rows.agg(
        *(_sample_sizes(is_sampled, is_train) for is_sampled in sample_filters)
    ).first()
    summaries, timings = [], []
    for fraction, is_sampled, sizes in zip(fractions, sample_filters, all_sizes):
        train = replace(
            profiles.where(is_sampled & is_train), n_rows=sizes.n_train_pairs
        )
        summary = deviation_cells(train).agg(
            lit(float(fraction)).alias("fraction"),
            *(
                lit(sizes[name]).cast("long").alias(name)
                for name in ("n_ratings", "n_train")
            ),
            (2 * count("*")).alias("n_cells"),
            (2 * null_to_zero(F.sum("cardinality"))).alias("n_pairs"),
            avg(F.abs(deviation())).alias("mean_abs_deviation"),
        )
        start_time = time.perf_counter()
        summaries.append(store(summary))
        elapsed_seconds = round(time.perf_counter() - start_time, 2)
        log.info(
            "Built the matrix of %.0f%% (%d ratings) in %.2f s",
            100 * fraction,
            sizes.n_ratings,
            elapsed_seconds,
        )
        timings.append(
            {
                "fraction": fraction,
                "n_ratings": sizes.n_ratings,
                "deviation_time_s": elapsed_seconds,
            }
        )
    return SweepResult(reduce(DataFrame.unionByName, summaries), timings)


def _sample_sizes(is_sampled: Column, is_train: Column) -> Column:
    def count_ratings_if(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("n_ratings"))))

    return struct(
        count_ratings_if(is_sampled).alias("n_ratings"),
        count_ratings_if(is_sampled & is_train).alias("n_train"),
        count_if(is_sampled & is_train).alias("n_train_pairs"),
    )
