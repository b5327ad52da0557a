"""Experiments that compare error and coverage across training configurations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stardelta.operators.evaluation import experiments
from stardelta.plans.definitions import (
    ERROR_METRICS,
    WITH_ALL_RATINGS,
    WITH_HOLDOUT,
    bucket_sql,
    clip_sql,
    matrix_sql,
    scored_sql,
)
from stardelta.plans.inputs import load_standard_holdout
from stardelta.sources.tables import read_valid_ratings

QUARTER_BOUNDARIES = (
    date(2023, 1, 1),
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 1, 1),
)
MIN_CARDINALITIES = (1, 2, 5, 10, 20, 50)
HISTORY_CAPS = (20, 100, 500)


def _trial_sql(label: str, train_filter: str, test_filter: str) -> str:
    """Build SQL that trains and evaluates a model on filtered subsets of the valid ratings, returning one row."""
    train_sql = f"(SELECT * FROM valid WHERE {train_filter})"
    test_sql = f"(SELECT * FROM valid WHERE {test_filter})"
    return f"""
SELECT {label}, (SELECT count(*) FROM {train_sql}) AS n_train, {ERROR_METRICS} FROM {scored_sql(test_sql, train_sql, matrix_sql(train_sql))}"""


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the error per fold to show the variance between splits."""
    return experiments.cross_validate(read_valid_ratings(spark, tables_dir))


CROSS_VALIDATION_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    _trial_sql(
        f"{fold} AS fold",
        f"{bucket_sql()} // 2000 <> {fold}",
        f"{bucket_sql()} // 2000 = {fold}",
    )
    for fold in range(5)
)


def leave_one_out_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute leave-one-out error per user to help identify erratic or shared accounts."""
    return experiments.leave_one_out(
        read_valid_ratings(spark, tables_dir), by=["user_id"]
    )


LEAVE_ONE_OUT_BY_USER_SQL = f"""{WITH_ALL_RATINGS},
own AS (
    SELECT user_id, a.movie_id AS movie_i, b.movie_id AS movie_j, sum(a.rating - b.rating) AS own_sum, count(*) AS own_n
    FROM valid a JOIN valid b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL),
left_out AS (
    SELECT own.user_id, movie_i AS movie_id,
        sum(diff_sum - own_sum + r.rating * (cardinality - own_n)) / nullif(sum(cardinality - own_n), 0) AS unclipped,
        {clip_sql("unclipped")} AS predicted_rating
    FROM own JOIN matrix USING (movie_i, movie_j) JOIN valid r ON r.user_id = own.user_id AND r.movie_id = movie_j
    GROUP BY 1, 2)
SELECT user_id, {ERROR_METRICS} FROM valid LEFT JOIN left_out USING (user_id, movie_id) GROUP BY 1"""


def temporal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest quarterly retraining over 2023, training only on ratings from before each quarter."""
    metrics_df = experiments.backtest(
        read_valid_ratings(spark, tables_dir), QUARTER_BOUNDARIES
    )
    return metrics_df.withColumnRenamed("period_start", "quarter_start")


TEMPORAL_BACKTEST_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    _trial_sql(
        f"DATE '{start}' AS quarter_start",
        f"rated_at > 0 AND rated_at < epoch(DATE '{start}')",
        f"rated_at >= epoch(DATE '{start}') AND rated_at < epoch(DATE '{end}')",
    )
    for start, end in zip(QUARTER_BOUNDARIES, QUARTER_BOUNDARIES[1:])
)


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error and coverage on a fixed test set for increasing training set sizes."""
    return experiments.measure_learning_curve(read_valid_ratings(spark, tables_dir))


LEARNING_CURVE_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    _trial_sql(
        f"{fraction}::DOUBLE AS fraction",
        f"{bucket_sql()} < 8000 * {fraction}",
        f"{bucket_sql()} >= 8000",
    )
    for fraction in experiments.FRACTIONS
)


def min_support_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare model size, coverage and error across minimum support thresholds for matrix cells."""
    return experiments.compare_min_support(
        load_standard_holdout(spark, tables_dir), MIN_CARDINALITIES
    )


MIN_SUPPORT_TUNING_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    f"""
SELECT {threshold} AS min_cardinality, (SELECT count(*) FROM {pruned_matrix_sql}) AS n_cells, {ERROR_METRICS}
FROM {scored_sql("test", "train", pruned_matrix_sql)}"""
    for threshold in MIN_CARDINALITIES
    for pruned_matrix_sql in [
        f"(SELECT * FROM matrix WHERE cardinality >= {threshold})"
    ]
)


def history_cap_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare pair counts and error when the matrix is built from only each user's latest N ratings."""
    return experiments.compare_history_caps(
        load_standard_holdout(spark, tables_dir), HISTORY_CAPS
    )


_RECENCY = "row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id, rating DESC)"
HISTORY_CAP_TRADEOFF_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    f"""
SELECT {cap} AS max_history, (SELECT count(*) FROM {capped_train_sql}) AS n_kept,
    (SELECT coalesce(sum(cardinality), 0)::BIGINT FROM {matrix_sql(capped_train_sql)}) AS n_pairs, {ERROR_METRICS}
FROM {scored_sql("test", "train", matrix_sql(capped_train_sql))}"""
    for cap in HISTORY_CAPS
    for capped_train_sql in [f"(SELECT * FROM train QUALIFY {_RECENCY} <= {cap})"]
)
