"""End-to-end runs of the batch job for each input format.

``keep_dir`` is the results directory. A rerun overwrites the recommendation lists and metrics in it.
"""

from pyspark.sql import DataFrame, SparkSession

from stardelta.jobs import recommend
from stardelta.jobs.recommend import RunSettings
from stardelta.plans.definitions import (
    CSV_RATINGS,
    DAT_MOVIES,
    DAT_RATINGS,
    ERROR_METRICS,
    WITH_HOLDOUT,
    top_n_sql,
    precision_recall_sql,
    with_holdout,
)
from stardelta.sources.archive import restore_folder
from stardelta.sources.scratch import scratch_path
from stardelta.sources.tables import read_table


def _restore_data_folder(spark: SparkSession, tables_dir: str, file_format: str) -> str:
    file_names = [f"ratings.{file_format}", f"movies.{file_format}"]
    return restore_folder(spark, tables_dir, scratch_path(spark, "data"), file_names)


def recommend_job_dat(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Run the full job, including the sweep, on the '::'-delimited exports and return the published recommendations."""
    data_dir = _restore_data_folder(spark, tables_dir, "dat")
    results_dir = keep_dir or scratch_path(spark, "results")
    return recommend.run_on_folder(spark, data_dir, results_dir).lists


RECOMMEND_JOB_DAT_SQL = f"""{with_holdout(DAT_RATINGS)}
SELECT user_id, rank, movie_id, title, genres, predicted_rating
FROM {top_n_sql("train", "matrix")} LEFT JOIN {DAT_MOVIES} USING (movie_id)"""


def recommend_job_csv(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Run the job on the CSV exports, skipping the sweep, and return the evaluation metrics."""
    data_dir = _restore_data_folder(spark, tables_dir, "csv")
    results_dir = keep_dir or scratch_path(spark, "results")
    return recommend.run_on_folder(
        spark, data_dir, results_dir, RunSettings(skip_sweep=True)
    ).metrics


RECOMMEND_JOB_CSV_SQL = f"""{with_holdout(CSV_RATINGS)},
errors AS (SELECT {ERROR_METRICS} FROM scored)
SELECT (SELECT count(*) FROM train) AS train_size, (SELECT n_test FROM errors) AS test_size,
    (SELECT round(rmse, 4) FROM errors) AS rmse,
    round(precision_at_k, 4) AS precision_at_10, round(recall_at_k, 4) AS recall_at_10
FROM {precision_recall_sql("scored", 10)}"""


def recommend_job_restart(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Train and save the matrix, then resume from it in a second run that publishes top-5 recommendations."""
    ratings_df = read_table(spark, tables_dir, "ratings")
    movies_df = read_table(spark, tables_dir, "movies")
    results_dir = keep_dir or scratch_path(spark, "results")
    settings = RunSettings(top_n=5, skip_sweep=True)
    recommend.train(ratings_df, results_dir, settings)
    return recommend.run(ratings_df, movies_df, results_dir, settings).lists


RECOMMEND_JOB_RESTART_SQL = f"""{WITH_HOLDOUT}
SELECT user_id, rank, movie_id, title, genres, predicted_rating
FROM {top_n_sql("train", "matrix", 5)} LEFT JOIN movies USING (movie_id)"""
