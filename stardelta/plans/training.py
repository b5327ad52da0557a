"""Jobs that train the deviation matrix and derive reports and exports from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from stardelta.operators.deviation import DeviationModel
from stardelta.operators.evaluation.experiments import FRACTIONS, sweep_fractions
from stardelta.operators.insights import matrix_reports
from stardelta.operators.sampling import split
from stardelta.plans.definitions import (
    WITH_ALL_RATINGS,
    WITH_HOLDOUT,
    bucket_sql,
    matrix_sql,
)
from stardelta.plans.inputs import fit_full_model, resolve_new_job_folder
from stardelta.sources import files
from stardelta.sources.scratch import scratch_path
from stardelta.sources.tables import read_valid_ratings
from stardelta.sources.versioned import VersionedTable

DRIFT_TURNING_POINT = int(datetime(2023, 1, 1, tzinfo=UTC).timestamp())


def deviation_matrix(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Fit on the training set and return the deviation of every co-rated movie pair, in both directions.

    Downstream jobs can load the saved model with ``DeviationModel.load(spark, keep_dir)``.
    """
    train_df, _ = split(read_valid_ratings(spark, tables_dir))
    return DeviationModel.fit(
        train_df, resolve_new_job_folder(spark, keep_dir)
    ).deviations()


DEVIATION_MATRIX_SQL = (
    f"{WITH_HOLDOUT} SELECT movie_i, movie_j, deviation, cardinality FROM matrix"
)


def scalability_sweep(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Measure how pair and matrix cell counts grow with the fraction of ratings sampled.

    Build times are written to ``scalability.json`` in ``keep_dir``. A rerun overwrites the file.
    """
    sweep = sweep_fractions(read_valid_ratings(spark, tables_dir))
    files.write_json(
        spark,
        f"{keep_dir or scratch_path(spark, 'results')}/scalability.json",
        sweep.timings,
    )
    return sweep.sizes


SCALABILITY_SWEEP_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    f"""
SELECT {fraction}::DOUBLE AS fraction, (SELECT count(*) FROM valid WHERE {sample_filter}) AS n_ratings,
    (SELECT count(*) FROM train WHERE {sample_filter}) AS n_train, count(*) AS n_cells,
    coalesce(sum(cardinality), 0)::BIGINT AS n_pairs, avg(abs(deviation)) AS mean_abs_deviation
FROM {matrix_sql(f"(SELECT * FROM train WHERE {sample_filter})")}"""
    for fraction in FRACTIONS
    for sample_filter in [f"{bucket_sql('sample42')} < 10000 * {fraction}"]
)


def pruned_model_export(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Export each movie's 50 highest-support deviations as one record, then read back and return the cells.

    A rerun replaces the export in ``keep_dir`` atomically, so readers never see a partial export.
    """
    export_table = VersionedTable(
        spark,
        keep_dir or scratch_path(spark, "serving-model"),
        matrix_reports.SERVING_SCHEMA,
    )
    export_table.replace(
        matrix_reports.build_serving_records(fit_full_model(spark, tables_dir))
    )
    return export_table.read().select("movie_i", inline("neighbours"))


PRUNED_MODEL_EXPORT_SQL = f"""{WITH_ALL_RATINGS}
SELECT movie_i, row_number() OVER (PARTITION BY movie_i ORDER BY cardinality DESC, movie_j)::INT AS rank,
    movie_j, deviation, cardinality
FROM matrix QUALIFY rank <= 50"""


def deviation_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the drift in each movie's deviations between ratings before and after the start of 2023."""
    return matrix_reports.measure_drift(
        read_valid_ratings(spark, tables_dir), DRIFT_TURNING_POINT
    )


DEVIATION_DRIFT_SQL = f"""{WITH_ALL_RATINGS},
early AS (SELECT * FROM valid WHERE rated_at > 0 AND rated_at < {DRIFT_TURNING_POINT}),
late AS (SELECT * FROM valid WHERE rated_at >= {DRIFT_TURNING_POINT}),
shifts AS (
    SELECT movie_i, least(e.cardinality, l.cardinality) AS weight, l.deviation - e.deviation AS shift
    FROM {matrix_sql("early")} e JOIN {matrix_sql("late")} l USING (movie_i, movie_j))
SELECT movie_i AS movie_id, count(*) AS n_cells, sum(weight)::BIGINT AS total_weight,
    sqrt(sum(weight * shift * shift) / sum(weight)) AS rms_shift,
    count(*) FILTER (shift > 0) AS n_risen, count(*) FILTER (shift < 0) AS n_fallen
FROM shifts GROUP BY 1"""


def movie_scores_from_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a score per movie that, unlike its mean rating, is corrected for user rating bias."""
    return matrix_reports.score_movies(
        DeviationModel.fit(read_valid_ratings(spark, tables_dir))
    )


_SCORE_STEPS = ",".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT own.movie_id, sum(cardinality)::BIGINT AS support, own.mean_rating,
        own.score / 2 + sum(cardinality * (deviation + other.score)) / sum(cardinality) / 2 AS score
    FROM matrix JOIN scores_{step} own ON own.movie_id = movie_i JOIN scores_{step} other ON other.movie_id = movie_j
    GROUP BY own.movie_id, own.mean_rating, own.score)""" for step in range(20))
MOVIE_SCORES_FROM_DEVIATIONS_SQL = f"""{WITH_ALL_RATINGS},
scores_0 AS (SELECT movie_id, avg(rating) AS mean_rating, avg(rating) AS score FROM valid GROUP BY 1), {_SCORE_STEPS}
SELECT * FROM scores_20"""
