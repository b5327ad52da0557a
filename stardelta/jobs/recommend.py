"""Batch recommendation job: split, train, evaluate, and publish per-user recommendations and metrics.

Writes ``top_n_recommendations.csv`` and ``metrics.json`` to the results directory. The split and the
matrix are checkpointed under ``stages/`` so that an interrupted run can resume.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, when

from stardelta.functions.metrics import round_metrics
from stardelta.functions.ratings import is_valid_rating
from stardelta.jobs.stages import StageResult, StageCache, fingerprint
from stardelta.operators.catalogue import recommend
from stardelta.operators.deviation import DeviationModel, deviation_cells
from stardelta.operators.evaluation.experiments import sweep_profiles
from stardelta.operators.evaluation.measures import compute_quality_metrics
from stardelta.operators.prediction import predict_pairs
from stardelta.operators.profiles import Profiles, aggregate_ratings_for_evaluation
from stardelta.operators.recommendation import with_titles
from stardelta.operators.sampling import (
    SEED,
    TRAIN_SHARE,
    Holdout,
    with_split_label,
    sample_bucket,
)
from stardelta.sources import files
from stardelta.sources.folder import load_folder, load_lines
from stardelta.sources.results import publish_recommendations
from stardelta.sources.scratch import store
from stardelta.sources.text import RATINGS

METRICS_NAME = "metrics.json"
QUALITY_MEASURES = ("rmse", "precision_at_10", "recall_at_10")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Settings for the top-N size, scalability sweep, train/test split, logged sample user and CSV column mapping."""

    top_n: int = 10
    skip_sweep: bool = False
    train_share: float = TRAIN_SHARE
    seed: int = SEED
    sample_user: int = 1
    by_headings: bool = False

    def __post_init__(self):
        if self.top_n < 1:
            raise ValueError(f"Lists need a length of at least 1, got {self.top_n}")
        if not 0 < self.train_share <= 1:
            raise ValueError(
                f"The share to train on must be above 0 and at most 1, got {self.train_share}"
            )


@dataclass(frozen=True)
class TrainingArtifacts:
    """Training outputs: the checkpointed stages, and the holdout split and model built from them."""

    split: StageResult
    profiles: StageResult
    matrix: StageResult
    holdout: Holdout
    model: DeviationModel


@dataclass(frozen=True)
class RunResult:
    """The published recommendation ``lists`` and a single-row ``metrics`` DataFrame."""

    lists: DataFrame
    metrics: DataFrame


def run_on_folder(
    spark: SparkSession,
    data_dir: str,
    results_dir: str,
    settings: RunSettings = RunSettings(),
) -> RunResult:
    """Run the full job on a directory of text exports.

    Raises:
        FileNotFoundError: before any work is done, if the ratings or the movies are missing.
    """
    ratings, movies = load_folder(spark, data_dir, settings.by_headings)
    # Fingerprint the raw lines: they identify the ratings equally well and avoid a parsing pass.
    input_fingerprint = fingerprint(load_lines(spark, data_dir, RATINGS)) | {
        "by_headings": settings.by_headings
    }
    return _publish(
        train(ratings, results_dir, settings, input_fingerprint),
        movies,
        results_dir,
        settings,
    )


def run(
    ratings: DataFrame,
    movies: DataFrame,
    results_dir: str,
    settings: RunSettings = RunSettings(),
) -> RunResult:
    """Run the full job on raw ratings and a catalogue, overwriting previous results in ``results_dir``."""
    return _publish(
        train(ratings, results_dir, settings), movies, results_dir, settings
    )


def train(
    ratings: DataFrame,
    results_dir: str,
    settings: RunSettings = RunSettings(),
    input_fingerprint: dict | None = None,
) -> TrainingArtifacts:
    """Build and checkpoint the split and the matrix, reusing them if the ratings and split settings are unchanged.

    Input changes are detected with ``input_fingerprint``, which defaults to the fingerprint of ``ratings``.
    """
    valid_ratings = ratings.where(is_valid_rating())
    input_fingerprint = input_fingerprint or fingerprint(ratings)
    cache_key = {
        "input": input_fingerprint,
        "train_share": settings.train_share,
        "seed": settings.seed,
    }
    cache = StageCache(ratings.sparkSession, f"{results_dir}/stages", cache_key)
    split = cache.get(
        "split",
        lambda: with_split_label(valid_ratings, settings.train_share, settings.seed),
    )
    log.info(
        "Read %d rows, of which %d are valid ratings",
        input_fingerprint["n_rows"],
        split.table.n_rows,
    )
    pairs = aggregate_ratings_for_evaluation(
        split.table.rows, every(col("side") == "train").alias("side")
    )
    labels = {
        "side": when(col("side"), "train").otherwise("test"),
        "sample_bucket": sample_bucket(settings.seed),
    }
    profiles = cache.get("profiles", lambda: pairs.withColumns(labels), Profiles)
    holdout = Holdout.divide(profiles.table, split.table.rows, col("side") == "train")
    matrix = cache.get("matrix", lambda: deviation_cells(holdout.train))
    log.info(
        "%s the matrix of %d movie pairs",
        "Reused" if matrix.reused else "Built",
        matrix.table.n_rows,
    )
    return TrainingArtifacts(
        split,
        profiles,
        matrix,
        holdout,
        DeviationModel.from_cells(holdout.train, matrix.table),
    )


def _publish(
    artifacts: TrainingArtifacts,
    movies: DataFrame,
    results_dir: str,
    settings: RunSettings,
) -> RunResult:
    metrics = store(_evaluate(artifacts))
    metric_values = metrics.first().asDict()
    log.info("Measured %s", metric_values)

    recommendations = store(
        with_titles(recommend(artifacts.model, settings.top_n), movies)
    )
    publish_recommendations(recommendations, results_dir)

    timings = (
        [] if settings.skip_sweep else sweep_profiles(artifacts.profiles.table).timings
    )
    metric_values |= {
        "deviation_time_s": round(artifacts.matrix.seconds, 2),
        "scalability": timings,
    }
    files.write_json(
        movies.sparkSession, f"{results_dir}/{METRICS_NAME}", metric_values
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Published lists to %s with titles from %d catalogue rows",
            results_dir,
            movies.count(),
        )
        _log_sample_recommendations(recommendations, settings)
    return RunResult(recommendations, metrics)


def _evaluate(artifacts: TrainingArtifacts) -> DataFrame:
    quality = compute_quality_metrics(
        predict_pairs(artifacts.model, artifacts.holdout.test),
        artifacts.holdout.test.n_movies,
    )
    train_size = (artifacts.split.table.n_rows - col("n_test")).alias("train_size")
    metrics = quality.select(
        train_size, col("n_test").alias("test_size"), *QUALITY_MEASURES
    )
    return metrics.withColumns(round_metrics(*QUALITY_MEASURES))


def _log_sample_recommendations(
    recommendations: DataFrame, settings: RunSettings
) -> None:
    for row in (
        recommendations.where(col("user_id") == settings.sample_user)
        .orderBy("rank")
        .toLocalIterator()
    ):
        title = row.title or f"movie {row.movie_id}"
        log.info(
            "User %d, rank %d: %s (%.2f)",
            row.user_id,
            row.rank,
            title,
            row.predicted_rating,
        )
