"""Shared query inputs: job folders, profiles, holdout splits and models."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.functions.ratings import PAIR_KEYS
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.prediction import predict_pairs
from stardelta.operators.profiles import Profiles
from stardelta.operators.sampling import Holdout
from stardelta.sources import files
from stardelta.sources.scratch import scratch_path
from stardelta.sources.tables import read_valid_ratings


def resolve_job_folder(spark: SparkSession, keep_dir: str | None) -> str:
    """Return the folder for a query's tables: ``keep_dir`` if set, so runs can resume, otherwise a scratch path."""
    return keep_dir or scratch_path(spark, "query")


def resolve_new_job_folder(spark: SparkSession, keep_dir: str | None) -> str:
    """Like ``resolve_job_folder``, but for queries that cannot resume: ``keep_dir`` must not already exist."""
    if keep_dir and files.exists(spark, keep_dir):
        raise FileExistsError(f"{keep_dir} exists already")
    return resolve_job_folder(spark, keep_dir)


def load_all_profiles(spark: SparkSession, tables_dir: str) -> Profiles:
    """Build user profiles from all valid ratings."""
    return Profiles.of(read_valid_ratings(spark, tables_dir))


def load_standard_holdout(spark: SparkSession, tables_dir: str) -> Holdout:
    """Return the standard 80/20 train/test split of the valid ratings."""
    return Holdout.of(read_valid_ratings(spark, tables_dir))


def fit_holdout_model(
    spark: SparkSession, tables_dir: str
) -> tuple[Holdout, DeviationModel]:
    """Return the standard split and a model fitted on its training set."""
    holdout = load_standard_holdout(spark, tables_dir)
    return holdout, DeviationModel.from_profiles(holdout.train)


def score_holdout_pairs(
    spark: SparkSession, tables_dir: str
) -> tuple[Holdout, DataFrame]:
    """Return the standard split and each test user-movie pair with its prediction (null if unavailable)."""
    holdout, model = fit_holdout_model(spark, tables_dir)
    return holdout, predict_pairs(model, holdout.test)


def score_holdout_ratings(
    spark: SparkSession, tables_dir: str
) -> tuple[Holdout, DataFrame]:
    """Return the standard split and each individual test rating with its prediction (null if unavailable)."""
    holdout, model = fit_holdout_model(spark, tables_dir)
    return holdout, holdout.ratings_beside(
        predict_pairs(model, holdout.test.select(*PAIR_KEYS))
    )


def fit_full_model(spark: SparkSession, tables_dir: str) -> DeviationModel:
    """Fit a model on all valid ratings for one-off use."""
    return DeviationModel.from_profiles(load_all_profiles(spark, tables_dir))


def load_or_train_serving_model(
    spark: SparkSession, tables_dir: str, job_dir: str
) -> DeviationModel:
    """Load the serving model under ``job_dir``, training it on all valid ratings if it does not exist."""
    return DeviationModel.deploy(
        read_valid_ratings(spark, tables_dir), f"{job_dir}/model"
    )
