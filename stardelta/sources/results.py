"""Publish recommendations as CSV that spreadsheets and other services can read."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stardelta.sources import files
from stardelta.sources.scratch import unique_name
from stardelta.sources.text import CSV_DIALECT

RECOMMENDATIONS_FILE_NAME = "top_n_recommendations.csv"
RECOMMENDATIONS_SCHEMA = "user_id long, rank int, movie_id long, title string, genres string, predicted_rating double"


def publish_recommendations(recommendations_df: DataFrame, results_dir: str) -> None:
    """Publish recommendations ordered by user and rank, with a header in every part file.

    Part files cover consecutive user ranges and are written in parallel to a staging path. They replace
    the published version only once the write completes; the old version is archived under ``previous/``.
    """
    spark = recommendations_df.sparkSession
    published_path = f"{results_dir}/{RECOMMENDATIONS_FILE_NAME}"
    staging_path = f"{results_dir}/{unique_name('draft')}"
    recommendations_df.orderBy("user_id", "rank").write.options(**CSV_DIALECT).csv(
        staging_path, header=True
    )
    if files.exists(spark, published_path):
        archive_name = unique_name(datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ"))
        files.move(spark, published_path, f"{results_dir}/previous/{archive_name}")
    files.move(spark, staging_path, published_path)


def read_published_recommendations(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read the latest published recommendations, preserving titles exactly."""
    # A null marker that never occurs in the data keeps a quoted empty title distinct from a null one.
    reader = spark.read.schema(RECOMMENDATIONS_SCHEMA).options(
        **CSV_DIALECT, nullValue="\0"
    )
    return reader.csv(
        f"{results_dir}/{RECOMMENDATIONS_FILE_NAME}", header=True, multiLine=True
    )
