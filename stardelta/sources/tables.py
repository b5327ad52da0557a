"""The rating service's Parquet tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.functions.ratings import is_valid_rating

SCHEMAS = {
    "ratings": "user_id long, movie_id long, rating double, rated_at long",
    "movies": "movie_id long, title string, genres string",
    "viewers": "user_id long, gender string, age_years int, closed_at timestamp",
    "rating_feed": (
        "event_id long, user_id long, movie_id long, change_kind string, rating double, "
        "event_time timestamp, arrived_at timestamp"
    ),
    "score_requests": "request_id long, slate_id long, user_id long, movie_id long, requested_at timestamp",
    "rating_dat_lines": "line_id long, file_name string, line_text string",
    "rating_csv_lines": "line_id long, file_name string, line_text string",
    "movie_dat_lines": "line_id long, line_bytes binary",
    "movie_csv_lines": "line_id long, line_text string",
}


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table with its schema from ``SCHEMAS``. Narrower numeric types are widened; no cleaning is applied."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def read_valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ratings that have both ids and are within the rating scale, without deduplicating."""
    return read_table(spark, tables_dir, "ratings").where(is_valid_rating())
