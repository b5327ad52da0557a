"""Queries that load text exports. The raw lines are archived in tables, so the files are restored first."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.jobs.ingest import RatingIngestor
from stardelta.plans.definitions import CSV_MOVIES, CSV_RATINGS, DAT_MOVIES, DAT_RATINGS
from stardelta.sources.archive import restore_folder
from stardelta.sources.folder import describe_folders, load_dataset
from stardelta.sources.scratch import scratch_path
from stardelta.sources.tables import read_table
from stardelta.sources.text import FILE_FORMATS, MOVIES, RATINGS, Layout

FOLDER_CONTENTS = {
    "both": ["ratings.dat", "ratings.csv", "movies.dat", "movies.csv"],
    "mixed": ["ratings.csv", "movies.dat", "movies.csv"],
    "ratings_only": ["ratings.dat"],
    "movies_only": ["movies.csv"],
}


def _restore_and_load(
    spark: SparkSession, tables_dir: str, layout: Layout, file_format: str
) -> DataFrame:
    data_dir = restore_folder(
        spark, tables_dir, scratch_path(spark, "data"), [f"{layout.name}.{file_format}"]
    )
    return load_dataset(spark, data_dir, layout)


def load_ratings_dat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each line of the '::'-delimited rating files into a typed row, with nulls for malformed fields."""
    return _restore_and_load(spark, tables_dir, RATINGS, "dat")


LOAD_RATINGS_DAT_SQL = f"SELECT user_id, movie_id, rating, rated_at FROM {DAT_RATINGS}"


def load_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load user ID, movie ID and rating from the CSV rating files, with nulls for malformed fields."""
    return _restore_and_load(spark, tables_dir, RATINGS, "csv").drop("rated_at")


LOAD_RATINGS_CSV_SQL = (
    f"SELECT user_id, movie_id, rating FROM {CSV_RATINGS} WHERE NOT skipped"
)


def load_movies_dat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load movie ID, title and genres from the Latin-1 catalogue file, preserving accented characters."""
    return _restore_and_load(spark, tables_dir, MOVIES, "dat")


LOAD_MOVIES_DAT_SQL = f"SELECT * FROM {DAT_MOVIES}"


def load_movies_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load movie ID, title and genres from the CSV catalogue, unquoting fields but otherwise preserving the text."""
    return _restore_and_load(spark, tables_dir, MOVIES, "csv")


LOAD_MOVIES_CSV_SQL = f"SELECT movie_id, title, genres FROM {CSV_MOVIES}"


def load_data_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the selected file format and record count per dataset for complete and incomplete data folders."""
    root_dir = scratch_path(spark, "data")
    data_dirs = {name: f"{root_dir}/{name}" for name in FOLDER_CONTENTS}
    for name, file_names in FOLDER_CONTENTS.items():
        restore_folder(spark, tables_dir, data_dirs[name], file_names)
    return describe_folders(spark, data_dirs)


LOAD_DATA_FOLDER_SQL = f"""
SELECT 'both' AS folder, 'ratings' AS dataset, 'dat' AS file_format, count(*) AS n_rows FROM rating_dat_lines
UNION ALL SELECT 'both', 'movies', 'dat', count(*) FROM movie_dat_lines
UNION ALL SELECT 'mixed', 'ratings', 'csv', count(*) FROM ({LOAD_RATINGS_CSV_SQL})
UNION ALL SELECT 'mixed', 'movies', 'dat', count(*) FROM movie_dat_lines
UNION ALL SELECT 'ratings_only', 'ratings', 'dat', count(*) FROM rating_dat_lines
UNION ALL SELECT 'ratings_only', 'movies', 'missing', NULL
UNION ALL SELECT 'movies_only', 'ratings', 'missing', NULL
UNION ALL SELECT 'movies_only', 'movies', 'csv', count(*) FROM {CSV_MOVIES}"""


def ingest_ratings_validated(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Ingest valid DAT and CSV ratings, quarantine invalid lines, and return line counts by file and outcome.

    Reruns with the same input and ``keep_dir`` are idempotent; different input is appended.
    """
    lines_by_format = {
        file_format: read_table(spark, tables_dir, f"rating_{file_format}_lines")
        for file_format in FILE_FORMATS
    }
    return RatingIngestor(spark, keep_dir or scratch_path(spark, "intake")).ingest(
        lines_by_format
    )


INGEST_RATINGS_VALIDATED_SQL = f"""
SELECT file_format, file_name,
    CASE WHEN skipped THEN 'skipped' WHEN user_id IS NULL THEN 'bad_user' WHEN movie_id IS NULL THEN 'bad_movie'
        WHEN rating IS NULL THEN 'bad_rating' WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range'
        ELSE 'accepted' END AS outcome,
    count(*) AS n_lines
FROM (SELECT 'dat' AS file_format, * FROM {DAT_RATINGS} UNION ALL SELECT 'csv', * FROM {CSV_RATINGS})
GROUP BY ALL"""
