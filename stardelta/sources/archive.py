"""Restore text exports from the tables in which their lines are archived.

Each export is restored as a folder of part files, so large exports never pass through a single task.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, min_by

from stardelta.sources import files
from stardelta.sources.tables import read_table
from stardelta.sources.text import MOVIES, RATINGS

ARCHIVE_TABLES = {
    "ratings.dat": "rating_dat_lines",
    "ratings.csv": "rating_csv_lines",
    "movies.dat": "movie_dat_lines",
    "movies.csv": "movie_csv_lines",
}
HEADERS = {f"{layout.name}.csv": layout.headers[0] for layout in (RATINGS, MOVIES)}
LINES_PER_PART = 2_000_000


def restore_lines(lines_df: DataFrame, path: str, header: str | None = None) -> None:
    """Append archived lines, in order, as text files under ``path``, partitioned by ``file_name`` if present.

    If ``header`` is given, every part file starts with it and can be read as a standalone CSV file.
    """
    partition_cols = ["file_name"] if "file_name" in lines_df.columns else []
    if header:
        partition_cols.append("part")
        lines_df = _with_headers(
            lines_df.withColumn("part", floor(col("line_id") / LINES_PER_PART)),
            partition_cols,
            header,
        )
    content = (
        col("line_bytes").cast("string")
        if "line_bytes" in lines_df.columns
        else col("line_text")
    )
    sorted_df = lines_df.sortWithinPartitions(*partition_cols, "line_id").select(
        *partition_cols, content.alias("value")
    )
    sorted_df.write.mode("append").partitionBy(partition_cols).text(path)


def restore_folder(
    spark: SparkSession, tables_dir: str, folder: str, names: Iterable[str]
) -> str:
    """Restore the named exports, such as 'ratings.dat', into a new data folder and return its path."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    for name in names:
        restore_lines(
            read_table(spark, tables_dir, ARCHIVE_TABLES[name]),
            f"{folder}/{name}",
            HEADERS.get(name),
        )
    return folder


def _with_headers(
    lines_df: DataFrame, partition_cols: list[str], header: str
) -> DataFrame:
    """Add missing header rows, whose null ``line_id`` sorts first, and shuffle each partition to a single task."""
    first_lines_df = lines_df.groupBy(*partition_cols).agg(
        min_by("line_text", "line_id").alias("line_text")
    )
    missing_headers_df = first_lines_df.where(col("line_text") != header).withColumn(
        "line_text", lit(header)
    )
    return lines_df.unionByName(
        missing_headers_df, allowMissingColumns=True
    ).repartition(*partition_cols)
