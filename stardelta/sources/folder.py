"""Load ``ratings`` and ``movies`` from a data folder, each a '.dat' or '.csv' file (or folder of part files)."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stardelta.sources import files
from stardelta.sources.text import (
    FILE_FORMATS,
    MOVIES,
    RATINGS,
    Layout,
    read_export,
    read_lines,
)


def detect_format(spark: SparkSession, folder: str, layout: Layout) -> str:
    """Detect the file format of a dataset in a folder. 'dat' takes precedence over 'csv'."""
    for file_format in FILE_FORMATS:
        if files.exists(spark, f"{folder}/{layout.name}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"{folder} holds neither {layout.name}.dat nor {layout.name}.csv"
    )


def load_lines(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Load the raw lines of one dataset from a folder."""
    file_format = detect_format(spark, folder, layout)
    return read_lines(spark, f"{folder}/{layout.name}.{file_format}", file_format)


def load_dataset(
    spark: SparkSession, folder: str, layout: Layout, by_headings: bool = False
) -> DataFrame:
    """Load one dataset from a folder, detecting its file format."""
    file_format = detect_format(spark, folder, layout)
    return read_export(
        spark, f"{folder}/{layout.name}.{file_format}", layout, file_format, by_headings
    )


def load_folder(
    spark: SparkSession, folder: str, by_headings: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load the ratings and movies from a folder, typed but not cleaned.

    Raises:
        FileNotFoundError: if either dataset is missing.
    """
    return load_dataset(spark, folder, RATINGS, by_headings), load_dataset(
        spark, folder, MOVIES, by_headings
    )


def describe_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Report the detected format (or 'missing') and row count of each dataset in each named folder."""

    def describe_dataset(folder_name: str, layout: Layout) -> DataFrame:
        try:
            file_format = detect_format(spark, folders[folder_name], layout)
            count_df = load_dataset(spark, folders[folder_name], layout).agg(
                count("*").alias("n_rows")
            )
        except FileNotFoundError:
            file_format = "missing"
            count_df = spark.range(1).select(lit(None).cast("long").alias("n_rows"))
        labels = {
            "folder": folder_name,
            "dataset": layout.name,
            "file_format": file_format,
        }
        return count_df.select(
            *(lit(value).alias(column) for column, value in labels.items()), "n_rows"
        )

    return reduce(
        DataFrame.unionByName,
        (
            describe_dataset(name, layout)
            for name in folders
            for layout in (RATINGS, MOVIES)
        ),
    )
