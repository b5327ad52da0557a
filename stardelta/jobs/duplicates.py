"""Deduplicate movies listed under multiple ids across the catalogue, the ratings and the matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from stardelta.jobs.upkeep import HistoryModel
from stardelta.jobs.upserts import Catalogue
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame
from stardelta.sources.versioned import VersionedTable


def find_duplicates(movies: DataFrame) -> DataFrame:
    """Map each duplicate movie (``retired_id``) to the lowest id with the same title (``kept_id``).

    Matching ignores case and surrounding spaces. Null and blank titles never match.
    """
    titles = movies.select("movie_id", lower(trim("title")).alias("title")).where(
        col("title") != ""
    )
    canonical_ids = titles.groupBy("title").agg(F.min("movie_id").alias("kept_id"))
    duplicates = lookup_join(titles, canonical_ids, "title", "inner").where(
        col("movie_id") != col("kept_id")
    )
    return duplicates.select(col("movie_id").alias("retired_id"), "kept_id")


class MovieMerger:
    """Merges duplicate movies in a stored ``catalogue`` and rating ``history``, recording the id ``redirects``."""

    def __init__(self, spark: SparkSession, path: str):
        self.catalogue = Catalogue(spark, f"{path}/movies")
        self.history = HistoryModel(spark, path)
        self.redirects = VersionedTable(
            spark, f"{path}/redirects", "retired_id long, kept_id long"
        )

    def merge(self, batch_id: str) -> None:
        """Merge duplicates into their canonical ids. Redirects are written first, so a retry uses the same mapping."""
        self.redirects.append(find_duplicates(self.catalogue.movies.read()), batch_id)
        redirects = self.redirects.read_batch(batch_id).withColumnRenamed(
            "retired_id", "movie_id"
        )
        self.history.move_ratings(
            SizedFrame(rows=redirects, n_rows=redirects.count()), batch_id
        )
        self.catalogue.movies.replace(
            self.catalogue.movies.read().join(redirects, "movie_id", "left_anti"),
            batch_id,
        )
