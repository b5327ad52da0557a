"""Streaming jobs that incrementally update the stored ratings and the deviation matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stardelta.functions.ratings import CELL_KEYS, PAIR_KEYS
from stardelta.jobs.ingest import ACCEPTED, RatingIngestor, classify_lines
from stardelta.jobs.upkeep import CurrentModel
from stardelta.jobs.upserts import CurrentRatings
from stardelta.operators.deviation import deviation
from stardelta.operators.profiles import mean_rating
from stardelta.sources.text import LINE_END, line_text
from stardelta.sources.versioned import VersionedTable
from stardelta.streaming.job import StreamingJob


def read_text_stream(
    spark: SparkSession, input_dir: str, file_format: str = "dat"
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from files arriving in a directory or its subdirectories."""
    lines = spark.readStream.text(input_dir, lineSep=LINE_END, recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file_name"), line_text(file_format)
    )


class RatingFileStream(StreamingJob):
    """Ingests rating files as they arrive, quarantines invalid lines, and maintains totals per movie."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "dat"):
        super().__init__(spark, path)
        self.intake = RatingIngestor(spark, path)
        schema = "movie_id long, n_ratings long, rating_sum double, last_rated_at long"
        self._totals = VersionedTable(spark, f"{path}/totals", schema, self._add_up)
        self._file_format = file_format

    def prepare(self, lines: DataFrame) -> DataFrame:
        return classify_lines(lines, self._file_format)

    def process(self, df: DataFrame, batch_name: str) -> None:
        self.intake.add(df, batch_name)
        agg_inputs = {
            "n_ratings": lit(1),
            "rating_sum": col("rating"),
            "last_rated_at": col("rated_at"),
        }
        self._totals.append(
            self._add_up(df.where(col("outcome") == ACCEPTED).withColumns(agg_inputs)),
            batch_name,
        )

    def result(self) -> DataFrame:
        """Return the count, mean and latest timestamp of accepted ratings for each movie."""
        return self._totals.read().select(
            "movie_id", "n_ratings", mean_rating().alias("mean_rating"), "last_rated_at"
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_ratings", "rating_sum"))
        return totals.groupBy("movie_id").agg(
            *sums, F.max("last_rated_at").alias("last_rated_at")
        )


class CurrentRatingStream(StreamingJob):
    """Upserts the current rating per user-movie pair. State is stored in the table, so no late event is dropped."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ratings = CurrentRatings(spark, path)

    def process(self, df: DataFrame, batch_name: str) -> None:
        self.ratings.merge(df, batch_name)

    def result(self) -> DataFrame:
        """Return the latest event for each user-movie pair, including withdrawals."""
        withdrawn = col("rating").isNull().alias("withdrawn")
        return self.ratings.versions.read().select(
            *PAIR_KEYS, "event_id", "event_time", withdrawn, "rating"
        )


class MatrixStream(StreamingJob):
    """Maintains the deviation matrix of the current ratings, retracting replaced and withdrawn ratings."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.model = CurrentModel(spark, path)

    def process(self, df: DataFrame, batch_name: str) -> None:
        self.model.apply_events(df, batch_name)

    def result(self) -> DataFrame:
        """Return the deviation and cardinality of every pair ``movie_i < movie_j`` with common raters."""
        return self.model.matrix.read().select(*CELL_KEYS, deviation(), "cardinality")
