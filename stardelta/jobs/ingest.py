"""Ingest raw rating lines, loading valid ones into a typed table and quarantining invalid ones."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from stardelta.functions.ratings import is_rating_in_range
from stardelta.jobs.stages import checksum
from stardelta.operators.relational import lookup_join
from stardelta.sources.scratch import store
from stardelta.sources.tables import SCHEMAS
from stardelta.sources.text import RATINGS, is_blank_or_header, parse_lines
from stardelta.sources.versioned import VersionedTable

ACCEPTED, SKIPPED = "accepted", "skipped"
QUARANTINE_SCHEMA = (
    "file_format string, file_name string, line_text string, reason string"
)
FILE_KEYS = ["file_format", "file_name"]
FILES_SCHEMA = "file_format string, file_name string, checksum decimal(38,0)"


def classify_lines(lines: DataFrame, file_format: str) -> DataFrame:
    """Parse lines into typed fields and add an ``outcome``: 'skipped', the first failed check, or 'accepted'."""
    outcome = (
        when(is_blank_or_header(RATINGS, file_format), SKIPPED)
        .when(col("user_id").isNull(), "bad_user")
        .when(col("movie_id").isNull(), "bad_movie")
        .when(col("rating").isNull(), "bad_rating")
        .when(~is_rating_in_range(), "out_of_range")
        .otherwise(ACCEPTED)
    )
    parsed = parse_lines(lines.select("file_name", "line_text"), RATINGS, file_format)
    return parsed.withColumns({"file_format": lit(file_format), "outcome": outcome})


class RatingIngestor:
    """Loads valid lines into ``ratings`` and invalid ones into ``quarantine``, tracking the ingested ``files``."""

    def __init__(self, spark: SparkSession, path: str):
        self.ratings = VersionedTable(spark, f"{path}/ratings", SCHEMAS["ratings"])
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self.files = VersionedTable(spark, f"{path}/files", FILES_SCHEMA)

    def ingest(self, lines_by_format: Mapping[str, DataFrame]) -> DataFrame:
        """Ingest a batch of ``file_name, line_text`` rows and return line counts by file and outcome.

        Files are identified by name and checksum, and are loaded only by the first batch that contains them.

        Raises:
            RuntimeError: if the previous batch was interrupted and the input lacks files needed to complete it.
        """
        classified = (
            classify_lines(lines, file_format)
            for file_format, lines in lines_by_format.items()
        )
        lines = store(reduce(DataFrame.unionByName, classified))
        input_files = store(
            lines.groupBy(*FILE_KEYS).agg(checksum("line_text").alias("checksum"))
        )
        # Files are registered before their lines are written, so a retry knows which files to finish loading.
        if (last_batch_id := self.files.last_batch()) and not self.quarantine.has(
            last_batch_id
        ):
            if not self.files.read_batch(last_batch_id).subtract(input_files).isEmpty():
                raise RuntimeError(
                    f"{last_batch_id!r} was interrupted; offer its files again"
                )
            self._add_claimed(lines, last_batch_id)
        new_files = store(input_files.subtract(self.files.read()))
        batch_id = f"delivery-{self.files.next_version()}"
        if not new_files.isEmpty():
            self.files.append(new_files, batch_id)
            self._add_claimed(lines, batch_id)
        return lines.groupBy(*FILE_KEYS, "outcome").agg(count("*").alias("n_lines"))

    def add(self, classified: DataFrame, batch_id: str) -> None:
        """Route each classified line to the ratings or quarantine table. Idempotent per batch id."""
        is_accepted = col("outcome") == ACCEPTED
        self.ratings.append(classified.where(is_accepted), batch_id)
        self.quarantine.append(
            classified.where(~is_accepted).withColumnRenamed("outcome", "reason"),
            batch_id,
        )

    def _add_claimed(self, lines: DataFrame, batch_id: str) -> None:
        batch_files = self.files.read_batch(batch_id).select(FILE_KEYS)
        self.add(
            lookup_join(
                lines.where(col("outcome") != SKIPPED),
                batch_files,
                FILE_KEYS,
                "left_semi",
                batch_files.count(),
            ),
            batch_id,
        )
