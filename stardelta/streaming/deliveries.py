"""Deduplication of at-least-once streams for exactly-once processing."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.sources.partitioning import daily_partitioning
from stardelta.sources.tables import SCHEMAS
from stardelta.sources.versioned import VersionedTable


class DeduplicatedLog(VersionedTable):
    """A deduplicated log of a stream's rows, partitioned by the day of the ``time`` column.

    Rows with the same ``key`` are exact duplicates and fall on the same day, so a batch is checked only against
    the partitions it touches. This is exact for arbitrarily late data and needs no watermark or state store.
    Neither column may be null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, time: str
    ):
        super().__init__(
            spark, path, schema, partitioning=daily_partitioning(time, key)
        )
        self._key = key

    def admit(self, df: DataFrame, batch_name: str) -> DataFrame:
        """Append and return the rows not seen in earlier batches. Retrying a batch returns the same rows."""
        if not self.has(batch_name):
            self.append(
                df.distinct().join(
                    self.read_near(df).select(self._key), self._key, "left_anti"
                ),
                batch_name,
            )
        return self.read_batch(batch_name)


def open_event_log(
    spark: SparkSession, path: str, time: str = "arrived_at"
) -> DeduplicatedLog:
    """Open the log of feed events for the job at ``path``."""
    return DeduplicatedLog(
        spark, f"{path}/events", SCHEMAS["rating_feed"], "event_id", time
    )


def open_request_log(spark: SparkSession, path: str) -> DeduplicatedLog:
    """Open the log of scoring requests for the job at ``path``."""
    return DeduplicatedLog(
        spark,
        f"{path}/requests",
        SCHEMAS["score_requests"],
        "request_id",
        "requested_at",
    )
