"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stardelta.sources.scratch import scratch_path, short_lived_scratch


class StreamingJob(ABC):
    """A streaming job that updates tables stored under ``path``.

    After a failure, Spark replays the last micro-batch with the same rows and batch ID. Writes are
    idempotent by batch name, so no data is lost or double-counted. All job state is in the tables
    rather than Spark's state store, so late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as '1 minute', or ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.prepare(*streams).writeStream.trigger(**trigger)
        return (
            writer.option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._handle)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the inputs into one stream using stateless transformations. By default, pass one input through."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, df: DataFrame, batch_name: str) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the data processed so far."""

    def _handle(self, df: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch so its source is scanned only once. Read it back through
        # the job's own session, because the streaming session has adaptive query execution disabled.
        with short_lived_scratch(self.spark):
            path = scratch_path(self.spark, "batch")
            df.write.parquet(path)
            materialized_df = self.spark.read.schema(df.schema).parquet(path)
            if not materialized_df.isEmpty():
                self.process(materialized_df, f"batch-{batch_id}")
