"""Replay a log table as a file stream to backfill or test a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from stardelta.functions.hashing import hash_partition_id
from stardelta.sources import files
from stardelta.sources.archive import restore_lines
from stardelta.sources.scratch import unique_name
from stardelta.streaming.ingestion import read_text_stream
from stardelta.streaming.job import StreamingJob

DEFAULT_REPLAY_BATCHES = 2


def split_by_time(
    df: DataFrame, time_column: str, n_batches: int = DEFAULT_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split the rows into chronological batches of roughly equal size. The time column must not be null."""
    epoch_micros = unix_micros(time_column)
    bounds = (
        df.agg(
            percentile_approx(
                epoch_micros,
                [batch_index / n_batches for batch_index in range(n_batches)],
                100,
            )
        ).first()[0]
        or []
    )
    batch_index = sum(
        ((epoch_micros > bound).cast("int") for bound in bounds[1:]), lit(0)
    )
    return [df.where(batch_index == index) for index in range(n_batches)]


def replay(
    job: StreamingJob,
    *logs: tuple[DataFrame, str],
    n_batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Run a job with one input stream per (table, time column) pair and return its result.

    Rows are written to landing directories under the job's path in chronological batches. Like a scheduled
    stream, the job stops after each batch and resumes from its checkpoint for the next. Rows from an
    earlier run are redelivered, which is safe because every job processes each row only once.
    """
    landing_dirs = [f"{job.path}/landing-{index}" for index in range(len(logs))]
    for batch_dfs in zip(
        *(split_by_time(df, time_column, n_batches) for df, time_column in logs)
    ):
        streams = []
        for batch_df, landing_dir in zip(batch_dfs, landing_dirs):
            batch_df.write.mode("append").parquet(landing_dir)
            streams.append(
                job.spark.readStream.schema(batch_df.schema).parquet(landing_dir)
            )
        job.catch_up(*streams)
    return job.result()


def replay_files(
    job: StreamingJob, lines: DataFrame, n_batches: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Like ``replay``, but for archived text file lines. Batches land atomically and existing files are skipped."""
    spark = job.spark
    landing_dir = f"{job.path}/landing"
    if any(files.list_names_descending(spark, landing_dir, "*/file_name=*")):
        existing_lines = spark.read.schema("value string, file_name string").text(
            landing_dir
        )
        lines = lines.join(
            existing_lines.select("file_name").distinct(), "file_name", "left_anti"
        )
    for batch_index in range(n_batches):
        name = unique_name(f"delivery={batch_index}")
        restore_lines(
            lines.where(hash_partition_id(n_batches, "file_name") == batch_index),
            f"{job.path}/drafts/{name}",
        )
        files.move(spark, f"{job.path}/drafts/{name}", f"{landing_dir}/{name}")
        job.catch_up(read_text_stream(spark, landing_dir))
    return job.result()
