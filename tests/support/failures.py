"""Fault injection helpers that simulate job crashes and shuffle output loss."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from stardelta.sources import versioned

POLL_SECONDS = 0.01


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def inject_crash(target: object, method_name: str) -> AbstractContextManager:
    """Patch the method to raise ``SimulatedCrash`` within the context."""
    return patch.object(
        target, method_name, side_effect=SimulatedCrash("made-up crash")
    )


def simulate_separate_run() -> AbstractContextManager:
    """Isolate write tracking so that table writes in the context are not attributed to this run after exit."""
    return patch.object(versioned, "_written", {})


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per Spark job. Yields the IDs of the stages observed running."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    seen_job_ids = set()
    seen_stage_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_output_on_new_jobs() -> None:
        while not stop_event.wait(POLL_SECONDS):
            seen_stage_ids.update(status_tracker.getActiveStageIds())
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.sparkContext.getConf().get("spark.executor.id")
                )

    injector_thread = threading.Thread(target=drop_shuffle_output_on_new_jobs)
    injector_thread.start()
    try:
        yield seen_stage_ids
    finally:
        stop_event.set()
        injector_thread.join()
