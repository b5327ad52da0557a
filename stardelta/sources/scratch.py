"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is read more than once, or whose size determines the next step, is materialized there as
Parquet. Unlike caching, this survives executor loss and truncates the lineage of iterative jobs.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stardelta.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, ManagedFolder] = {}
_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "block_folder", default=None
)
_cleanup_lock = threading.RLock()


def unique_name(purpose: str) -> str:
    """Generate a file name that is unique across runs, prefixed with ``purpose``."""
    return f"{purpose}-{uuid.uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the temp directory."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(
            spark, f"{get_shared_folder(spark)}/{unique_name('stardelta')}"
        )
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused shared path that is cleaned up when the enclosing scratch scope or the application ends."""
    parent = _scoped_folder.get() or _get_application_folder(spark)
    return f"{parent.path}/{unique_name(purpose)}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove scratch tables created inside the block on exit. Streaming jobs need this after each micro-batch."""
    folder = ManagedFolder(spark, scratch_path(spark, "block"))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each action in the block finishes, rather than on garbage collection.

    The setting is session-wide, so a lock serializes the threads that change and restore it.
    """
    with _cleanup_lock:
        previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def store(
    rows: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet at ``path`` or a scratch path, and return the stored copy."""
    path = path or scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` like ``store``, and also return aggregate metrics observed during the write."""
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        path,
    )
    return stored_df, observation.get
