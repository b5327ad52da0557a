"""Test scratch tables and exactly-once batch writes to versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from stardelta.limits import SETTING_PREFIX
from stardelta.sources import versioned
from stardelta.sources.files import ManagedFolder
from stardelta.sources.partitioning import hash_partitioning
from stardelta.sources.scratch import (
    scratch_path,
    get_shared_folder,
    short_lived_scratch,
    store,
    store_with_metrics,
)
from stardelta.sources.versioned import VersionedTable
from tests.support.compare import rows_of
from tests.support.failures import simulate_separate_run


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.fixture
def open_counts(spark, tmp_path):
    """Return a factory that reopens the same table on every call, simulating a job restart."""
    return lambda: VersionedTable(spark, str(tmp_path), "id long, n long", add_up)


@pytest.fixture
def ones(spark):
    return lambda n_ids: spark.range(n_ids, numPartitions=1).withColumn("n", lit(1))


def test_store_with_metrics_writes_to_shared_folder_and_returns_metrics(spark):
    stored_df, metrics = store_with_metrics(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    retained_df = store(spark.range(3))
    with short_lived_scratch(spark):
        path = scratch_path(spark, "table")
        store(spark.range(3), path)
        assert Path(path).exists()
    assert not Path(path).exists()
    assert retained_df.count() == 3


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_append_is_idempotent_across_restarts(open_counts, ones):
    assert rows_of(open_counts().read()) == []
    for batch_name in ("first", "second", "first"):
        open_counts().append(ones(1), batch_name)
    assert rows_of(open_counts().read()) == [(0, 2)]


def test_failed_batch_is_not_committed_and_can_be_retried(open_counts, ones):
    with pytest.raises(Exception, match="lost executor"):
        open_counts().append(
            ones(1).withColumn("n", raise_error("lost executor")), "first"
        )
    assert not open_counts().has("first")
    open_counts().append(ones(1), "first")
    assert rows_of(open_counts().read()) == [(0, 1)]


@pytest.mark.parametrize(("snapshot_rows", "n_files"), [(1, 1), (50_000, 3)])
def test_batches_are_compacted_when_large_relative_to_snapshot(
    open_counts, ones, monkeypatch, snapshot_rows, n_files
):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 3)
    counts = open_counts()
    counts.replace(ones(snapshot_rows))
    for batch_name in ("first", "second", "first"):
        counts.append(ones(1), batch_name)
    assert len(counts.read_unmerged().inputFiles()) == n_files
    assert rows_of(counts.read().where("id = 0")) == [(0, 3)]


def test_pruned_read_covers_snapshot_and_batches_with_different_bucket_counts(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "bucket_rows", 2)
    df = session.range(-20, 20, numPartitions=1).withColumn("n", lit(1))
    counts = VersionedTable(
        session, str(tmp_path), "id long, n long", add_up, hash_partitioning("id")
    )
    counts.replace(df, "large", sized_like=df)
    counts.append(df, "small")
    assert (
        len(list(tmp_path.glob("*small*/part=*")))
        <= 16
        < len(list(tmp_path.glob("*large*/part=*")))
    )

    pruned_df = counts.read_near(df.where("id IN (-20, 19)"))
    assert rows_of(add_up(pruned_df).where("id IN (-20, 19)")) == [(-20, 2), (19, 2)]
    assert pruned_df.count() < 20 and counts.read_near(df.limit(0)).count() == 0
    counts.compact()
    assert len(counts.read_unmerged().inputFiles()) > 16


def test_superseded_folders_from_previous_runs_are_reported_but_not_removed(
    open_counts, ones, tmp_path
):
    with simulate_separate_run():
        open_counts().replace(ones(1), "earlier")
    counts = open_counts()
    counts.replace(ones(2), "outdated")
    counts.replace(ones(3), "present")
    [retained_path] = counts.remove_superseded()
    assert "earlier" in Path(retained_path).name and Path(retained_path).exists()
    assert not list(tmp_path.glob("*outdated*"))
    assert counts.read().count() == 3


def test_append_rejects_path_traversal_in_batch_name(open_counts, ones):
    with pytest.raises(ValueError, match="batch name"):
        open_counts().append(ones(1), "../elsewhere")
