"""A versioned Parquet table with idempotent batch commits."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stardelta.sources import files
from stardelta.sources.partitioning import PARTITION_COLUMN, Partitioning
from stardelta.sources.scratch import unique_name

SNAPSHOT, CHANGES = "snapshot", "changes"
# Every COMPACT_EVERY commits, compact if the changes have reached COMPACT_FROM_SHARE of the snapshot size in bytes.
COMPACT_EVERY = 16
COMPACT_FROM_SHARE = 0.25
# Commit directories use Hive-style partition names so Spark can read several as one partitioned table.
FOLDER_PREFIX = "commit="

# Directories written by the current run, keyed by path.
_written: dict[str, files.ManagedFolder] = {}


class _Commit(NamedTuple):
    number: str
    kind: str
    batch: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


class VersionedTable:
    """A snapshot plus subsequent change batches, each in its own directory. Concurrent writers are not supported.

    A directory becomes visible only once it has a marker in ``_commits``, so commits are atomic
    and retried batches are detected by name. An append writes only the new batch. ``merge``
    combines rows across batches at read time (merge-on-read), and its result is compacted into a
    new snapshot once the changes are large enough to justify a rewrite. An optional
    ``partitioning`` allows lookups without a full scan and must never change for a given table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {PARTITION_COLUMN} int" if partitioning else schema
        )
        self._merge = merge
        self._partitioning = partitioning

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has ever been committed."""
        return any(self._commits(batch_name))

    def next_version(self) -> int:
        """Return the version of the next commit. Versions increase monotonically."""
        return next((int(commit.number) + 1 for commit in self._commits()), 0)

    def last_batch(self) -> str | None:
        """Return the name of the latest explicitly named batch, if any."""
        return next(
            (
                commit.batch
                for commit in self._commits()
                if not commit.batch.startswith(f"{SNAPSHOT}-")
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        active_commits = self._live()
        df = self._scan(active_commits).drop(PARTITION_COLUMN)
        return (
            self._merge(df)
            if self._merge and any(commit.kind == CHANGES for commit in active_commits)
            else df
        )

    def read_unmerged(self) -> DataFrame:
        """Return the snapshot and subsequent batches without merging them."""
        return self._scan(self._live()).drop(PARTITION_COLUMN)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Like ``read_unmerged``, but use the partitioning to prune the scan for the keys in ``keys_df``.

        The result includes every row for those keys and may also include some rows for other keys.
        """
        return self._partitioning.narrow(self._scan(self._live()), keys_df)

    def read_batch(self, batch_name: str) -> DataFrame:
        """Return the rows committed by the given batch."""
        return self._scan(list(self._commits(batch_name))).drop(PARTITION_COLUMN)

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append a batch of changes, unless a batch with this name is already committed."""
        self._commit(rows, CHANGES, batch_name)
        if (self._merge or self._partitioning) and self._is_worth_compacting():
            self.compact()

    def replace(
        self,
        rows: DataFrame,
        batch_name: str | None = None,
        sized_like: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, unless a batch with this name is already committed.

        Partitions are sized from ``sized_like``, which should be cheap to count and defaults to the current table.
        """
        self._commit(rows, SNAPSHOT, batch_name or unique_name(SNAPSHOT), sized_like)

    def compact(self) -> None:
        """Write the merged rows as a new snapshot."""
        self.replace(self.read())

    def remove_superseded(self) -> list[str]:
        """Delete stale directories written by this run and return those left by earlier runs."""
        all_dirs = {
            f"{self.path}/{name}"
            for name in files.list_names_descending(
                self.spark, self.path, f"{FOLDER_PREFIX}*"
            )
        }
        stale_dirs = all_dirs - set(map(self._folder, self._live()))
        remaining_dirs = sorted(stale_dirs - _written.keys())
        for path in stale_dirs & _written.keys():
            _written.pop(path).remove()
        return remaining_dirs

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{FOLDER_PREFIX}{commit.name}"

    def _is_worth_compacting(self) -> bool:
        active_commits = self._live()
        if len(active_commits) % COMPACT_EVERY:
            return False
        bytes_by_kind = {SNAPSHOT: 0, CHANGES: 0}
        for commit in active_commits:
            bytes_by_kind[commit.kind] += files.get_disk_usage(
                self.spark, self._folder(commit)
            )["bytes"]
        return bytes_by_kind[CHANGES] >= COMPACT_FROM_SHARE * bytes_by_kind[SNAPSHOT]

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        batch_name: str,
        sized_like: DataFrame | None = None,
    ) -> None:
        if self.has(batch_name):
            return
        commit = _Commit(
            f"{self.next_version():010d}", kind, batch_name, unique_name("attempt")
        )
        commit_dir = self._folder(commit)
        _written[commit_dir] = files.ManagedFolder(self.spark, commit_dir)
        if self._partitioning:
            n_rows = (
                (sized_like or self.read_unmerged()).count() if kind == SNAPSHOT else 0
            )
            self._partitioning.write(rows.to(self._schema), commit_dir, n_rows)
        else:
            rows.to(self._schema).write.mode("append").parquet(commit_dir)
        files.write_json(
            self.spark, f"{self.path}/_commits/{commit.name}", commit._asdict()
        )

    def _commits(self, batch_name: str | None = None) -> Iterator[_Commit]:
        """Iterate over commits from newest to oldest, optionally filtered by batch name."""
        if batch_name is not None and not re.fullmatch(r"[\w-]+", batch_name):
            raise ValueError(
                f"A batch name may hold letters, digits, '_' and '-', got {batch_name!r}"
            )
        names = files.list_names_descending(
            self.spark, f"{self.path}/_commits", f"[0-9]*.*.{batch_name or '*'}.*"
        )
        return (_Commit(*name.split(".")) for name in names)

    def _live(self) -> list[_Commit]:
        active_commits = []
        for commit in self._commits():
            active_commits.append(commit)
            if commit.kind == SNAPSHOT:
                break
        return active_commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._folder, commits)).select(
            self._stored_schema.names
        )
