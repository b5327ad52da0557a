"""Incremental maintenance of a stored deviation matrix, keeping it equal to a full rebuild as ratings change.

An update reads only the affected users' buckets and writes a matrix delta. The delta is committed
before the ratings, under the same batch id. If a job fails between the two commits, the retry finds
the ratings unchanged, skips the matrix update, and completes the batch. Other batches are rejected
until then.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_seconds

from stardelta.functions.metrics import null_to_zero
from stardelta.functions.ratings import CELL_KEYS, is_valid_rating
from stardelta.jobs.upserts import INITIAL_BATCH, CurrentRatings
from stardelta.operators.changes import (
    events_to_versions,
    is_valid_rating_event,
    get_latest_ratings,
)
from stardelta.operators.deviation import (
    CELLS_SCHEMA,
    DeviationModel,
    add_cells,
    compute_cell_deltas,
    deviation,
    deviation_cells,
)
from stardelta.operators.profiles import Profiles, distinct_users, filter_by_users
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame
from stardelta.sources import files
from stardelta.sources.partitioning import BY_USER
from stardelta.sources.scratch import short_lived_scratch, store
from stardelta.sources.tables import SCHEMAS
from stardelta.sources.versioned import VersionedTable

PENDING_ERASURES_FILE = "still_to_erase.json"

log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """The cells changed by an erasure (in scratch storage), and directories where the data is still recoverable."""

    changed_cells: DataFrame
    leftovers: list[str]


class StoredMatrix(VersionedTable):
    """The triangular deviation matrix for the ratings in ``source``, stored as a snapshot plus per-batch deltas."""

    def __init__(self, source: VersionedTable, path: str):
        super().__init__(source.spark, path, CELLS_SCHEMA, add_cells)
        self._source = source

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize a new table with the matrix built from valid ratings."""
        if self.has(INITIAL_BATCH):
            return
        with short_lived_scratch(self.spark):
            self.replace(deviation_cells(Profiles.of(ratings)), INITIAL_BATCH)

    def update(
        self, old_ratings: DataFrame, new_ratings: DataFrame, batch_id: str
    ) -> None:
        """Append the delta from replacing the affected users' ``old_ratings`` with their ``new_ratings``."""
        if self._is_due(batch_id):
            with short_lived_scratch(self.spark):
                self.append(compute_cell_deltas(old_ratings, new_ratings), batch_id)

    def erase(self, ratings: DataFrame, batch_id: str) -> DataFrame:
        """Remove some users' ratings from the matrix and return the changed cells in the format of ``report``.

        A stored delta would reveal what those users rated, so the matrix is rewritten instead.
        """
        is_pending = self._is_due(batch_id)
        deltas = store(compute_cell_deltas(ratings, ratings.limit(0)))
        if is_pending:
            self.replace(add_cells(self.read_unmerged().unionByName(deltas)), batch_id)
        return self._beside_present(deltas)

    def cells(self) -> SizedFrame:
        """Return the current cells. ``n_rows`` is an upper bound: the unmerged row count from Parquet metadata."""
        return SizedFrame(rows=self.read(), n_rows=self.read_unmerged().count())

    def report(self, batch_id: str) -> DataFrame:
        """Return the cells changed by the latest batch, with their previous cardinality and current values."""
        return self._beside_present(self.read_batch(batch_id))

    def _is_due(self, batch_id: str) -> bool:
        if self.has(batch_id):
            return False
        last_batch_id = self.last_batch()
        if last_batch_id and not self._source.has(last_batch_id):
            raise RuntimeError(
                f"Batch {last_batch_id!r} was interrupted; run it again before {batch_id!r}"
            )
        return True

    def _beside_present(self, deltas: DataFrame) -> DataFrame:
        """Join deltas to current cells. Small deltas filter the matrix on read, so only changed cells are shuffled."""
        current_cells = add_cells(
            lookup_join(
                self.read_unmerged(),
                deltas.select(*CELL_KEYS),
                CELL_KEYS,
                "left_semi",
                deltas.count(),
            )
        )
        changed_cells = deltas.select(*CELL_KEYS, col("cardinality").alias("gained"))
        cardinality = null_to_zero("cardinality")
        # Force a sort-merge join: cells compress so well in Parquet that Spark might broadcast millions of them.
        return changed_cells.join(
            current_cells.hint("merge"), CELL_KEYS, "left"
        ).select(
            *CELL_KEYS,
            (cardinality - col("gained")).alias("old_cardinality"),
            cardinality.alias("cardinality"),
            deviation(),
        )


class HistoryModel:
    """A full rating history and its deviation matrix, to which every rating contributes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = f"{SCHEMAS['ratings']}, event_id long"
        self.ratings = VersionedTable(
            spark, f"{path}/ratings", schema, partitioning=BY_USER
        )
        self.matrix = StoredMatrix(self.ratings, f"{path}/matrix")

    def start_from(self, ratings: DataFrame) -> None:
        """Store the valid ratings and train on them."""
        valid = ratings.where(is_valid_rating())
        self.ratings.replace(
            valid.withColumn("event_id", lit(None).cast("long")),
            INITIAL_BATCH,
            sized_like=ratings,
        )
        self.matrix.start_from(self.ratings.read())

    def add_events(self, events: DataFrame, batch_id: str) -> None:
        """Append ratings from feed events, skipping events already ingested by any batch."""
        with short_lived_scratch(self.ratings.spark):
            valid_events = SizedFrame.store(
                events.where(is_valid_rating_event()).distinct()
            )
            old_ratings = store(self._ratings_of(valid_events))
            inserts = valid_events.rows.join(
                old_ratings.where(col("event_id").isNotNull()), "event_id", "left_anti"
            )
            inserts = inserts.withColumn("rated_at", unix_seconds("event_time")).select(
                *old_ratings.columns
            )
            self.matrix.update(old_ratings, old_ratings.unionByName(inserts), batch_id)
            self.ratings.append(inserts, batch_id)

    def move_ratings(self, redirects: SizedFrame, batch_id: str) -> None:
        """Remap ratings from each ``movie_id`` in the redirects to its ``kept_id``, and merge their matrix cells."""

        def remap_movie_ids(ratings: DataFrame) -> DataFrame:
            redirected = lookup_join(
                ratings, redirects.rows, "movie_id", table_rows=redirects.n_rows
            )
            return redirected.withColumn("movie_id", coalesce("kept_id", "movie_id"))

        with short_lived_scratch(self.ratings.spark):
            history = self.ratings.read()
            affected_users = distinct_users(
                lookup_join(
                    history, redirects.rows, "movie_id", "left_semi", redirects.n_rows
                )
            )
            old_ratings = store(self._ratings_of(affected_users))
            self.matrix.update(old_ratings, remap_movie_ids(old_ratings), batch_id)
            self.ratings.replace(remap_movie_ids(history), batch_id)

    def forget(self, users: DataFrame, batch_id: str) -> ErasureResult:
        """Erase these users' data by rewriting the ratings and the matrix, then delete superseded versions.

        The library only deletes data written by the current run. Superseded versions of either table from
        earlier runs are returned, logged as a warning and listed in ``still_to_erase.json``. No reader
        needs them, and the erasure is not complete until they have been deleted.
        """
        users_to_erase = distinct_users(users)
        changed_cells = self.matrix.erase(self._ratings_of(users_to_erase), batch_id)
        self.ratings.replace(
            lookup_join(
                self.ratings.read(),
                users_to_erase.rows,
                "user_id",
                "left_anti",
                users_to_erase.n_rows,
            ),
            batch_id,
        )
        remaining_paths = (
            self.ratings.remove_superseded() + self.matrix.remove_superseded()
        )
        files.write_json(
            self.ratings.spark, f"{self.path}/{PENDING_ERASURES_FILE}", remaining_paths
        )
        if remaining_paths:
            log.warning(
                "The erasure is NOT complete until these folders of earlier runs are removed: %s",
                remaining_paths,
            )
        return ErasureResult(changed_cells, remaining_paths)

    def model(self, users: SizedFrame | None = None) -> DeviationModel:
        """Return the current model with profiles for the given users, or for all users by default."""
        ratings = self.ratings.read() if users is None else self._ratings_of(users)
        return DeviationModel.from_cells(Profiles.of(ratings), self.matrix.cells())

    def _ratings_of(self, users: SizedFrame) -> DataFrame:
        return filter_by_users(self.ratings.read_near(users.rows), users)


class CurrentModel:
    """Current ratings and their deviation matrix, using only the latest rating per user-movie pair."""

    def __init__(self, spark: SparkSession, path: str):
        self.ratings = CurrentRatings(spark, f"{path}/ratings")
        self.matrix = StoredMatrix(self.ratings.versions, f"{path}/matrix")

    def start_from(self, ratings: DataFrame) -> None:
        """Store the latest ratings from a history and train on them. If this is not called, the model starts empty."""
        self.ratings.start_from(ratings)
        self.matrix.start_from(self.ratings.read())

    def apply_events(self, events: DataFrame, batch_id: str) -> None:
        """Apply rating inserts, updates and deletes, and update the matrix to match."""
        versions = self.ratings.versions
        incoming = events_to_versions(events)
        with short_lived_scratch(versions.spark):
            affected_users = distinct_users(incoming)
            existing = store(
                filter_by_users(versions.read_near(affected_users.rows), affected_users)
            )
            self.matrix.update(
                get_latest_ratings(existing),
                get_latest_ratings(existing.unionByName(incoming)),
                batch_id,
            )
        self.ratings.merge(events, batch_id)
