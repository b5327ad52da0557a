"""Tables maintained by upserts: current ratings, the catalogue and published recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, max_by, struct, when

from stardelta.functions.ratings import PAIR_KEYS
from stardelta.operators.changes import (
    VERSIONS_SCHEMA,
    event_rejection_reason,
    events_to_versions,
    newest_versions,
    history_to_versions,
    upsert_catalogue,
)
from stardelta.sources.partitioning import BY_USER
from stardelta.sources.scratch import store
from stardelta.sources.tables import SCHEMAS
from stardelta.sources.versioned import VersionedTable

INITIAL_BATCH = "initial"
REJECTED_EVENTS_SCHEMA = f"{SCHEMAS['rating_feed']}, reason string"


class CurrentRatings:
    """The current rating for each user-movie pair, maintained from a change feed.

    Handles late, duplicate and out-of-order events. A batch writes only its own latest version of each pair,
    regardless of table size. Invalid events are quarantined in ``set_aside`` with a rejection reason.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(
            spark, f"{path}/versions", VERSIONS_SCHEMA, newest_versions, BY_USER
        )
        self.set_aside = VersionedTable(
            spark,
            f"{path}/set_aside",
            REJECTED_EVENTS_SCHEMA,
            lambda events: events.distinct(),
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize a new table with the latest valid rating per pair from a rating history."""
        self.versions.replace(
            newest_versions(history_to_versions(ratings)),
            INITIAL_BATCH,
            sized_like=ratings,
        )

    def merge(self, events: DataFrame, batch_id: str) -> None:
        """Apply change feed events, quarantining invalid ones."""
        self.set_aside.append(
            events.withColumn("reason", event_rejection_reason()).where(
                col("reason").isNotNull()
            ),
            batch_id,
        )
        self.versions.append(newest_versions(events_to_versions(events)), batch_id)

    def read(self) -> DataFrame:
        """Return the current, non-deleted ratings with their timestamp and ``origin`` ('stored' or 'feed')."""
        origin = (
            when(col("event_id").isNull(), "stored").otherwise("feed").alias("origin")
        )
        return (
            self.versions.read()
            .where(col("rating").isNotNull())
            .select(*PAIR_KEYS, "rating", "rated_at", origin)
        )


class Catalogue:
    """The stored movies table."""

    def __init__(self, spark: SparkSession, path: str):
        self.movies = VersionedTable(spark, path, SCHEMAS["movies"])

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert catalogue updates (``line_id, movie_id, title, genres``) and return every movie with its outcome."""
        merged = store(upsert_catalogue(self.movies.read(), updates))
        self.movies.replace(merged)
        return merged


class RecommendationStore:
    """Stores recommendations, supporting per-user upserts without rewriting other users' rows."""

    _SCHEMA = "user_id long, version long, picks array<struct<rank: int, movie_id: long, predicted_rating: double>>"

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self._SCHEMA, self._newest)

    def replace_all(
        self, recommendations: DataFrame, batch_id: str | None = None
    ) -> None:
        """Overwrite all recommendations, unless ``batch_id`` is already committed."""
        self._table.replace(self._versioned(self._gather(recommendations)), batch_id)

    def replace_for(
        self, users: DataFrame, recommendations: DataFrame, batch_id: str
    ) -> None:
        """Replace recommendations for the distinct ``users``, clearing them for any user with no new rows."""
        self._table.append(
            self._versioned(
                users.join(self._gather(recommendations), "user_id", "left")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current recommendations as ``user_id, rank, movie_id, predicted_rating`` rows."""
        return self._table.read().select("user_id", inline("picks"))

    def _versioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn("version", lit(self._table.next_version()))

    @staticmethod
    def _gather(recommendations: DataFrame) -> DataFrame:
        """Collect recommendations into one row per user. Row size grows with the length of the user's list."""
        recommendation = struct("rank", "movie_id", "predicted_rating")
        return recommendations.groupBy("user_id").agg(
            collect_list(recommendation).alias("picks")
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        latest_aggs = F.max("version").alias("version"), max_by(
            "picks", "version"
        ).alias("picks")
        return df.groupBy("user_id").agg(*latest_aggs)
