"""Resolve the current version of each rating and catalogue entry.

A rating version is either a stored row or a feed event. The latest version of a user-movie pair is
selected with a max aggregation, so the result is unaffected by ordering, duplicates or batching.
A withdrawal is a tombstone: a version with a null rating, retained so that an older, late-arriving
event cannot restore the rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from stardelta.functions.parsing import empty_to_null
from stardelta.functions.ratings import (
    PAIR_KEYS,
    has_ids,
    is_valid_rating,
    is_rating_in_range,
)

RATE, WITHDRAW = "rate", "withdraw"
VERSIONS_SCHEMA = "user_id long, movie_id long, rated_at long, event_time timestamp, event_id long, rating double"
# In order of precedence. Nulls sort lowest, so an event supersedes a stored row from the same second.
PRECEDENCE_COLUMNS = ["rated_at", "event_time", "event_id", "rating"]
MOVIE_FIELDS = ["title", "genres"]


def is_valid_rating_event() -> Column:
    """Return true for feed events that set a valid rating, regardless of event time."""
    return (col("change_kind") == RATE) & is_valid_rating()


def event_rejection_reason() -> Column:
    """Return the reason a feed event cannot be applied to the current ratings, or null if it is valid."""
    change_kind = col("change_kind")
    return (
        when(~has_ids(), "missing_id")
        .when(col("event_time").isNull(), "missing_time")
        .when(
            (change_kind == WITHDRAW) | ((change_kind == RATE) & is_rating_in_range()),
            None,
        )
        .when(change_kind == RATE, "bad_rating")
        .otherwise("other_kind")
    )


def history_to_versions(ratings: DataFrame) -> DataFrame:
    """Convert the valid rows of a rating history to versions."""
    null_event_columns = {
        "event_time": lit(None).cast("timestamp"),
        "event_id": lit(None).cast("long"),
    }
    return (
        ratings.where(is_valid_rating())
        .withColumns(null_event_columns)
        .select(*PAIR_KEYS, *PRECEDENCE_COLUMNS)
    )


def events_to_versions(events: DataFrame) -> DataFrame:
    """Convert valid feed events to versions."""
    fields = {
        "rated_at": unix_seconds("event_time"),
        "rating": when(col("change_kind") == RATE, col("rating")),
    }
    return (
        events.where(event_rejection_reason().isNull())
        .withColumns(fields)
        .select(*PAIR_KEYS, *PRECEDENCE_COLUMNS)
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user-movie pair, including tombstones."""
    return (
        versions.groupBy(*PAIR_KEYS)
        .agg(F.max(struct(*PRECEDENCE_COLUMNS)).alias("newest"))
        .select(*PAIR_KEYS, "newest.*")
    )


def get_latest_ratings(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user-movie pair, dropping pairs whose latest version is a tombstone."""
    return newest_versions(versions).where(col("rating").isNotNull())


def aggregate_history(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest rating, first rating and row count. On timestamp ties, the higher rating counts as later."""
    version = struct("rated_at", "rating")
    pairs = ratings.groupBy(*PAIR_KEYS).agg(
        F.max(version).alias("last"),
        F.min(version).alias("first"),
        count("*").alias("n_rows"),
    )
    return pairs.select(
        *PAIR_KEYS,
        "last.rating",
        "last.rated_at",
        "n_rows",
        col("first.rating").alias("first_rating")
    )


def upsert_catalogue(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the catalogue and label each movie with its ``outcome``.

    For each movie, the update with the highest ``line_id`` overwrites both title and genres, even with nulls.
    """
    existing_fields = struct(
        *(empty_to_null(col(name)).alias(name) for name in MOVIE_FIELDS)
    )
    existing = movies.select("movie_id", existing_fields.alias("old"))
    updates_by_movie = updates.where(col("movie_id").isNotNull()).groupBy("movie_id")
    merged = existing.join(
        updates_by_movie.agg(max_by(struct(*MOVIE_FIELDS), "line_id").alias("new")),
        "movie_id",
        "full",
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return merged.withColumn("final", coalesce("new", "old")).select(
        "movie_id", "final.*", outcome.alias("outcome")
    )
