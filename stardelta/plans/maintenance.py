"""Incremental updates to the stored ratings, catalogue, deviation matrix and recommendations.

Given the ``keep_dir`` of a completed or interrupted run, a query resumes from that run's state.
Batch IDs are content-addressed, so reprocessing the same input is idempotent and new input is added.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from stardelta.functions.ratings import PAIR_KEYS
from stardelta.jobs.duplicates import MovieMerger
from stardelta.jobs.releases import ModelRegistry
from stardelta.jobs.stages import content_addressed_name
from stardelta.jobs.upkeep import CurrentModel, HistoryModel
from stardelta.jobs.upserts import (
    INITIAL_BATCH,
    Catalogue,
    CurrentRatings,
    RecommendationStore,
)
from stardelta.operators.catalogue import recommend
from stardelta.operators.changes import is_valid_rating_event
from stardelta.operators.profiles import distinct_users, filter_by_users
from stardelta.operators.recommendation import find_rank_changes
from stardelta.plans.definitions import (
    CSV_MOVIES,
    FEED_RATINGS,
    LATEST_EVENTS,
    USABLE_EVENTS,
    WITH_ALL_RATINGS,
    top_n_sql,
    matrix_sql,
    scored_sql,
)
from stardelta.plans.inputs import resolve_job_folder
from stardelta.sources.tables import read_table, read_valid_ratings
from stardelta.sources.text import MOVIES, parse_lines
from stardelta.streaming.replay import split_by_time

# Events that arrive at or after this cutoff are held out to evaluate the retrained model.
TESTED_FROM = datetime(2024, 1, 22, tzinfo=UTC)

_WITH_FEED_ADDED = f"""{WITH_ALL_RATINGS},
grown AS (
    SELECT user_id, movie_id, rating FROM valid UNION ALL SELECT user_id, movie_id, rating FROM {FEED_RATINGS})"""


def _changed_cells_sql(before: str, after: str) -> str:
    return f"""
SELECT movie_i, movie_j, coalesce(was.cardinality, 0) AS old_cardinality, coalesce(now.cardinality, 0) AS cardinality,
    now.deviation
FROM {matrix_sql(before)} was FULL JOIN {matrix_sql(after)} now USING (movie_i, movie_j)
WHERE movie_i < movie_j AND (was.cardinality IS DISTINCT FROM now.cardinality OR was.diff_sum <> now.diff_sum)"""


def _read_feed_batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    feed_df = read_table(spark, tables_dir, "rating_feed")
    return feed_df, content_addressed_name("feed", feed_df)


def _load_or_build_history(
    spark: SparkSession, tables_dir: str, path: str
) -> HistoryModel:
    history = HistoryModel(spark, path)
    history.start_from(read_table(spark, tables_dir, "ratings"))
    return history


def merge_rating_feed(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Merge feed batches into the current ratings table in arrival order and return the updated table."""
    current_ratings = CurrentRatings(spark, resolve_job_folder(spark, keep_dir))
    current_ratings.start_from(read_table(spark, tables_dir, "ratings"))
    # Stored timestamps have second precision, so ties within a second resolve to the event logged last.
    truncated_event_time = timestamp_seconds(unix_seconds("event_time"))
    feed_df = read_table(spark, tables_dir, "rating_feed").withColumn(
        "event_time", truncated_event_time
    )
    for batch_df in split_by_time(feed_df, "arrived_at"):
        current_ratings.merge(batch_df, content_addressed_name("feed", batch_df))
    return current_ratings.read()


MERGE_RATING_FEED_SQL = f"""{WITH_ALL_RATINGS}
SELECT user_id, movie_id, rating, rated_at, origin
FROM (SELECT *, 'stored' AS origin FROM valid UNION ALL BY NAME SELECT *, 'feed' AS origin FROM {USABLE_EVENTS})
QUALIFY rating IS NOT NULL AND row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1"""


def merge_movie_catalogue(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Upsert a newer CSV export into the stored catalogue and return each movie with its merge outcome."""
    catalogue = Catalogue(spark, resolve_job_folder(spark, keep_dir))
    catalogue.movies.replace(read_table(spark, tables_dir, "movies"), INITIAL_BATCH)
    return catalogue.merge(
        parse_lines(read_table(spark, tables_dir, "movie_csv_lines"), MOVIES, "csv")
    )


MERGE_MOVIE_CATALOGUE_SQL = f"""
WITH stored AS (SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM movies),
edition AS (
    SELECT * FROM {CSV_MOVIES} WHERE movie_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN edition USING (movie_id)
UNION ALL
SELECT e.movie_id, e.title, e.genres,
    CASE WHEN s.movie_id IS NULL THEN 'inserted'
        WHEN s.title IS NOT DISTINCT FROM e.title AND s.genres IS NOT DISTINCT FROM e.genres THEN 'unchanged'
        ELSE 'updated' END
FROM edition e LEFT JOIN stored s ON s.movie_id = e.movie_id"""


def deviation_matrix_append(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Incrementally add the feed's new ratings to the stored matrix and return the changed cells."""
    history = _load_or_build_history(
        spark, tables_dir, resolve_job_folder(spark, keep_dir)
    )
    feed_df, batch_id = _read_feed_batch(spark, tables_dir)
    history.add_events(feed_df, batch_id)
    return history.matrix.report(batch_id)


DEVIATION_MATRIX_APPEND_SQL = _WITH_FEED_ADDED + _changed_cells_sql("valid", "grown")


def deviation_matrix_corrections(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Apply rating upserts and deletes to the stored matrix of current ratings and return the changed cells."""
    model = CurrentModel(spark, resolve_job_folder(spark, keep_dir))
    model.start_from(read_table(spark, tables_dir, "ratings"))
    feed_df, batch_id = _read_feed_batch(spark, tables_dir)
    model.apply_events(feed_df, batch_id)
    model.matrix.compact()
    return model.matrix.report(batch_id)


DEVIATION_MATRIX_CORRECTIONS_SQL = f"""{WITH_ALL_RATINGS},
earlier AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
decided AS (
    SELECT user_id, movie_id,
        CASE WHEN e.event_id IS NULL OR e.rated_at < s.rated_at THEN s.rating ELSE e.rating END AS rating
    FROM earlier s FULL JOIN {LATEST_EVENTS} e USING (user_id, movie_id)),
later AS (SELECT * FROM decided WHERE rating IS NOT NULL) {_changed_cells_sql("earlier", "later")}"""


def forget_closed_accounts(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Purge closed accounts from the stored ratings and matrix, and return the changed cells."""
    history = _load_or_build_history(
        spark, tables_dir, resolve_job_folder(spark, keep_dir)
    )
    closed_accounts_df = (
        read_table(spark, tables_dir, "viewers")
        .where(col("closed_at").isNotNull())
        .select("user_id")
    )
    return history.forget(
        closed_accounts_df,
        content_addressed_name(
            f"closed-{history.ratings.next_version()}", closed_accounts_df
        ),
    ).changed_cells


FORGET_CLOSED_ACCOUNTS_SQL = f"""{WITH_ALL_RATINGS},
remaining AS (SELECT * FROM valid WHERE user_id NOT IN (SELECT user_id FROM viewers WHERE closed_at IS NOT NULL))
{_changed_cells_sql("valid", "remaining")}"""


def top_n_refresh(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Refresh the stored recommendations for users with ratings in the feed and return their rank changes."""
    job_dir = resolve_job_folder(spark, keep_dir)
    history = _load_or_build_history(spark, tables_dir, job_dir)
    recs_store = RecommendationStore(spark, f"{job_dir}/lists")
    recs_store.replace_all(recommend(history.model()), INITIAL_BATCH)
    previous_recs_df = recs_store.read()
    feed_df, batch_id = _read_feed_batch(spark, tables_dir)
    history.add_events(feed_df, batch_id)
    affected_users = distinct_users(history.ratings.read_batch(batch_id))
    recs_store.replace_for(
        affected_users.rows, recommend(history.model(affected_users)), batch_id
    )
    return find_rank_changes(
        filter_by_users(previous_recs_df, affected_users),
        filter_by_users(recs_store.read(), affected_users),
    )


TOP_N_REFRESH_SQL = f"""{_WITH_FEED_ADDED},
was AS {top_n_sql("valid", "matrix")},
now AS {top_n_sql("grown", matrix_sql("grown"))}
SELECT user_id, movie_id, was.rank AS old_rank, now.rank AS new_rank
FROM was FULL JOIN now USING (user_id, movie_id)
WHERE was.rank IS DISTINCT FROM now.rank AND user_id IN (SELECT user_id FROM {FEED_RATINGS})"""


def merge_duplicate_movies(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Deduplicate movies by title across the stored catalogue, ratings and matrix, and return the changed cells."""
    merger = MovieMerger(spark, resolve_job_folder(spark, keep_dir))
    batch_id = "same-titles"
    merger.catalogue.movies.replace(
        read_table(spark, tables_dir, "movies"), INITIAL_BATCH
    )
    merger.history.start_from(read_table(spark, tables_dir, "ratings"))
    merger.merge(batch_id)
    return merger.history.matrix.report(batch_id)


MERGE_DUPLICATE_MOVIES_SQL = f"""{WITH_ALL_RATINGS},
redirects AS (
    SELECT movie_id, min(movie_id) OVER (PARTITION BY lower(trim(title, ' '))) AS kept_id
    FROM movies WHERE trim(title, ' ') <> ''),
merged AS (
    SELECT user_id, coalesce(kept_id, movie_id) AS movie_id, rating FROM valid LEFT JOIN redirects USING (movie_id))
{_changed_cells_sql("valid", "merged")}"""


def retrain_and_promote(
    spark: SparkSession,
    tables_dir: str,
    keep_dir: str | None = None,
    tested_from: datetime = TESTED_FROM,
) -> DataFrame:
    """Retrain with feed ratings before the cutoff and promote the model if it beats the deployed one on the rest."""
    registry = ModelRegistry(spark, resolve_job_folder(spark, keep_dir))
    rating_cols = [*PAIR_KEYS, "rating"]
    history_df = read_valid_ratings(spark, tables_dir).select(rating_cols)
    deployed = registry.train(history_df)
    registry.serve(registry.in_service() or deployed)
    events_df = (
        read_table(spark, tables_dir, "rating_feed")
        .where(is_valid_rating_event())
        .distinct()
    )
    is_test = col("arrived_at") >= tested_from
    candidate = registry.train(
        history_df.unionByName(events_df.where(~is_test).select(rating_cols))
    )
    return registry.promote_if_better(deployed, candidate, events_df.where(is_test))


RETRAIN_AND_PROMOTE_SQL = f"""{WITH_ALL_RATINGS},
given AS (SELECT *, epoch_us(arrived_at) >= epoch_us(TIMESTAMP '2024-01-22') AS tests FROM {FEED_RATINGS}),
test AS (SELECT * FROM given WHERE tests),
grown AS (
    SELECT user_id, movie_id, rating FROM valid UNION ALL SELECT user_id, movie_id, rating FROM given WHERE NOT tests),
errors AS (
    SELECT a.rating - a.predicted_rating AS was, b.rating - b.predicted_rating AS now
    FROM {scored_sql("test", "valid", "matrix")} a
    JOIN {scored_sql("test", "grown", matrix_sql("grown"))} b USING (event_id)),
totals AS (
    SELECT count(*) AS n_test, count(was) AS n_was, count(now) AS n_now, count(was + now) AS n_common,
        round(sqrt(avg(was * was) FILTER (now IS NOT NULL)), 4) AS rmse_was,
        round(sqrt(avg(now * now) FILTER (was IS NOT NULL)), 4) AS rmse_now,
        coalesce(rmse_now < rmse_was, false) AS is_better
    FROM errors)
SELECT 'deployed' AS model, (SELECT count(*) FROM valid) AS n_train, n_test, n_was AS n_covered, n_common,
    rmse_was AS rmse, NOT is_better AS serving FROM totals
UNION ALL SELECT 'candidate', (SELECT count(*) FROM grown), n_test, n_now, n_common, rmse_now, is_better FROM totals"""
