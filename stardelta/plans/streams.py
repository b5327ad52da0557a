"""Streaming jobs that replay the logged rating feed and score requests. Each stops halfway and restarts.

Given the ``keep_dir`` of an earlier run, complete or not, a query resumes from that run's saved state.
"""

from pyspark.sql import DataFrame, SparkSession

from stardelta.plans.definitions import (
    DAT_RATINGS,
    ERROR_METRICS,
    FEED_RATINGS,
    LATEST_EVENTS,
    VALID_RATING_CONDITION,
    WITH_ALL_RATINGS,
    top_n_sql,
    matrix_sql,
    scored_sql,
)
from stardelta.plans.inputs import load_or_train_serving_model, resolve_job_folder
from stardelta.sources.tables import read_table
from stardelta.streaming.ingestion import (
    CurrentRatingStream,
    MatrixStream,
    RatingFileStream,
)
from stardelta.streaming.monitoring import (
    DailyErrorStream,
    OutcomeStream,
    TrendingStream,
)
from stardelta.streaming.replay import replay, replay_files
from stardelta.streaming.serving import RecommendationStream, ScoringStream

_EVENT_DAY = "DATE '1970-01-01' + floor(epoch_us(event_time) / 86400e6)::INT"


def _read_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    return read_table(spark, tables_dir, "rating_feed"), "arrived_at"


def _read_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    return read_table(spark, tables_dir, "score_requests"), "requested_at"


def stream_ingest_rating_files(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Ingest rating files exactly once as they land in a folder, maintaining running aggregates per movie."""
    job = RatingFileStream(spark, resolve_job_folder(spark, keep_dir))
    return replay_files(job, read_table(spark, tables_dir, "rating_dat_lines"))


STREAM_INGEST_RATING_FILES_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM {DAT_RATINGS} WHERE {VALID_RATING_CONDITION} GROUP BY 1"""


def stream_current_ratings(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Maintain the latest event per user-movie pair from a feed with late, duplicate and withdrawn ratings."""
    return replay(
        CurrentRatingStream(spark, resolve_job_folder(spark, keep_dir)),
        _read_feed(spark, tables_dir),
    )


STREAM_CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, event_id, make_timestamp(epoch_us(event_time)) AS event_time,
    rating IS NULL AS withdrawn, rating
FROM {LATEST_EVENTS}"""


def stream_deviation_matrix(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Build the upper-triangular deviation matrix incrementally from rating inserts, updates and deletes."""
    return replay(
        MatrixStream(spark, resolve_job_folder(spark, keep_dir)),
        _read_feed(spark, tables_dir),
    )


STREAM_DEVIATION_MATRIX_SQL = f"""
WITH standing AS (SELECT * FROM {LATEST_EVENTS} WHERE rating IS NOT NULL)
SELECT movie_i, movie_j, deviation, cardinality FROM {matrix_sql("standing")} WHERE movie_i < movie_j"""


def stream_score_requests(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Score every incoming request with a static model, falling back to the movie or global mean."""
    path = resolve_job_folder(spark, keep_dir)
    return replay(
        ScoringStream(load_or_train_serving_model(spark, tables_dir, path), path),
        _read_requests(spark, tables_dir),
    )


STREAM_SCORE_REQUESTS_SQL = f"""{WITH_ALL_RATINGS}
SELECT DISTINCT request_id, user_id, movie_id,
    coalesce(predicted_rating, movie_mean, (SELECT avg(rating) FROM valid)) AS score,
    CASE WHEN predicted_rating IS NOT NULL THEN 'model' WHEN movie_mean IS NOT NULL THEN 'movie_mean'
        ELSE 'global_mean' END AS origin
FROM {scored_sql("score_requests", "valid", "matrix")}
LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM valid GROUP BY 1) USING (movie_id)"""


def stream_user_top_n(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Update top-N recommendations for new and existing users as their ratings arrive, without retraining."""
    path = resolve_job_folder(spark, keep_dir)
    return replay(
        RecommendationStream(
            load_or_train_serving_model(spark, tables_dir, path), path
        ),
        _read_feed(spark, tables_dir),
    )


STREAM_USER_TOP_N_SQL = f"""{WITH_ALL_RATINGS},
given AS (SELECT user_id, movie_id, rating FROM {FEED_RATINGS}),
profile AS (SELECT user_id, movie_id, rating FROM valid SEMI JOIN given USING (user_id) UNION ALL SELECT * FROM given)
SELECT * FROM {top_n_sql("profile", "matrix")}"""


def stream_daily_error(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Track a deployed model's daily RMSE and coverage on incoming ratings."""
    path = resolve_job_folder(spark, keep_dir)
    return replay(
        DailyErrorStream(load_or_train_serving_model(spark, tables_dir, path), path),
        _read_feed(spark, tables_dir),
    )


STREAM_DAILY_ERROR_SQL = f"""{WITH_ALL_RATINGS}
SELECT event_day, n_test AS n_events, n_covered, rmse
FROM (
    SELECT {_EVENT_DAY} AS event_day, {ERROR_METRICS} FROM {scored_sql(FEED_RATINGS, "valid", "matrix")}
    WHERE event_time IS NOT NULL GROUP BY 1)"""


def stream_trending_movies(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Return the 10 most-rated movies per 7-day sliding window, as recommendations for cold-start users."""
    return replay(
        TrendingStream(spark, resolve_job_folder(spark, keep_dir)),
        _read_feed(spark, tables_dir),
    )


STREAM_TRENDING_MOVIES_SQL = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS rank,
    movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (
    SELECT {_EVENT_DAY} - unnest(range(7))::INT AS window_start, movie_id, rating
    FROM {FEED_RATINGS} WHERE epoch_us(arrived_at) - epoch_us(event_time) <= 72 * 3600e6)
GROUP BY window_start, movie_id QUALIFY rank <= 10"""


def stream_request_outcomes(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Join requests to the user's ratings of that movie within the next 24 hours, for online evaluation."""
    job = OutcomeStream(spark, resolve_job_folder(spark, keep_dir))
    return replay(job, _read_requests(spark, tables_dir), _read_feed(spark, tables_dir))


STREAM_REQUEST_OUTCOMES_SQL = f"""
SELECT DISTINCT request_id, event_id, user_id, movie_id, rating,
    (epoch_us(event_time) - epoch_us(requested_at)) // 1000000 AS delay_s, rating >= 3.5 AS liked
FROM score_requests JOIN {FEED_RATINGS} USING (user_id, movie_id)
WHERE epoch_us(event_time) - epoch_us(requested_at) BETWEEN 0 AND 86400e6"""
