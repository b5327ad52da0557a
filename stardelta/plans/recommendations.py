"""Top-N recommendation queries: movies per user and users per movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from stardelta.functions.labels import parse_genres
from stardelta.operators import catalogue, new_releases, recommendation
from stardelta.plans.definitions import (
    MOVIE_GENRES,
    WITH_ALL_RATINGS,
    WITH_HOLDOUT,
    clip_sql,
    top_n_sql,
    predictions_sql,
    unseen_predictions_sql,
)
from stardelta.plans.inputs import (
    load_all_profiles,
    fit_full_model,
    fit_holdout_model,
    load_standard_holdout,
)
from stardelta.sources.tables import read_table

WELL_SUPPORTED_FROM = 5


def top_n_titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 unseen movies per user, with title and genres."""
    _, model = fit_holdout_model(spark, tables_dir)
    return recommendation.with_titles(
        catalogue.recommend(model), read_table(spark, tables_dir, "movies")
    )


TOP_N_TITLED_SQL = f"""{WITH_HOLDOUT}
SELECT user_id, rank, movie_id, title, genres, predicted_rating
FROM {top_n_sql("train", "matrix")} LEFT JOIN movies USING (movie_id)"""


def top_n_one_user(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """Compute one user's top 10 unseen movies on demand from the whole training set, without building the matrix."""
    recs_df = recommendation.recommend_for_user(
        load_standard_holdout(spark, tables_dir).train, user_id
    )
    return recommendation.with_titles(recs_df, read_table(spark, tables_dir, "movies"))


TOP_N_ONE_USER_SQL = f"{TOP_N_TITLED_SQL} WHERE user_id = 1"


def top_n_well_supported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 unseen movies per user, pruning low-support cells so a single rating cannot dominate."""
    return catalogue.recommend(
        fit_full_model(spark, tables_dir).pruned(WELL_SUPPORTED_FROM)
    )


TOP_N_WELL_SUPPORTED_SQL = f"""{WITH_ALL_RATINGS},
supported AS (SELECT * FROM matrix WHERE cardinality >= {WELL_SUPPORTED_FROM})
SELECT * FROM {top_n_sql("valid", "supported")}"""


def top_n_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend 10 movies per open account, falling back to popular movies when there are too few predictions."""
    open_accounts_df = read_table(spark, tables_dir, "viewers").where(
        col("closed_at").isNull()
    )
    return recommendation.recommend_with_fallback(
        fit_full_model(spark, tables_dir), open_accounts_df
    )


TOP_N_WITH_FALLBACK_SQL = f"""{WITH_ALL_RATINGS},
candidates AS (
    SELECT user_id, unnest((SELECT list(DISTINCT movie_id) FROM valid)) AS movie_id
    FROM viewers WHERE closed_at IS NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC NULLS LAST,
        CASE WHEN predicted_rating IS NULL THEN popularity END DESC, movie_id)::INT AS rank,
    movie_id, CASE WHEN predicted_rating IS NULL THEN 'popular' ELSE 'model' END AS origin, predicted_rating
FROM (SELECT * FROM candidates ANTI JOIN valid USING (user_id, movie_id))
JOIN (SELECT movie_id, count(*) AS popularity FROM valid GROUP BY 1) USING (movie_id)
LEFT JOIN {predictions_sql("valid", "matrix")} USING (user_id, movie_id)
QUALIFY rank <= 10"""


def top_n_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 3 unseen movies per user and genre."""
    genre = explode(parse_genres(col("genres")))
    movie_genres_df = read_table(spark, tables_dir, "movies").select(
        "movie_id", genre.alias("shelf")
    )
    return catalogue.recommend_per_category(
        fit_full_model(spark, tables_dir), movie_genres_df
    ).withColumnRenamed("shelf", "genre")


TOP_N_PER_GENRE_SQL = f"""{WITH_ALL_RATINGS}
SELECT user_id, genre,
    row_number() OVER (PARTITION BY user_id, genre ORDER BY predicted_rating DESC, movie_id)::INT AS rank,
    movie_id, predicted_rating
FROM {unseen_predictions_sql("valid", "matrix")} JOIN {MOVIE_GENRES} USING (movie_id) QUALIFY rank <= 3"""


def top_audience_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each movie's target audience: the top 50 users by predicted rating who have not rated it."""
    return catalogue.recommend_users(fit_full_model(spark, tables_dir))


TOP_AUDIENCE_PER_MOVIE_SQL = f"""{WITH_ALL_RATINGS}
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY predicted_rating DESC, support DESC, user_id)::INT AS rank,
    user_id, predicted_rating, support
FROM {unseen_predictions_sql("valid", "matrix")} QUALIFY rank <= 50"""


def rerank_slates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerank each page view's candidate slate and return its top 3 unseen movies."""
    return recommendation.rerank(
        fit_full_model(spark, tables_dir),
        read_table(spark, tables_dir, "score_requests"),
    )


RERANK_SLATES_SQL = f"""{WITH_ALL_RATINGS}
SELECT slate_id, user_id,
    row_number() OVER (PARTITION BY slate_id, user_id ORDER BY predicted_rating DESC, movie_id)::INT AS rank,
    movie_id, predicted_rating
FROM (SELECT DISTINCT slate_id, user_id, movie_id FROM score_requests ANTI JOIN valid USING (user_id, movie_id))
JOIN {predictions_sql("valid", "matrix", "score_requests")} USING (user_id, movie_id) QUALIFY rank <= 3"""


def recommendation_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each movie's recommendation count with its rating count to detect under- and overexposure."""
    holdout, model = fit_holdout_model(spark, tables_dir)
    return recommendation.measure_exposure(
        catalogue.recommend(model),
        holdout.train,
        read_table(spark, tables_dir, "movies"),
    )


RECOMMENDATION_EXPOSURE_SQL = f"""{WITH_HOLDOUT},
lists AS {top_n_sql("train", "matrix")}
SELECT movie_id, (SELECT count(*) FROM train t WHERE t.movie_id = m.movie_id) AS n_ratings, count(rank) AS n_lists,
    avg(rank) AS mean_rank, count(rank) / (SELECT nullif(count(DISTINCT user_id), 0) FROM lists) AS list_share
FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM train) m LEFT JOIN lists USING (movie_id)
GROUP BY movie_id"""


def new_release_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 cold-start movies (those with no ratings) per user, based on genre affinity."""
    return new_releases.recommend_unrated(
        load_all_profiles(spark, tables_dir), read_table(spark, tables_dir, "movies")
    )


NEW_RELEASE_RECOMMENDATIONS_SQL = f"""{WITH_ALL_RATINGS},
residuals AS (SELECT *, rating - avg(rating) OVER (PARTITION BY movie_id) AS residual FROM valid),
users AS (SELECT user_id, avg(residual) AS level FROM residuals GROUP BY 1),
tastes AS (
    SELECT user_id, genre, sum(residual) AS total, count(*) AS n
    FROM residuals JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY ALL),
affinities AS (
    SELECT user_id, movie_id, avg((coalesce(total, 0) + 10 * level) / (coalesce(n, 0) + 10)) AS affinity
    FROM users CROSS JOIN (SELECT * FROM {MOVIE_GENRES} ANTI JOIN valid USING (movie_id))
    LEFT JOIN tastes USING (user_id, genre) GROUP BY ALL),
predicted AS (
    SELECT *, {clip_sql("affinity + overall")} AS predicted_rating
    FROM affinities, (SELECT avg(rating) AS overall FROM valid))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(predicted_rating, 9) DESC, movie_id)::INT
    AS rank, movie_id, predicted_rating
FROM predicted QUALIFY rank <= 10"""
