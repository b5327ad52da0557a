"""Exploratory analysis of the ratings: row counts, splits, user skew, movie popularity and co-rating connectivity."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.operators.changes import is_valid_rating_event, aggregate_history
from stardelta.operators.insights import audiences, statistics
from stardelta.operators.insights.components import find_connected_components
from stardelta.operators.sampling import with_split_label, sample, split
from stardelta.plans.definitions import WITH_ALL_RATINGS, WITH_HOLDOUT, bucket_sql
from stardelta.plans.inputs import load_all_profiles, resolve_new_job_folder
from stardelta.sources.scratch import store
from stardelta.sources.tables import read_table, read_valid_ratings


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise counts, invalid rows, duplicates, rating range and sparsity in one row, as a check before training."""
    ratings_df = read_table(spark, tables_dir, "ratings")
    movies_df = read_table(spark, tables_dir, "movies")
    return statistics.summarise_dataset(ratings_df, movies_df)


DATASET_SUMMARY_SQL = f"""{WITH_ALL_RATINGS}
SELECT (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM movies) AS n_catalogue, count(*) AS n_valid,
    count(DISTINCT user_id) AS n_users, count(DISTINCT v.movie_id) AS n_rated_movies,
    count(DISTINCT (user_id, v.movie_id)) AS n_user_movies,
    count(DISTINCT v.movie_id) FILTER (m.movie_id IS NULL) AS n_unknown_movies,
    min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
    1 - n_user_movies / nullif(n_users * n_rated_movies, 0) AS sparsity
FROM valid v LEFT JOIN movies m ON v.movie_id = m.movie_id"""


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each valid rating as train or test using the deterministic 80/20 split."""
    return with_split_label(read_valid_ratings(spark, tables_dir))


SPLIT_TRAIN_TEST_SQL = f"{WITH_HOLDOUT} SELECT *, 'train' AS side FROM train UNION ALL SELECT *, 'test' FROM test"


def sample_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic 25% sample of the valid ratings for trial runs."""
    return sample(read_valid_ratings(spark, tables_dir), 0.25)


SAMPLE_RATINGS_SQL = (
    f"{WITH_ALL_RATINGS} SELECT * FROM valid WHERE {bucket_sql('sample42')} < 2500"
)


def user_pair_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rating pairs each user contributes to the matrix to identify accounts that skew it."""
    train_df, _ = split(read_valid_ratings(spark, tables_dir))
    return statistics.measure_pair_load(train_df)


USER_PAIR_LOAD_SQL = f"""{WITH_HOLDOUT},
users AS (SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies FROM train GROUP BY 1),
pairs AS (
    SELECT user_id, count(*) AS n, avg(abs(a.rating - b.rating)) AS difference
    FROM train a JOIN train b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1)
SELECT users.*, coalesce(n, 0) AS n_pairs, difference AS mean_abs_difference, n_pairs / sum(n) OVER () AS pair_share
FROM users LEFT JOIN pairs USING (user_id)"""


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rating statistics per movie, including a damped mean for non-personalised ranking."""
    return statistics.describe_movies(
        read_valid_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies")
    )


MOVIE_RATING_STATS_SQL = f"""{WITH_ALL_RATINGS}
SELECT movie_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
    stddev_pop(rating) AS stddev_rating, median(rating) AS median_rating,
    (coalesce(sum(rating), 0) + 25 * (SELECT avg(rating) FROM valid)) / (count(rating) + 25) AS damped_mean
FROM movies FULL JOIN valid USING (movie_id) GROUP BY 1, 2"""


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest rating per user and movie, with the first rating for comparison."""
    return aggregate_history(read_valid_ratings(spark, tables_dir))


LATEST_RATINGS_SQL = f"""{WITH_ALL_RATINGS}
SELECT user_id, movie_id, first(v.rating ORDER BY v.rated_at DESC NULLS LAST, v.rating DESC) AS rating,
    max(v.rated_at) AS rated_at, count(*) AS n_rows,
    first(v.rating ORDER BY v.rated_at NULLS FIRST, v.rating) AS first_rating
FROM valid v GROUP BY 1, 2"""


def approx_movie_audience(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per movie by merging persisted sketches of the rating history and feed."""
    history_sketches_df = audiences.build_audience_sketches(
        read_valid_ratings(spark, tables_dir), "history"
    )
    feed_sketches_df = audiences.build_audience_sketches(
        read_table(spark, tables_dir, "rating_feed").where(is_valid_rating_event()),
        "feed",
    )
    return audiences.estimate_audience_sizes(
        store(
            history_sketches_df.unionByName(feed_sketches_df),
            resolve_new_job_folder(spark, keep_dir),
        )
    )


def approx_frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find movie pairs co-rated by at least 1% of users, pruning infrequent movies before generating pairs."""
    return audiences.find_frequent_pairs(
        load_all_profiles(spark, tables_dir)
    ).withColumnRenamed("n_users", "approx_users")


APPROX_FREQUENT_PAIRS_SQL = f"""{WITH_ALL_RATINGS}
SELECT a.movie_id AS movie_i, b.movie_id AS movie_j, count(DISTINCT user_id) AS approx_users
FROM valid a JOIN valid b USING (user_id) WHERE a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING 100 * approx_users >= (SELECT count(DISTINCT user_id) FROM valid)"""


def co_rating_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of the movie co-rating graph; the model cannot recommend across them."""
    return find_connected_components(load_all_profiles(spark, tables_dir))
