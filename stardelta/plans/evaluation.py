"""Evaluation metrics and error analysis for the deviation model on the 20% holdout set."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.functions.metrics import round_metrics, has_prediction, null_to_zero
from stardelta.operators.catalogue import recommend
from stardelta.operators.evaluation import measures, uncertainty
from stardelta.plans.definitions import (
    ERROR_METRICS,
    MOVIE_GENRES,
    WITH_HOLDOUT,
    top_n_sql,
    precision_recall_sql,
)
from stardelta.plans.inputs import (
    fit_holdout_model,
    score_holdout_pairs,
    score_holdout_ratings,
)
from stardelta.sources.tables import read_table

LIST_LENGTHS = (1, 3, 5, 10)
ERROR_QUANTILES = (0.5, 0.9, 0.95, 0.99)


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the actual and predicted rating for each holdout row that has a prediction."""
    _, scored_df = score_holdout_ratings(spark, tables_dir)
    return scored_df.where(has_prediction())


HOLDOUT_PREDICTIONS_SQL = f"""{WITH_HOLDOUT}
SELECT user_id, movie_id, rating, predicted_rating FROM scored WHERE predicted_rating IS NOT NULL"""


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row with the train, test and covered row counts, plus RMSE and MAE on the covered rows."""
    holdout, scored_df = score_holdout_ratings(spark, tables_dir)
    n_train = (
        holdout.train.totals()
        .select(null_to_zero("n_ratings"))
        .scalar()
        .alias("n_train")
    )
    return (
        measures.compute_error_metrics(scored_df)
        .select(n_train, "*")
        .withColumns(round_metrics("rmse", "mae"))
    )


HOLDOUT_RMSE_SQL = f"""{WITH_HOLDOUT}
SELECT (SELECT count(*) FROM train) AS n_train, n_test, n_covered, round(rmse, 4) AS rmse, round(mae, 4) AS mae
FROM (SELECT {ERROR_METRICS}, avg(abs(rating - predicted_rating)) AS mae FROM scored)"""


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error without a full sort."""
    _, scored_df = score_holdout_ratings(spark, tables_dir)
    return uncertainty.error_quantiles(scored_df, ERROR_QUANTILES)


def rmse_confidence_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute holdout RMSE with a 95% confidence interval from 500 bootstrap resamples of users."""
    _, scored_df = score_holdout_pairs(spark, tables_dir)
    return uncertainty.bootstrap_rmse(scored_df)


def precision_recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision@k and recall@k for several values of k, ranking each user's holdout movies."""
    holdout, scored_df = score_holdout_pairs(spark, tables_dir)
    return measures.precision_recall_by_k(
        scored_df, holdout.test.n_movies, LIST_LENGTHS
    )


PRECISION_RECALL_AT_K_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    f" SELECT {k} AS k, * FROM {precision_recall_sql('scored', k)}"
    for k in LIST_LENGTHS
)


def precision_recall_all_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision@10 and recall@10 with all unseen movies as candidates."""
    holdout, model = fit_holdout_model(spark, tables_dir)
    return measures.evaluate_recommendations(recommend(model), holdout.test)


PRECISION_RECALL_ALL_UNSEEN_SQL = f"""{WITH_HOLDOUT},
users AS (
    SELECT count(rank) AS listed, count(is_liked) AS liked, count(rank) FILTER (is_liked) AS hits
    FROM {top_n_sql("train", "matrix")}
    FULL JOIN (SELECT DISTINCT user_id, movie_id, true AS is_liked FROM test WHERE rating >= 3.5)
        USING (user_id, movie_id)
    GROUP BY user_id)
SELECT count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg(coalesce(hits / nullif(listed, 0), 0)) AS precision_at_10, avg(hits / liked) AS recall_at_10
FROM users WHERE liked > 0"""


def ranking_quality_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute NDCG@10 and reciprocal rank over each user's holdout movies."""
    holdout, scored_df = score_holdout_pairs(spark, tables_dir)
    return measures.compute_ranking_metrics(scored_df, holdout.test.n_movies)


RANKING_QUALITY_PER_USER_SQL = f"""{WITH_HOLDOUT},
placed AS (
    SELECT user_id, avg(rating) AS gain,
        row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id) AS place,
        row_number() OVER (PARTITION BY user_id ORDER BY avg(rating) DESC) AS ideal
    FROM scored WHERE predicted_rating IS NOT NULL GROUP BY user_id, movie_id, predicted_rating)
SELECT user_id, count(*) AS n_ranked,
    sum(gain / log2(place + 1)) FILTER (place <= 10) / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg_at_10,
    coalesce(1 / min(place) FILTER (place <= 10 AND gain >= 3.5), 0) AS reciprocal_rank
FROM placed GROUP BY 1"""


def rating_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a confusion matrix of actual versus predicted holdout ratings for plotting as a heatmap."""
    _, scored_df = score_holdout_ratings(spark, tables_dir)
    return measures.rating_confusion_matrix(scored_df)


RATING_HEATMAP_SQL = f"""{WITH_HOLDOUT}
SELECT *, n_ratings / sum(n_ratings) OVER (PARTITION BY actual_stars) AS row_share
FROM (
    SELECT floor(rating * 2 + 0.5) / 2 AS actual_stars, floor(predicted_rating * 2 + 0.5) / 2 AS predicted_stars,
        count(*) AS n_ratings
    FROM scored WHERE predicted_rating IS NOT NULL GROUP BY 1, 2)"""


def holdout_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the holdout pairs excluded from the error metrics, with the reason each has no prediction."""
    holdout, scored_df = score_holdout_pairs(spark, tables_dir)
    return measures.find_coverage_gaps(scored_df, holdout.train)


HOLDOUT_COVERAGE_GAPS_SQL = f"""{WITH_HOLDOUT}
SELECT user_id, movie_id, count(*) AS n_rows,
    CASE WHEN new_user AND new_movie THEN 'new_both' WHEN new_user THEN 'new_user'
        WHEN new_movie THEN 'new_movie' ELSE 'no_link' END AS reason
FROM (
    SELECT *, user_id NOT IN (SELECT user_id FROM train) AS new_user,
        movie_id NOT IN (SELECT movie_id FROM train) AS new_movie
    FROM scored WHERE predicted_rating IS NULL)
GROUP BY ALL"""


def error_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error and coverage by user activity and movie popularity."""
    holdout, scored_df = score_holdout_pairs(spark, tables_dir)
    return measures.errors_by_activity(scored_df, holdout.train)


_BAND = "list_max([1::BIGINT << bits FOR bits IN range(0, 62, 2) IF 1::BIGINT << bits <= n]) AS band"
ERROR_BY_ACTIVITY_SQL = f"""{WITH_HOLDOUT}
SELECT coalesce(u.band, 0) AS user_band, coalesce(m.band, 0) AS movie_band, {ERROR_METRICS}
FROM scored
LEFT JOIN (SELECT user_id, {_BAND} FROM (SELECT user_id, count(*) AS n FROM train GROUP BY 1)) u USING (user_id)
LEFT JOIN (SELECT movie_id, {_BAND} FROM (SELECT movie_id, count(*) AS n FROM train GROUP BY 1)) m USING (movie_id)
GROUP BY 1, 2"""


def error_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error, coverage and bias by genre."""
    _, scored_df = score_holdout_pairs(spark, tables_dir)
    return measures.errors_by_genre(scored_df, read_table(spark, tables_dir, "movies"))


ERROR_BY_GENRE_SQL = f"""{WITH_HOLDOUT}
SELECT coalesce(g.genre, '(none)') AS genre, {ERROR_METRICS},
    avg(rating) FILTER (predicted_rating IS NOT NULL) AS mean_rating, avg(predicted_rating) AS mean_prediction
FROM scored LEFT JOIN {MOVIE_GENRES} g USING (movie_id) GROUP BY 1"""


def error_by_viewer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error and coverage by gender and age group, with subtotals, to check fairness across segments."""
    _, scored_df = score_holdout_pairs(spark, tables_dir)
    return measures.errors_by_segment(
        scored_df, read_table(spark, tables_dir, "viewers")
    )


ERROR_BY_VIEWER_SEGMENT_SQL = f"""{WITH_HOLDOUT},
described AS (
    SELECT scored.*,
        CASE WHEN upper(trim(gender, ' ')) IN ('F', 'M', 'X') THEN upper(trim(gender, ' ')) ELSE 'unknown' END AS g,
        CASE WHEN age_years BETWEEN 10 AND 99 THEN (age_years // 10) || '0s' ELSE 'unknown' END AS a
    FROM scored LEFT JOIN viewers USING (user_id))
SELECT coalesce(g, 'all') AS gender, coalesce(a, 'all') AS age_group, {ERROR_METRICS}
FROM described GROUP BY CUBE (g, a) HAVING count(*) > 0"""
