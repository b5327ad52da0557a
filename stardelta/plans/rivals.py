"""Benchmarks for the deviation model: mean baselines, neighbourhood models and matrix factorization."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.functions.metrics import round_metrics
from stardelta.operators.rivals import (
    baselines,
    factor_search,
    item_neighbours,
    user_neighbours,
)
from stardelta.operators.rivals.blending import predict_blended
from stardelta.operators.rivals.comparison import DEVIATION_METHOD, compare_methods
from stardelta.operators.rivals.factors import FactorModel
from stardelta.operators.rivals.least_squares import FactorSettings
from stardelta.operators.rivals.similar_movies import similar_by_factors
from stardelta.plans.definitions import WITH_HOLDOUT, clip_sql
from stardelta.plans.inputs import (
    load_all_profiles,
    fit_holdout_model,
    resolve_new_job_folder,
    score_holdout_ratings,
    load_standard_holdout,
)
from stardelta.sources.tables import read_valid_ratings

FACTOR_GRID = tuple(
    FactorSettings(n_factors, penalty)
    for n_factors in (5, 10)
    for penalty in (0.05, 0.1, 0.2)
)

_TEST_PAIRS = (
    "(SELECT user_id, movie_id, avg(rating) AS rating FROM test GROUP BY 1, 2)"
)
_WITH_COSINES = f"""{WITH_HOLDOUT},
means AS (
    SELECT user_id, movie_id, avg(rating) AS x, sqrt(sum(avg(rating) ** 2) OVER (PARTITION BY movie_id)) AS norm
    FROM train GROUP BY 1, 2),
cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.x * b.x) / max(a.norm * b.norm) AS similarity,
        count(*) AS n_common
    FROM means a JOIN means b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2)"""


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the deviation model with the global, user and movie mean baselines on the same holdout ratings."""
    holdout, scored_df = score_holdout_ratings(spark, tables_dir)
    return baselines.compare_with_mean_baselines(
        scored_df, holdout.train, DEVIATION_METHOD
    )


BASELINE_COMPARISON_SQL = WITH_HOLDOUT + " UNION ALL ".join(
    f"""
SELECT '{method}' AS method, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT rating - {prediction} AS miss FROM scored s WHERE predicted_rating IS NOT NULL)"""
    for method, prediction in {
        DEVIATION_METHOD: "predicted_rating",
        "global_mean": "(SELECT avg(rating) FROM train)",
        "user_mean": "(SELECT avg(rating) FROM train WHERE user_id = s.user_id)",
        "movie_mean": "(SELECT avg(rating) FROM train WHERE movie_id = s.movie_id)",
    }.items()
)


def bias_baseline_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every holdout pair as the global mean plus fitted user and movie biases."""
    holdout = load_standard_holdout(spark, tables_dir)
    return baselines.BiasModel.fit(holdout.train).predict(holdout.test_pairs().rows)


_OFFSET_STEPS = ",".join(
    f"""
movies_{step} AS MATERIALIZED (
    SELECT movie_id, sum(surplus - shift) / (count(*) + 25) AS shift
    FROM centred JOIN users_{step - 1} USING (user_id) GROUP BY 1),
users_{step} AS MATERIALIZED (
    SELECT user_id, sum(surplus - shift) / (count(*) + 10) AS shift
    FROM centred JOIN movies_{step} USING (movie_id) GROUP BY 1)"""
    for step in range(1, 11)
)
BIAS_BASELINE_FIT_SQL = f"""{WITH_HOLDOUT},
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS surplus FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM train), {_OFFSET_STEPS}
SELECT user_id, movie_id, rating, {clip_sql("total")} AS predicted_rating
FROM (
    SELECT t.*, (SELECT avg(rating) FROM train) + coalesce(u.shift, 0) + coalesce(m.shift, 0) AS total
    FROM {_TEST_PAIRS} t LEFT JOIN users_10 u USING (user_id) LEFT JOIN movies_10 m USING (movie_id))"""


def blended_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every holdout pair with a learned blend of the deviation model and the user and movie means."""
    holdout, model = fit_holdout_model(spark, tables_dir)
    return predict_blended(model, holdout.test_pairs())


def item_cosine_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbours by cosine similarity of the training ratings."""
    return item_neighbours.nearest_movies(
        load_standard_holdout(spark, tables_dir).train
    )


ITEM_COSINE_NEIGHBOURS_SQL = f"""{_WITH_COSINES}
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
    neighbour_id, similarity, n_common
FROM cosines QUALIFY rank <= 20"""


def item_based_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict holdout pairs from the 20 most similar movies that the user has rated."""
    holdout = load_standard_holdout(spark, tables_dir)
    return item_neighbours.predict_item_based(holdout.train, holdout.test_pairs())


ITEM_BASED_PREDICTIONS_SQL = f"""{_WITH_COSINES}
SELECT user_id, movie_id, rating, count(*) AS n_neighbours, sum(similarity * x) / sum(similarity) AS predicted_rating
FROM (
    SELECT t.*, similarity, x
    FROM {_TEST_PAIRS} t JOIN means r ON r.user_id = t.user_id
    JOIN cosines c ON c.movie_id = t.movie_id AND neighbour_id = r.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY t.user_id, t.movie_id ORDER BY round(similarity, 9) DESC, neighbour_id) <= 20)
GROUP BY 1, 2, 3"""


def approx_user_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours by viewing history."""
    return user_neighbours.find_nearest_users(load_all_profiles(spark, tables_dir))


def user_based_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict holdout pairs from the 50 most similar users who rated the movie."""
    holdout = load_standard_holdout(spark, tables_dir)
    return user_neighbours.predict_user_based(holdout.train, holdout.test_pairs())


def factor_model_predictions(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a factor model, then predict the holdout pairs of known users and movies."""
    path = resolve_new_job_folder(spark, keep_dir)
    holdout = load_standard_holdout(spark, tables_dir)
    FactorModel.fit(holdout.train).save(path)
    return (
        FactorModel.load(spark, path)
        .predict(holdout.test_pairs().rows)
        .drop("candidate")
    )


def factor_model_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend each user's top 10 unseen movies using a factor model fitted on the training set."""
    train_df = load_standard_holdout(spark, tables_dir).train
    return factor_search.recommend_by_factors(FactorModel.fit(train_df), train_df)


def factor_model_tuning(
    spark: SparkSession, tables_dir: str, keep_dir: str | None = None
) -> DataFrame:
    """Grid-search six factor models on a validation set, then test and save only the best one."""
    path = resolve_new_job_folder(spark, keep_dir)
    report_df, best_model = factor_search.tune_factors(
        read_valid_ratings(spark, tables_dir), FACTOR_GRID
    )
    best_model.save(path)
    return report_df


def factor_similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours in latent factor space, which requires no common raters."""
    return similar_by_factors(FactorModel.fit(load_all_profiles(spark, tables_dir)))


def algorithm_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report RMSE, precision and recall for the deviation, user-based, item-based and factor models."""
    report_df = compare_methods(load_standard_holdout(spark, tables_dir)).drop(
        "n_users"
    )
    return report_df.withColumns(
        round_metrics("rmse", "precision_at_10", "recall_at_10")
    )
