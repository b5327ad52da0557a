"""Test queries without a SQL definition against brute-force references or by accuracy on held-out ratings."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from stardelta.operators.rivals.factors import FactorModel
from stardelta.operators.rivals.least_squares import FactorSettings
from stardelta.plans import evaluation, exploration, rivals
from stardelta.plans.definitions import (
    ERROR_METRICS,
    VALID_RATING_CONDITION,
    WITH_HOLDOUT,
    bucket_sql,
    precision_recall_sql,
)
from stardelta.plans.registry import all_queries, get_query_sql
from tests.support import brute_force
from tests.support.brute_force import USER_MOVIE_KEY, load_holdout_table, rmse
from tests.support.compare import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["medium", "odd"])
def case(request) -> tuple:
    """Return a session and tables directory: typical data with default tiling, or edge cases split into many tiles."""
    session_fixture = "tight_spark" if request.param == "odd" else "spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{request.param}_tables"
    )


def run(query, spark, tables_dir) -> pd.DataFrame:
    return query(spark, tables_dir).toArrow().to_pandas()


def assert_ranked(
    rankings: pd.DataFrame, group_col: str, score_col: str, item_col: str
) -> None:
    """Assert that each group has unique items ranked from 1 by descending score, with ties broken by ascending item."""
    ordered = rankings.sort_values(
        [group_col, score_col, item_col], ascending=[True, False, True]
    )
    assert list(ordered["rank"]) == list(ordered.groupby(group_col).cumcount() + 1)
    assert not rankings.duplicated([group_col, item_col]).any()


def test_approx_movie_audience_is_within_tolerance(case):
    exact_sql = f"""
        SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
        FROM (FROM ratings UNION ALL BY NAME FROM rating_feed WHERE change_kind = 'rate') WHERE {VALID_RATING_CONDITION} GROUP BY 1"""
    exact = run_sql(case[1], exact_sql).to_pandas()
    joined = run(exploration.approx_movie_audience, *case).merge(
        exact, on=["movie_id", "n_rows"], how="outer"
    )
    assert (
        (joined.approx_users - joined.n_users).abs()
        <= np.maximum(2, 0.05 * joined.n_users)
    ).all()


def test_connected_components_match_brute_force(case):
    expected = brute_force.find_connected_components(
        load_holdout_table(case[1], "valid")
    )
    assert len({component for _, component, _, _ in expected}) > 1
    assert_same_rows(exploration.co_rating_components(*case), expected)


def test_approx_error_quantiles_are_within_rank_tolerance(case):
    scored = load_holdout_table(case[1], "scored").dropna(subset="predicted_rating")
    errors = (scored.rating - scored.predicted_rating).abs()
    rows = rows_of(evaluation.approx_error_quantiles(*case))
    assert [row[:2] for row in rows] == [
        (quantile, len(errors)) for quantile in (0.5, 0.9, 0.95, 0.99)
    ]
    for quantile, n, estimate in rows:
        assert (errors < estimate - 1e-9).sum() <= (quantile + 0.002) * n + 1
        assert (errors <= estimate + 1e-9).sum() >= (quantile - 0.002) * n - 1


def test_bootstrap_interval_matches_normal_approximation(spark, medium_tables):
    scored = load_holdout_table(medium_tables, "scored").dropna(
        subset="predicted_rating"
    )
    exact = rmse(scored.rating, scored.predicted_rating)
    user_residuals = (
        ((scored.rating - scored.predicted_rating) ** 2 - exact**2)
        .groupby(scored.user_id)
        .sum()
    )
    standard_error = np.sqrt((user_residuals**2).sum()) / (2 * exact * len(scored))
    [(n_covered, actual_rmse, lower, upper)] = rows_of(
        evaluation.rmse_confidence_interval(spark, medium_tables)
    )
    assert (n_covered, actual_rmse) == (len(scored), pytest.approx(exact))
    assert lower == pytest.approx(
        exact - 1.96 * standard_error, abs=0.75 * standard_error
    )
    assert upper == pytest.approx(
        exact + 1.96 * standard_error, abs=0.75 * standard_error
    )


def test_bootstrap_interval_contains_exact_rmse_with_user_skew(tight_spark, odd_tables):
    [(n_covered, actual_rmse, lower, upper)] = rows_of(
        evaluation.rmse_confidence_interval(tight_spark, odd_tables)
    )
    exact = run_sql(
        odd_tables, f"{WITH_HOLDOUT} SELECT {ERROR_METRICS} FROM scored"
    ).drop_columns("n_test")
    assert_same_rows([(n_covered, actual_rmse)], exact)
    assert 0 < lower < actual_rmse < upper


def test_approx_user_neighbours_have_exact_similarities_and_are_near_optimal(case):
    exact = brute_force.jaccard_matrix(load_holdout_table(case[1], "valid"))
    neighbours = run(rivals.approx_user_neighbours, *case)
    indices = exact.index.get_indexer(neighbours.user_id), exact.index.get_indexer(
        neighbours.neighbour_id
    )
    np.testing.assert_allclose(neighbours.similarity, exact.to_numpy()[indices])
    assert (neighbours.similarity > 0).all() and neighbours["rank"].max() == 10
    assert_ranked(neighbours, "user_id", "similarity", "neighbour_id")
    assert (
        neighbours.similarity.sum() >= 0.85 * np.sort(exact.to_numpy())[:, -10:].sum()
    )


def test_user_based_predictions_match_brute_force_for_few_users(case):
    train = load_holdout_table(case[1], "train")
    test = load_holdout_table(case[1], "test")
    expected = (
        test.groupby(USER_MOVIE_KEY)
        .rating.mean()
        .reset_index()
        .merge(brute_force.user_based_predictions(train, test))
    )
    assert_same_rows(
        rivals.user_based_predictions(*case), expected.itertuples(index=False)
    )


def test_blend_covers_every_pair_and_includes_deviation_prediction(case):
    expected_sql = f"{WITH_HOLDOUT} SELECT user_id, movie_id, avg(rating), predicted_rating FROM scored GROUP BY ALL"
    blended = rivals.blended_predictions(*case).toArrow()
    assert_same_rows(
        blended.drop_columns("predicted_rating"), run_sql(case[1], expected_sql)
    )
    assert blended.to_pandas().predicted_rating.between(0.5, 5).all()


def test_blend_outperforms_deviation_model(spark, medium_tables):
    covered = run(rivals.blended_predictions, spark, medium_tables).dropna()
    assert rmse(covered.rating, covered.predicted_rating) <= 0.97 * rmse(
        covered.rating, covered.deviation_prediction
    )


def test_factor_model_predicts_every_pair_of_known_user_and_movie(
    tight_spark, odd_tables
):
    train = load_holdout_table(odd_tables, "train")
    test = load_holdout_table(odd_tables, "test")
    known = test[test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)]
    predictions = run(rivals.factor_model_predictions, tight_spark, odd_tables)
    expected = known.groupby(USER_MOVIE_KEY).rating.mean().reset_index()
    assert_same_rows(
        predictions[expected.columns].itertuples(index=False),
        expected.itertuples(index=False),
    )
    assert predictions.predicted_rating.between(0.5, 5).all()


def test_factor_model_outperforms_global_mean_baseline(spark, medium_tables):
    predictions = run(rivals.factor_model_predictions, spark, medium_tables)
    global_mean = load_holdout_table(medium_tables, "train").rating.mean()
    assert rmse(predictions.rating, predictions.predicted_rating) <= 0.92 * rmse(
        predictions.rating, global_mean
    )


def test_factor_top_n_size_is_capped_by_unseen_movie_count(spark, odd_tables):
    train = load_holdout_table(odd_tables, "train")
    top_n = run(rivals.factor_model_top_n, spark, odd_tables)
    n_unseen = train.movie_id.nunique() - train.groupby("user_id").movie_id.nunique()
    assert (
        top_n.groupby("user_id").size().to_dict() == n_unseen.clip(upper=10).to_dict()
    )
    assert (
        top_n.merge(train, on=USER_MOVIE_KEY).empty and np.isfinite(top_n.score).all()
    )


def test_factor_top_n_recommends_unseen_movies_with_high_holdout_ratings(
    spark, medium_tables
):
    train = load_holdout_table(medium_tables, "train")
    test = load_holdout_table(medium_tables, "test")
    top_n = run(rivals.factor_model_top_n, spark, medium_tables)
    assert top_n.groupby("user_id").size().to_dict() == dict.fromkeys(train.user_id, 10)
    assert top_n.merge(train, on=USER_MOVIE_KEY).empty
    assert_ranked(top_n, "user_id", "score", "movie_id")
    assert (
        test.merge(top_n, on=USER_MOVIE_KEY).rating.mean() >= test.rating.mean() + 0.3
    )


def test_tuning_reports_test_rmse_only_for_best_model(spark, medium_tables):
    report = run(rivals.factor_model_tuning, spark, medium_tables)
    [best_trial] = report[report.chosen].itertuples()
    assert len(report) == 6 and report.test_rmse.count() == 1
    assert best_trial.validation_rmse == report.validation_rmse.min()
    global_mean = load_holdout_table(medium_tables, "train").rating.mean()
    assert best_trial.test_rmse <= 0.95 * rmse(
        load_holdout_table(medium_tables, "test").rating, global_mean
    )


def test_tuning_saves_best_model_and_reports_rmse_over_individual_ratings(
    spark, odd_tables, tmp_path
):
    best_trial = (
        rivals.factor_model_tuning(spark, odd_tables, f"{tmp_path}/model")
        .where("chosen")
        .first()
    )
    saved_model = FactorModel.load(spark, f"{tmp_path}/model")
    assert saved_model.settings == (
        FactorSettings(best_trial.n_factors, best_trial.regularisation),
    )
    known_sql = f"""{WITH_HOLDOUT}, learned AS (FROM valid WHERE {bucket_sql()} < 6400)
        FROM test SEMI JOIN learned a USING (user_id) SEMI JOIN learned b USING (movie_id)"""
    known = run_sql(odd_tables, known_sql)
    scored = saved_model.predict(spark.createDataFrame(known)).toArrow().to_pandas()
    assert best_trial.n_test == known.num_rows
    assert best_trial.test_rmse == pytest.approx(
        rmse(scored.rating, scored.predicted_rating)
    )


def test_every_rated_movie_has_ten_neighbours(tight_spark, odd_tables):
    neighbours = run(rivals.factor_similar_movies, tight_spark, odd_tables)
    rated_movie_ids = load_holdout_table(odd_tables, "valid").movie_id
    assert neighbours.groupby("movie_id").size().to_dict() == dict.fromkeys(
        rated_movie_ids, 10
    )
    assert (neighbours.movie_id != neighbours.neighbour_id).all()
    assert_ranked(neighbours, "movie_id", "similarity", "neighbour_id")


def test_algorithm_comparison_matches_sql_for_exact_methods(spark, odd_tables):
    report = {
        row[0]: row[1:]
        for row in rows_of(rivals.algorithm_comparison(spark, odd_tables))
    }
    assert set(report) == {
        "weighted_deviation",
        "user_based",
        "item_based",
        "factor_model",
    }
    assert len({n_test for n_test, *_ in report.values()}) == 1
    for method, sql in {
        "weighted_deviation": "FROM scored",
        "item_based": rivals.ITEM_BASED_PREDICTIONS_SQL,
    }.items():
        expected_sql = f"""{WITH_HOLDOUT},
            answers AS (SELECT DISTINCT user_id, movie_id, round(predicted_rating, 9) AS predicted_rating FROM ({sql})),
            tested AS (FROM test LEFT JOIN answers USING (user_id, movie_id))
            SELECT n_test, n_covered, round(rmse, 4), round(precision_at_k, 4), round(recall_at_k, 4)
            FROM (SELECT {ERROR_METRICS} FROM tested) POSITIONAL JOIN {precision_recall_sql("tested", 10)}"""
        assert_same_rows([report[method]], run_sql(odd_tables, expected_sql))


def test_empty_input_returns_no_rows_except_for_fixed_size_reports(spark, empty_tables):
    report_row_counts = {
        "approx_error_quantiles": 4,
        "rmse_confidence_interval": 1,
        "factor_model_tuning": 6,
        "algorithm_comparison": 4,
    }
    queries = {
        name: query for name, query in all_queries().items() if not get_query_sql(query)
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        row_counts = dict(
            zip(
                queries,
                pool.map(
                    lambda query: len(rows_of(query(spark, empty_tables))),
                    queries.values(),
                ),
            )
        )
    assert row_counts == dict.fromkeys(queries, 0) | report_row_counts
