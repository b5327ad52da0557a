"""Tests for properties of the alternative models and graph search that query-level tests do not cover."""

from dataclasses import replace

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stardelta.operators.deviation import DeviationModel
from stardelta.operators.insights.components import find_connected_components
from stardelta.operators.prediction import predict
from stardelta.operators.profiles import Profiles, distinct_pairs
from stardelta.operators.rivals.blending import predict_blended
from stardelta.operators.rivals.comparison import compare_methods
from stardelta.operators.rivals.factor_search import recommend_by_factors
from stardelta.operators.rivals.factors import FactorModel
from stardelta.operators.rivals.least_squares import (
    FactorSettings,
    _partial_movie_equations,
)
from stardelta.operators.rivals.similar_movies import similar_by_factors
from stardelta.operators.rivals.user_neighbours import (
    find_nearest_users,
    predict_user_based,
)
from stardelta.plans.inputs import load_all_profiles, load_standard_holdout
from stardelta.sources import files
from stardelta.sources.scratch import scratch_path, store
from tests.support import brute_force
from tests.support.brute_force import USER_MOVIE_KEY, load_holdout_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import SAMPLE_RATINGS, table

CANDIDATES = (FactorSettings(4, 0.01), FactorSettings(2, 0.1))


@pytest.fixture(scope="module")
def profiles(tight_spark, odd_tables) -> Profiles:
    return load_all_profiles(tight_spark, odd_tables)


@pytest.fixture(scope="module")
def factors(profiles) -> FactorModel:
    return FactorModel.fit(profiles, CANDIDATES, n_iterations=2)


def collect_candidate_vectors(
    vectors_df: DataFrame, candidate: int = 0
) -> dict[int, np.ndarray]:
    return {
        key: np.array(vector)
        for candidate_index, key, vector in rows_of(vectors_df)
        if candidate_index == candidate
    }


def rank_top_n(query_id: int, scores: dict[int, float], n: int) -> list[tuple]:
    top_movies = sorted(scores, key=lambda movie: (-scores[movie], movie))[:n]
    return [
        (query_id, rank, movie, scores[movie])
        for rank, movie in enumerate(top_movies, 1)
    ]


def test_factors_are_independent_of_tiling_and_other_candidates(
    spark, odd_tables, factors
):
    standalone_model = FactorModel.fit(
        load_all_profiles(spark, odd_tables), CANDIDATES[1:], n_iterations=2
    )
    pd.testing.assert_frame_equal(
        pd.DataFrame(collect_candidate_vectors(standalone_model.users)),
        pd.DataFrame(collect_candidate_vectors(factors.users, 1)),
    )


def test_factor_model_save_and_load_preserves_settings_and_vectors(
    spark, factors, tmp_path
):
    factors.only(1).save(f"{tmp_path}/model")
    loaded = FactorModel.load(spark, f"{tmp_path}/model")
    assert (loaded.settings, loaded.mean) == (CANDIDATES[1:], factors.mean)
    assert rows_of(loaded.movies) == rows_of(factors.only(1).movies)


def test_factor_recommendations_are_top_scoring_unseen_movies(factors, profiles):
    movie_vectors = collect_candidate_vectors(factors.movies)
    seen_pairs = set(rows_of(profiles.rows.select(*USER_MOVIE_KEY)))
    expected = []
    for user, user_vector in collect_candidate_vectors(factors.users).items():
        scores = {
            movie: factors.mean
            + user_vector[0]
            + movie_vector[0]
            + user_vector[1:] @ movie_vector[1:]
            for movie, movie_vector in movie_vectors.items()
        }
        expected += rank_top_n(
            user,
            {
                movie: score
                for movie, score in scores.items()
                if (user, movie) not in seen_pairs
            },
            3,
        )
    assert_same_rows(recommend_by_factors(factors, profiles, n=3), expected)


def test_similar_movies_have_highest_cosine_similarity(factors):
    movie_vectors = collect_candidate_vectors(factors.movies)
    unit_vectors = {
        movie: vector[1:] / np.linalg.norm(vector[1:])
        for movie, vector in movie_vectors.items()
    }
    expected = []
    for movie, query_vector in unit_vectors.items():
        expected += rank_top_n(
            movie,
            {
                other: query_vector @ vector
                for other, vector in unit_vectors.items()
                if other != movie
            },
            3,
        )
    assert_same_rows(similar_by_factors(factors, n=3), expected)


@pytest.mark.parametrize("n_movies", [4_000, 40_000])
def test_similar_movies_have_high_recall_across_catalogue_sizes(
    spark, factors, n_movies
):
    vectors = np.random.default_rng(0).standard_normal((n_movies, 9))
    vectors[:, 1:] /= np.linalg.norm(vectors[:, 1:], axis=1, keepdims=True)
    movies_pdf = pd.DataFrame(
        {"candidate": 0, "movie_id": range(n_movies), "vector": vectors.tolist()}
    )
    model = replace(
        factors,
        movies=spark.createDataFrame(movies_pdf),
        settings=(FactorSettings(),),
        n_movies=n_movies,
    )
    retrieved_pairs = set(
        rows_of(
            similar_by_factors(model)
            .where("movie_id < 300")
            .select("movie_id", "neighbour_id")
        )
    )
    exact_neighbours = np.argsort(-vectors[:300, 1:] @ vectors[:, 1:].T)[:, 1:11]
    assert (
        np.mean(
            [
                (movie, neighbour) in retrieved_pairs
                for movie in range(300)
                for neighbour in exact_neighbours[movie]
            ]
        )
        > 0.97
    )


def test_blend_uses_leave_one_out_prediction_for_training_pairs(spark):
    other_ratings = [*SAMPLE_RATINGS, (4, 20, 1.5), (4, 20, 2.5), (4, 30, 4.0)]
    pair_ratings = [(4, 10, 1.0), (4, 10, 5.0)]
    pair = distinct_pairs(table(spark, "ratings", pair_ratings))
    blended = predict_blended(
        DeviationModel.fit(table(spark, "ratings", other_ratings + pair_ratings)), pair
    ).first()
    retrained = predict(
        DeviationModel.fit(table(spark, "ratings", other_ratings)), pair.rows
    ).first()
    assert blended.deviation_prediction == pytest.approx(retrained.predicted_rating)


def test_solving_full_shard_uses_less_memory_than_materializing_all_user_equations():
    row_ids = np.arange(1_000_000)
    settings = FactorSettings()
    n_users = 500_000
    ratings = pa.table(
        {
            "user_id": row_ids // 2,
            "movie_id": row_ids % 100,
            "surplus": row_ids % 3 - 1.0,
        }
    )
    movies = pa.table(
        {"candidate": [0] * 100, "movie_id": range(100), "vector": [[0.1] * 9] * 100}
    )
    tracemalloc.start()
    try:
        [partial_equations] = _partial_movie_equations([settings], ratings, movies)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert partial_equations["equations"][:, 0].sum() == len(row_ids)
    assert peak_bytes < 8 * n_users * settings.equation_size


def test_identical_users_are_split_into_blocks_and_all_get_neighbours(spark):
    identical_profiles = Profiles.of(
        table(
            spark,
            "ratings",
            [(user, movie, 3.0) for user in range(600) for movie in (1, 2)],
        )
    )
    neighbour_stats_df = (
        find_nearest_users(identical_profiles, k=3, block_size=30)
        .groupBy("user_id")
        .agg(count("*"), F.min("similarity"))
    )
    assert rows_of(neighbour_stats_df) == [(user, 3, 1.0) for user in range(600)]


@pytest.mark.parametrize("block_size", [200, 20])
def test_user_neighbour_quality_is_stable_across_block_sizes(
    spark, medium_tables, block_size
):
    neighbours_pdf = (
        find_nearest_users(
            load_all_profiles(spark, medium_tables), block_size=block_size
        )
        .toArrow()
        .to_pandas()
    )
    exact_top_similarities = np.sort(
        brute_force.jaccard_matrix(
            load_holdout_table(medium_tables, "valid")
        ).to_numpy()
    )[:, -10:]
    assert 0.88 < neighbours_pdf.similarity.sum() / exact_top_similarities.sum() < 0.999


@pytest.mark.parametrize("block_size", [200, 40])
def test_user_based_predictions_are_close_to_exact_across_block_sizes(
    spark, medium_tables, block_size
):
    holdout = load_standard_holdout(spark, medium_tables)
    approx_pdf = (
        predict_user_based(holdout.train, holdout.test_pairs(), block_size=block_size)
        .toArrow()
        .to_pandas()
    )
    exact_pdf = brute_force.user_based_predictions(
        *(load_holdout_table(medium_tables, split) for split in ("train", "test"))
    )
    merged_pdf = approx_pdf.merge(
        exact_pdf.rename(columns={"predicted_rating": "exact"}),
        on=USER_MOVIE_KEY,
        how="outer",
    )
    assert (
        0
        < (merged_pdf.predicted_rating - merged_pdf.exact).abs().mean(skipna=False)
        <= 0.12
    )
    assert brute_force.rmse(
        merged_pdf.rating, merged_pdf.predicted_rating
    ) <= 1.03 * brute_force.rmse(merged_pdf.rating, merged_pdf.exact)


@pytest.mark.parametrize("block_size", [4_096, 25], ids=["all", "tables"])
def test_batched_execution_gives_same_predictions_with_no_pending_neighbour_shuffle(
    spark, small_tables, capsys, block_size
):
    def predict_holdout(session) -> DataFrame:
        holdout = load_standard_holdout(session, small_tables)
        return predict_user_based(
            holdout.train, holdout.test_pairs(), max_gap=1, block_size=block_size
        )

    batched_session = spark.newSession()
    batched_session.conf.set(
        "spark.stardelta.wave_rows", 20_000 if block_size == 4_096 else 160_000
    )
    batched_df = predict_holdout(batched_session)
    batched_df.explain()
    assert "InArrow" not in capsys.readouterr().out
    assert_same_rows(batched_df, predict_holdout(spark))


def test_compare_methods_deletes_scratch_tables_between_methods(spark, odd_tables):
    paths = []

    def predict_constant(_, pairs) -> DataFrame:
        assert not any(files.exists(spark, path) for path in paths)
        paths.append(scratch_path(spark, "working"))
        return store(pairs.rows.withColumn("predicted_rating", lit(3.0)), paths[-1])

    report_df = compare_methods(
        load_standard_holdout(spark, odd_tables),
        {"first": predict_constant, "second": predict_constant},
    )
    assert rows_of(
        report_df.where("n_covered = n_test AND n_test > 0").select("method")
    ) == [("first",), ("second",)]


def test_long_chain_of_shared_raters_is_one_connected_component(spark):
    chain = [(user, movie, 3.0) for user in range(300) for movie in (user, user + 1)]
    components_df = find_connected_components(
        Profiles.of(table(spark, "ratings", [*chain, (999, 999, 3.0)]))
    )
    assert rows_of(components_df) == [
        *((movie, 0, 301, 300) for movie in range(301)),
        (999, 999, 1, 1),
    ]
