"""Tests for the deviation model, using ratings that can be verified by hand."""

from dataclasses import replace

import pytest

from stardelta.limits import SETTING_PREFIX
from stardelta.operators.catalogue import predict_catalogue, recommend
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.prediction import explain_predictions, predict
from stardelta.operators.profiles import distinct_pairs
from stardelta.operators.recommendation import recommend_for_user, with_titles
from stardelta.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import SAMPLE_RATINGS, table

EXPECTED_PREDICTIONS = [
    *[(1, 10, 4.0), (1, 20, 2.75), (1, 30, 10 / 3)],
    *[(2, 10, 4.5), (2, 20, 2.5), (2, 30, 10 / 3)],
    *[(3, 10, 13 / 3), (3, 20, 4.0), (3, 30, 3.0)],
]


@pytest.fixture(scope="module")
def model(spark) -> DeviationModel:
    return DeviationModel.fit(table(spark, "ratings", SAMPLE_RATINGS))


def test_deviation_is_the_first_movie_minus_the_second(model):
    upper_triangle = [(10, 20, 0.5, 2), (10, 30, 3.0, 1), (20, 30, -1.0, 2)]
    assert_same_rows(
        model.deviations(),
        upper_triangle
        + [(j, i, -deviation, n) for i, j, deviation, n in upper_triangle],
    )


def test_catalogue_predictions_include_rated_movies(model):
    assert_same_rows(
        predict_catalogue(model).drop("seen", "clipped"), EXPECTED_PREDICTIONS
    )


def test_pair_predictions_match_catalogue_and_preserve_input_rows(spark, model):
    unscorable_rows = [(9, 10, None), (1, 99, None), (None, 10, None), (1, None, None)]
    expected = [*EXPECTED_PREDICTIONS, EXPECTED_PREDICTIONS[0], *unscorable_rows]
    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], "user_id long, movie_id long"
    )
    assert_same_rows(predict(model, pairs_df).drop("support"), expected)


def test_int_and_long_ids_map_to_the_same_tiles(tight_spark, odd_tables):
    model = DeviationModel.fit(read_table(tight_spark, odd_tables, "ratings"))
    pairs = [(user, movie) for user in range(1, 9) for movie in (10, 20, 30)]
    int_df, long_df = (
        tight_spark.createDataFrame(pairs, f"user_id {id_type}, movie_id {id_type}")
        for id_type in ("int", "long")
    )
    assert_same_rows(predict(model, int_df), predict(model, long_df))


def test_contributions_add_up_to_the_prediction(spark, model):
    sources = explain_predictions(
        model, distinct_pairs(table(spark, "ratings", [(3, 10)]))
    ).collect()
    assert {
        source.rank: (source.source_movie_id, source.weight) for source in sources
    } == {1: (20, 2), 2: (30, 1)}
    assert sum(
        source.weight_share * source.contribution for source in sources
    ) == pytest.approx(13 / 3)


def test_recommendations_exclude_rated_movies_and_keep_untitled_movies(spark, model):
    recommendations_df = with_titles(
        recommend(model), table(spark, "movies", [(10, "Ten", "Drama")])
    )
    assert_same_rows(
        recommendations_df,
        [(2, 1, 30, None, None, 10 / 3), (3, 1, 10, "Ten", "Drama", 13 / 3)],
    )


@pytest.mark.parametrize(
    ("user", "expected"), [(3, [(3, 1, 10, 13 / 3)]), (1, []), (9, [])]
)
def test_recommend_for_user_does_not_require_deviation_matrix(model, user, expected):
    assert_same_rows(recommend_for_user(model.profiles, user), expected)


def test_predictions_are_clipped_before_ranking(spark):
    model = DeviationModel.fit(
        table(
            spark, "ratings", [(1, 10, 1.0), (1, 20, 4.0), (1, 30, 5.0), (2, 10, 5.0)]
        )
    )
    assert rows_of(recommend(model)) == [(2, 1, 20, 5.0), (2, 2, 30, 5.0)]
    assert rows_of(recommend(replace(model, scale=(0.0, 10.0)))) == [
        (2, 1, 30, 9.0),
        (2, 2, 20, 8.0),
    ]


def test_duplicate_ratings_multiply_pair_counts_and_invalid_ratings_are_ignored(spark):
    duplicates = [(1, 10, 5.0), (1, 10, 4.0), (1, 20, 1.0), (1, 20, 1.0), (1, 20, 4.0)]
    invalid = [
        (1, 30, None),
        (1, 30, float("nan")),
        (1, 30, 5.5),
        (None, 10, 3.0),
        (None, 20, 3.0),
        (1, None, 3.0),
    ]
    model = DeviationModel.fit(table(spark, "ratings", duplicates + invalid))
    assert rows_of(model.deviations()) == [(10, 20, 2.5, 6), (20, 10, -2.5, 6)]


def test_single_movie_users_produce_no_deviations_or_recommendations(spark):
    model = DeviationModel.fit(
        table(spark, "ratings", [(1, 10, 5.0), (1, 10, 2.0), (2, 20, 3.0)])
    )
    assert rows_of(model.deviations()) == rows_of(recommend(model)) == []


def test_loaded_model_gives_same_recommendations_as_fitted_model(
    spark, model, tmp_path
):
    DeviationModel.fit(table(spark, "ratings", SAMPLE_RATINGS), f"{tmp_path}/model")
    assert rows_of(
        recommend(DeviationModel.load(spark, f"{tmp_path}/model"))
    ) == rows_of(recommend(model))
    with pytest.raises(FileNotFoundError):
        DeviationModel.load(spark, f"{tmp_path}/other")


@pytest.mark.parametrize(
    "limits",
    [
        {"tile_rows": 8},
        {"tile_rows": 60, "tile_cells": 400, "block_movies": 16},
        {"tile_cells": 50, "block_movies": 3},
    ],
    ids=["many users", "some of both", "many movies"],
)
def test_predictions_are_bitwise_identical_regardless_of_partitioning(
    spark, odd_tables, limits
):
    session = spark.newSession()
    for name, limit in limits.items():
        session.conf.set(SETTING_PREFIX + name, limit)
    expected = predict_catalogue(
        DeviationModel.fit(read_table(spark, odd_tables, "ratings"))
    ).toArrow()
    tiled_model = DeviationModel.fit(
        read_table(session, odd_tables, "ratings").repartition(7)
    )
    assert rows_of(predict_catalogue(tiled_model)) == rows_of(expected)
    pairs_df = session.createDataFrame(expected.select(["user_id", "movie_id"]))
    assert rows_of(predict(tiled_model, pairs_df).drop("support")) == rows_of(
        expected.drop_columns(["seen", "clipped"])
    )
