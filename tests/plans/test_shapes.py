"""Test the physical plan properties that the jobs need in order to scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from stardelta.operators.catalogue import recommend
from stardelta.operators.prediction import predict
from stardelta.operators.profiles import Profiles
from stardelta.operators.rivals import user_neighbours
from stardelta.operators.tiles import grid, sparse
from stardelta.operators.tiles.half_matrix import HalfMatrix
from stardelta.plans import evaluation, exploration, recommendations, rivals
from stardelta.plans.inputs import load_or_train_serving_model, fit_full_model
from stardelta.sources.partitioning import BY_TARGET, BY_USER
from tests.support.compare import assert_same_rows
from tests.support.tables import table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        recommendations.top_n_titled,
        evaluation.error_by_activity,
        rivals.item_cosine_neighbours,
    ],
)
def test_plan_avoids_oversized_broadcasts_and_cartesian_products(
    tight_spark, odd_tables, plan_of, query
):
    assert not re.search(
        "Broadcast|CartesianProduct|BatchEvalPython",
        plan_of(query(tight_spark, odd_tables)),
    )


def test_top_n_limit_is_applied_before_shuffle(tight_spark, odd_tables, plan_of):
    assert "row_number(), 50, Partial" in plan_of(
        recommendations.top_audience_per_movie(tight_spark, odd_tables)
    )


def test_ranking_metrics_do_not_join_or_rescan_ratings(spark, small_tables, plan_of):
    assert not re.search(
        r"Join|ratings\.parquet",
        plan_of(evaluation.precision_recall_at_k(spark, small_tables)),
    )


def test_train_test_split_pushes_down_filters_without_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(exploration.split_train_test(spark, small_tables))
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(rating,0.5\)", plan)


def test_unused_columns_are_pruned(spark, small_tables, plan_of):
    assert not re.search(
        "rated_at|genres", plan_of(exploration.movie_rating_stats(spark, small_tables))
    )


def test_single_pair_prediction_prunes_partitions_and_matrix_cells(
    spark, odd_tables, tmp_path, plan_of
):
    model = load_or_train_serving_model(spark, odd_tables, str(tmp_path))
    pair_df = table(spark, "ratings", [(1, 120)])
    with patch.object(
        HalfMatrix, "in_stripes", autospec=True, side_effect=HalfMatrix.in_stripes
    ) as in_stripes_spy:
        prediction_df = predict(model, pair_df)
    assert_same_rows(
        in_stripes_spy.call_args.args[0].half(),
        model.matrix.half().where("120 IN (movie_i, movie_j)"),
    )
    many_pairs_df = table(
        spark, "ratings", [(1, movie) for movie in range(10, 310, 10)]
    )
    assert_same_rows(
        prediction_df, predict(model, many_pairs_df).where("movie_id = 120")
    )

    cells_df = BY_TARGET.narrow(
        model.matrix.by_target, pair_df.select("movie_id").toDF("movie_i")
    )
    one_partition_per_width_pattern = r"PartitionFilters: .*part#\d+ IN \(\d+,\d+,\d+\).*\nPushedFilters: .*LessThanOrEqual"
    for scan_df in (cells_df, BY_USER.narrow(model.profiles.rows, pair_df)):
        assert re.search(one_partition_per_width_pattern, plan_of(scan_df))


def test_stripe_replication_is_bounded_with_many_shards(spark, odd_tables):
    model = fit_full_model(spark, odd_tables)
    with patch.object(
        grid.Grid, "plan", return_value=grid.Grid(n_shards=10_000, n_stripes=5)
    ):
        with patch.object(grid, "fan_out", side_effect=grid.fan_out) as fan_out_spy:
            recommendations_df = recommend(model)
    assert (
        fan_out_spy.call_args.kwargs["most"]
        <= 4 * spark.sparkContext.defaultParallelism
    )
    assert_same_rows(recommendations_df, recommend(model))


def test_neighbour_candidates_are_merged_in_bounded_batches(spark):
    n_users, k = 1_000, 100_000
    profiles = Profiles.of(
        table(spark, "ratings", [(user, 1, 3.0) for user in range(n_users)])
    )
    with patch.object(
        user_neighbours, "run_tiles", side_effect=user_neighbours.run_tiles
    ) as run_tiles_spy:
        user_neighbours.find_nearest_users(profiles, k)
    assert n_users * k / run_tiles_spy.call_args.args[3] <= sparse.BATCH


@pytest.mark.parametrize(
    "query", [recommendations.rerank_slates, evaluation.rating_heatmap]
)
def test_scored_pairs_are_streamed_without_cogroup(spark, odd_tables, plan_of, query):
    with patch.object(grid, "run_lanes", side_effect=grid.run_lanes) as run_lanes_spy:
        assert "FlatMapCoGroupsInArrow" not in plan_of(query(spark, odd_tables))
    assert run_lanes_spy.called


def test_matrix_is_replicated_once_per_core_with_few_shards_per_core(spark, odd_tables):
    model = fit_full_model(spark, odd_tables)
    n_cores = spark.sparkContext.defaultParallelism
    with patch.object(
        grid.Grid, "plan", return_value=grid.Grid(n_shards=6 * n_cores, n_stripes=1)
    ):
        with patch.object(grid, "fan_out", side_effect=grid.fan_out) as fan_out_spy:
            recommendations_df = recommend(model)
    assert fan_out_spy.call_args.kwargs["most"] == n_cores
    assert_same_rows(recommendations_df, recommend(model))
