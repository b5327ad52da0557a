"""Tests for per-tile matrix operations, row packing and tile planning."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from stardelta.limits import Limits
from stardelta.operators.profiles import Profiles
from stardelta.operators.tiles import sparse
from stardelta.operators.tiles.blocks import partition_into_tiles
from stardelta.operators.tiles.grid import Grid, assign_stripes
from stardelta.operators.tiles.kernels import run_tiles, to_arrays
from stardelta.operators.tiles.packing import (
    MAX_UNSORTED_KEYS,
    pack_batches,
    pack,
    pack_if_low_cardinality,
    unpack,
)
from stardelta.operators.tiles.sparse import Sparse, multiply, ranked_top_k_per_row
from tests.support.compare import rows_of
from tests.support.tables import table

sizes = st.integers(1, 60)
seeds = st.integers(0, 10_000)
fills = st.sampled_from([0.0, 0.01, 0.05, 0.3, 1.0])


def random_matrix(
    rng: np.random.Generator, shape: tuple[int, int], density: float
) -> tuple[np.ndarray, Sparse]:
    dense = rng.integers(1, 10, shape) * (rng.random(shape) < density)
    return dense, Sparse(*np.nonzero(dense), {"value": dense[np.nonzero(dense)]})


@settings(deadline=None, database=None, max_examples=200)
@given(sizes, sizes, sizes, fills, fills, seeds, st.sampled_from([16, 1 << 18]))
def test_sparse_product_matches_dense_product(
    n_rows, inner_dim, n_columns, left_density, right_density, seed, limit
):
    rng = np.random.default_rng(seed)
    dense_left, left = random_matrix(rng, (n_rows, inner_dim), left_density)
    dense_right, right = random_matrix(rng, (inner_dim, n_columns), right_density)
    product = np.zeros((n_rows, n_columns))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sparse, "BATCH", limit)
        patch.setattr(sparse, "DENSE_LIMIT", 8 * limit)
        for rows, blocks in multiply(
            left, right, {"sum": [(3.0, "value", "value"), (-1.0, "value", "value")]}
        ):
            product[np.ix_(left.row_ids[rows], right.column_ids)] = blocks["sum"]
    np.testing.assert_array_equal(product, 2 * dense_left @ dense_right)


@pytest.mark.parametrize("limit", [1, 1 << 22])
def test_entries_are_found_with_and_without_a_dense_index(monkeypatch, limit):
    monkeypatch.setattr(sparse, "DENSE_LIMIT", limit)
    find = Sparse(np.array([5, 5, 9]), np.array([1, 2, 2]), {}).finder()
    assert list(find(np.array([0, 0, 1, 1, -1]), np.array([0, 1, 0, 1, 1]))) == [
        0,
        1,
        -1,
        2,
        -1,
    ]


@settings(deadline=None, database=None)
@given(sizes, sizes, st.integers(1, 12), seeds)
def test_top_k_breaks_ties_by_lowest_column_and_skips_excluded_cells(
    n_rows, n_columns, k, seed
):
    scores = np.random.default_rng(seed).choice(
        [-np.inf, -1.0, 0.0, 2.5, 5.0], (n_rows, n_columns)
    )
    expected = [
        (row, column, rank)
        for row in range(n_rows)
        for rank, column in enumerate(np.argsort(-scores[row], kind="stable")[:k], 1)
        if scores[row, column] > -np.inf
    ]
    assert list(zip(*ranked_top_k_per_row(scores, k))) == expected


def test_packing_round_trips_nulls_and_arrays(spark):
    rows = [
        (1, 7, "a", [1.0]),
        (1, 8, None, None),
        (None, 9, "c", []),
        (2, 10, "d", [2.0, 3.0]),
    ]
    original_df = spark.createDataFrame(
        rows, "key int, id long, text string, vector array<double>"
    ).coalesce(1)
    packed = pack(original_df, ["key"]).toArrow()
    assert packed.num_rows == 3
    assert rows_of(unpack(packed).select(original_df.columns)) == rows_of(rows)
    assert unpack(packed.slice(0, 0)).num_rows == 0
    assert (
        pack_if_low_cardinality(original_df, ["key"], MAX_UNSORTED_KEYS + 1)
        is original_df
    )


@pytest.mark.parametrize("user_rows", [0, 10**3, 10**7, 10**12])
@pytest.mark.parametrize("cells", [0, 10**6, 10**11])
def test_planned_tiles_stay_within_the_limits(spark, user_rows, cells):
    grid = Grid.plan(spark, user_rows, cells)
    limits = Limits.of(spark)
    assert user_rows / grid.n_shards <= limits.tile_rows
    assert cells / grid.n_stripes <= limits.tile_cells


@pytest.mark.parametrize("step", [1, -7, 1_000, 2**32, 2**51])
def test_stripe_assignment_of_strided_ids_is_balanced_and_matches_in_spark_and_numpy(
    spark, step
):
    ids = np.arange(-2_000, 2_000) * step
    assignments_df = spark.range(-2_000, 2_000).select(
        col("id") * step, assign_stripes(col("id") * step, 8)
    )
    assert rows_of(assignments_df) == sorted(zip(ids, assign_stripes(ids, 8)))
    assert np.bincount(assign_stripes(ids, 8)).max() < 1.2 * len(ids) / 8


def test_training_tiles_stay_within_row_limit_under_movie_and_user_skew(tight_spark):
    hot_movie_ratings = [
        (user, movie, 3.0) for user in range(1, 2_000) for movie in (0, 1 + user % 200)
    ]
    hot_user_ratings = [(0, movie, 3.0) for movie in range(200)]
    tiles = partition_into_tiles(
        Profiles.of(table(tight_spark, "ratings", hot_movie_ratings + hot_user_ratings))
    )
    max_tile_rows = max(size for _, size in rows_of(tiles.rows.groupBy("tile").count()))
    assert max_tile_rows <= Limits.of(tight_spark).tile_rows


@pytest.mark.parametrize("n_shards", [6, MAX_UNSORTED_KEYS], ids=["packed", "unpacked"])
def test_movie_rated_by_all_users_is_distributed_across_all_tiles(spark, n_shards):
    grid = Grid(n_shards, n_stripes=2)
    ratings_df = spark.range(3_000).selectExpr("id AS user_id", "7L AS movie_id")

    def count_rows(users, _):
        yield {"n": np.array([len(to_arrays(users)["user_id"])])}

    row_counts = [
        n
        for (n,) in rows_of(
            grid.run(
                count_rows,
                "n long",
                ratings_df,
                grid.in_own_stripe(ratings_df.where("user_id < 0")),
            )
        )
    ]
    assert sum(row_counts) == 2 * 3_000
    assert max(row_counts) <= 1.2 * 3_000 / n_shards + 8


def test_unpacking_does_not_copy_a_tile():
    batch = pa.record_batch(
        {"key": np.zeros(1_000_000, int), "value": np.arange(1_000_000)}
    )
    packed = pa.Table.from_batches(pack_batches([batch], ["key"])).drop_columns("key")
    bytes_before = pa.total_allocated_bytes()
    unpacked = unpack(packed)
    assert pa.total_allocated_bytes() - bytes_before < packed.nbytes / 100
    np.testing.assert_array_equal(unpacked["value"], batch["value"])


def test_multiply_limits_entries_per_batch_for_wide_rows(monkeypatch):
    monkeypatch.setattr(sparse, "BATCH", 100)
    rng = np.random.default_rng(0)
    (_, left), (_, right) = random_matrix(rng, (40, 50), 1.0), random_matrix(
        rng, (50, 2), 1.0
    )
    batches = [
        rows for rows, _ in multiply(left, right, {"sum": [(1.0, "value", "value")]})
    ]
    assert max(len(left.entries_between(rows)) for rows in batches) <= 100


def test_stripe_is_prepared_once_per_lane_and_reused_across_shards(spark):
    n_lanes = max(8, 4 * spark.sparkContext.defaultParallelism)
    grid = Grid(n_shards=10 * n_lanes, n_stripes=1)
    ratings_df = spark.range(100 * n_lanes).selectExpr(
        "id AS user_id", "7L AS movie_id"
    )

    def record_call(_, calls):
        calls.append(len(calls))
        yield {"visit": np.array(calls[-1:])}

    call_indices = rows_of(
        grid.run(
            record_call,
            "visit long",
            ratings_df,
            grid.in_own_stripe(ratings_df.limit(1)),
            lambda _: [],
        )
    )
    assert 0 < call_indices.count((0,)) <= n_lanes < len(call_indices)


def test_each_task_processes_tiles_from_a_single_scenario(spark):
    n_tiles = 4 * spark.sparkContext.defaultParallelism
    n_scenarios = 7
    df = spark.range(n_tiles * n_scenarios).selectExpr(
        "id", "id DIV 7 AS tile", "int(id % 7) AS scenario"
    )
    results_df = run_tiles(
        lambda tile: [to_arrays(tile)], "id long", [df], n_tiles, n_scenarios
    )
    actual = rows_of(results_df.select("id", spark_partition_id(), "scenario"))
    assert [(row_id, scenario) for row_id, _, scenario in actual] == rows_of(
        df.select("id", "scenario")
    )
    assert len({(task, scenario) for _, task, scenario in actual}) == len(
        {task for _, task, _ in actual}
    )
