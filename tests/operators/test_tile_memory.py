"""Tests that a Python worker's peak memory does not scale with its input size."""

import tracemalloc
from collections.abc import Callable
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from stardelta.operators import catalogue
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.tiles import pair_scoring
from stardelta.operators.tiles.grid import Grid
from stardelta.operators.tiles.packing import pack_batches, unpack
from stardelta.operators.tiles.sparse import RightOperand, ChunkedCooMatrix, Sparse
from tests.support.compare import rows_of
from tests.support.tables import table

ARROW_BATCH_ROWS = 10_000
N_MOVIES = 1_200


def build_full_stripe() -> pa.Table:
    """Build packed cells for all movie pairs in random order, with ``diff_sum`` = ``movie_i`` - ``movie_j``."""
    i, j = np.divmod(np.random.default_rng(0).permutation(N_MOVIES**2), N_MOVIES)
    cells = {
        "movie_i": i,
        "movie_j": j,
        "diff_sum": (i - j).astype(float),
        "cardinality": np.ones_like(i),
    }
    packed = pack_batches(
        [pa.record_batch(cells | {"stripe": np.zeros_like(i)})], ["stripe"]
    )
    return pa.Table.from_batches(packed).drop_columns("stripe")


def measure_peak_memory[Result](func: Callable[[], Result]) -> tuple[Result, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packed_batch_size_is_bounded_for_skewed_keys():
    values = np.arange(1_000_003)
    batch = pa.record_batch({"value": values, "key": np.minimum(values % 1_000, 2)})
    packed = pa.Table.from_batches(pack_batches([batch], ["key"]))
    assert unpack(packed.slice(0, ARROW_BATCH_ROWS)).num_rows < len(values) / 3
    assert unpack(packed).sort_by("value").equals(pa.table(batch))


def test_recommend_users_merges_shard_results_per_lane_and_breaks_ties_by_lowest_id(
    spark,
):
    n_lanes = max(8, 4 * spark.sparkContext.defaultParallelism)
    grid = Grid(n_shards=10 * n_lanes, n_stripes=1)
    n_users = 100 * n_lanes
    tied_rows = [(-user, 1, 3.0) for user in range(1, n_users + 1)]
    higher_support_rows = [(1, 1, 3.0)] * 2
    higher_rating_rows = [(2, 1, 3.5)]
    co_rating_rows = [(3, 1, 3.0), (3, 2, 4.0)]
    model = DeviationModel.fit(
        table(
            spark,
            "ratings",
            tied_rows + higher_support_rows + higher_rating_rows + co_rating_rows,
        )
    )
    with (
        patch.object(Grid, "plan", return_value=grid),
        patch.object(
            catalogue, "top_per_group", wraps=catalogue.top_per_group
        ) as top_per_group_spy,
    ):
        top_users_df = catalogue.recommend_users(model, 4)
    expected = [
        (2, 1, 2, 4.5, 1),
        (2, 2, 1, 4.0, 2),
        (2, 3, -n_users, 4.0, 1),
        (2, 4, 1 - n_users, 4.0, 1),
    ]
    assert rows_of(top_users_df) == expected
    assert top_per_group_spy.call_args.args[0].count() <= 4 * n_lanes


def test_stripe_indexing_uses_less_memory_than_copying_the_stripe():
    cells = build_full_stripe()
    stripe, peak_bytes = measure_peak_memory(lambda: pair_scoring._index_stripe(cells))
    assert peak_bytes < cells.nbytes
    sources, targets = np.divmod(np.arange(N_MOVIES**2), N_MOVIES)
    np.testing.assert_array_equal(
        stripe.values["diff_sum"][stripe.find(sources, targets)], targets - sources
    )


def test_catalogue_scoring_uses_less_memory_than_copying_the_stripe():
    cells = build_full_stripe()
    user_profile = pa.table(
        {"user_id": [1], "movie_id": [5], "n_ratings": [1], "rating_sum": [3.0]}
    )
    (stripe, _), peak_bytes = measure_peak_memory(
        lambda: catalogue._prepare_stripe(cells)
    )
    assert peak_bytes < cells.nbytes
    (block,), peak_bytes = measure_peak_memory(
        lambda: list(
            catalogue._iter_prediction_blocks(user_profile, stripe, (0.5, 5.0))
        )
    )
    assert peak_bytes < cells.nbytes / 100
    np.testing.assert_array_equal(block.unclipped, [np.arange(N_MOVIES) - 5 + 3.0])


@pytest.mark.parametrize(
    "fills",
    [[0.0], [0.01], [1.0], [0.0, 0.01, 0.5]],
    ids=["empty", "thin", "full", "mixed"],
)
def test_right_operand_from_unsorted_batches_gives_the_dense_product(fills):
    rng = np.random.default_rng(0)
    left = rng.integers(0, 3, (20, 60))
    right = rng.integers(1, 10, (60, 300)) * (
        rng.random((60, 300)) < np.resize(fills, (60, 1))
    )
    coord_batches = np.array_split(rng.permutation(np.argwhere(right)), 3)
    batches = [
        {
            "row": coords[:, 0],
            "column": coords[:, 1],
            "value": right[coords[:, 0], coords[:, 1]],
        }
        for coords in coord_batches
    ]
    right_operand = RightOperand(
        ChunkedCooMatrix(batches, "row", "column"), {"sum": [(1.0, "value", "value")]}
    )
    sparse_left = Sparse(*np.nonzero(left), {"value": left[np.nonzero(left)]})
    product = np.zeros((20, 300))
    for rows, blocks in right_operand.products(sparse_left):
        product[np.ix_(sparse_left.row_ids[rows], right_operand.column_ids)] = blocks[
            "sum"
        ]
    np.testing.assert_array_equal(product, left @ right)
