"""Test that task counts scale with input size for steps that group or sort a multiple of the rating rows."""

import re
from contextlib import suppress
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from stardelta.plans.registry import all_queries
from stardelta.sources import scratch
from tests.support.tables import write_tables

N_RATINGS, TILE_ROWS = 2_000, 10


class StepReached(Exception):
    """Raised to stop a query early once it reaches the step under test."""


@pytest.mark.parametrize(
    "name",
    [
        "history_cap_tradeoff",
        "temporal_backtest",
        "user_pair_load",
        "new_release_recommendations",
    ],
)
def test_largest_shuffle_has_at_least_one_partition_per_tile(
    spark, tmp_path, capsys, name
):
    ratings = [(i // 4, i % 4, 3.0, 1_600_000_000) for i in range(N_RATINGS)]
    tables_dir = write_tables(
        tmp_path,
        ratings=ratings,
        movies=[(movie, "Title", "Drama") for movie in range(5)],
    )
    session = spark.newSession()
    original_store = scratch.store
    partition_counts = [0]
    session.conf.set("spark.stardelta.tile_rows", TILE_ROWS)

    def inspect_and_store(df: DataFrame, *args) -> DataFrame:
        df.explain()
        partition_counts.extend(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(user_id[^)]*, (\d+)\)", capsys.readouterr().out
                ),
            )
        )
        if max(partition_counts) >= N_RATINGS / TILE_ROWS:
            raise StepReached
        return original_store(df, *args)

    with patch.object(scratch, "store", inspect_and_store), suppress(StepReached):
        all_queries()[name](session, tables_dir)
    assert max(partition_counts) >= N_RATINGS / TILE_ROWS
