"""Test that users are scored in small shards and that results do not depend on the sharding."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stardelta.operators.tiles import grid
from stardelta.operators.tiles.packing import explode_packed
from stardelta.plans.registry import all_queries
from tests.support.compare import rows_of
from tests.support.tables import write_tables

N_MOVIES = 12
MOVIES_PER_USER = 4
TILE_ROWS = 2_000
QUERIES = [
    "rating_heatmap",
    "top_audience_per_movie",
    "recommendation_exposure",
    "recommend_job_csv",
    "blended_predictions",
    "ranking_quality_per_user",
]


@pytest.fixture(scope="module")
def full_tiles(spark, tmp_path_factory) -> str:
    """Write enough synthetic ratings to fill one tile per core and return the tables directory."""
    users = range(spark.sparkContext.defaultParallelism * TILE_ROWS // MOVIES_PER_USER)
    ratings = [
        (user, (user + step * step) % N_MOVIES, 0.5 + user * (step + 1) % 10 / 2)
        for user in users
        for step in range(MOVIES_PER_USER)
    ]
    lines = [
        "userId,movieId,rating,timestamp",
        *(f"{user},{movie},{rating},0" for user, movie, rating in ratings),
    ]
    return write_tables(
        tmp_path_factory.mktemp("full"),
        ratings=ratings,
        score_requests=[(user, user, user, user % 7) for user in users],
        rating_csv_lines=[
            (line_number, "ratings.csv", line) for line_number, line in enumerate(lines)
        ],
        movie_csv_lines=[(0, "movieId,title,genres"), (1, "1,Title,Drama")],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_users_are_scored_in_shards_smaller_than_a_tile(spark, full_tiles, name):
    query = all_queries()[name]
    session = spark.newSession()
    session.conf.set("spark.stardelta.tile_rows", TILE_ROWS)
    with patch.object(grid, "run_lanes", wraps=grid.run_lanes) as run_lanes_spy:
        sharded_rows = rows_of(query(session, full_tiles))
    assert sharded_rows and run_lanes_spy.called
    for call in run_lanes_spy.call_args_list:
        shard_sizes_df = explode_packed(call.args[2]).groupBy("tile", "shard").count()
        assert shard_sizes_df.agg(F.max("count")).first()[0] <= 0.35 * TILE_ROWS
    assert sharded_rows == [
        pytest.approx(row) for row in rows_of(query(spark, full_tiles))
    ]
