"""Tests that joins, row numbering and sampling are robust to data skew and input partitioning."""

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from stardelta.limits import Limits
from stardelta.operators.relational import (
    MAX_FAN_OUT,
    fan_out,
    lookup_join,
    with_global_row_number,
    with_places,
)
from stardelta.operators.sampling import sample, split
from stardelta.sources.tables import read_valid_ratings
from tests.support.compare import assert_same_rows, rows_of


@pytest.fixture
def unaided_spark(spark):
    """Return a session with automatic broadcast joins disabled and an 8 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.shuffle.partitions", 40)
    return session


@pytest.mark.parametrize(
    ("table_rows", "is_broadcast"),
    [(10, True), (Limits.broadcast_rows + 1, False), (None, False)],
)
def test_only_tables_of_a_known_small_size_are_broadcast(
    unaided_spark, capsys, table_rows, is_broadcast
):
    lookup_join(
        unaided_spark.range(100), unaided_spark.range(10), "id", table_rows=table_rows
    ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_skew_join_splits_hot_key_even_between_two_aggregations(unaided_spark, capsys):
    ids_df = unaided_spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key", "load")
        .sum("count")
    )
    assert joined_df.toArrow().num_rows == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_fan_out_produces_all_copies_across_many_partitions(unaided_spark):
    copy_counts = [1, MAX_FAN_OUT, MAX_FAN_OUT + 1, 3 * MAX_FAN_OUT**2 + 5]
    df = unaided_spark.createDataFrame([(n,) for n in copy_counts], "n long").coalesce(
        1
    )
    replicated_df = fan_out(df, "copy", col("n"), most=max(copy_counts), by=["n"])
    assert rows_of(replicated_df) == [
        (n, copy) for n in copy_counts for copy in range(n)
    ]
    assert (
        max(
            size
            for _, size in rows_of(replicated_df.groupBy(spark_partition_id()).count())
        )
        < sum(copy_counts) / 10
    )


def test_global_row_numbers_are_ordered_across_range_partitions(unaided_spark):
    unaided_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = unaided_spark.range(500).withColumn("score", col("id") % 7)
    expected = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    numbered_df = with_global_row_number(df, [desc("score"), "id"], "place")
    assert rows_of(numbered_df.select("place", "id")) == list(enumerate(expected))


def test_split_is_complete_keeps_pairs_together_and_ignores_partitioning(
    spark, small_tables
):
    ratings_df = read_valid_ratings(spark, small_tables)
    train, test = map(rows_of, split(ratings_df))
    assert rows_of(train + test) == rows_of(ratings_df)
    assert {row[:2] for row in train}.isdisjoint(row[:2] for row in test)
    assert len(train) / len(train + test) == pytest.approx(0.8, abs=0.03)
    assert rows_of(split(ratings_df.repartition(7))[1]) == test
    assert rows_of(split(ratings_df, seed=1)[1]) != test


def test_samples_are_nested(spark, small_tables):
    ratings_df = read_valid_ratings(spark, small_tables)
    empty, quarter, half, full = (
        set(rows_of(sample(ratings_df, fraction))) for fraction in (0, 0.25, 0.5, 1)
    )
    assert set() == empty < quarter < half < full == set(rows_of(ratings_df))
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample(ratings_df, 25)


@pytest.mark.parametrize("n_keys", [1, 10**7])
def test_single_stage_and_multi_stage_ranking_give_same_ranks(spark, n_keys):
    rows = [(1, key, key % 50) for key in range(500)] + [
        (2, 7, None),
        (2, 8, 0),
        (None, 7, 1),
    ]
    ranked_df = with_places(
        spark.createDataFrame(rows, "team int, key int, n int"),
        ["team"],
        "n",
        "key",
        3,
        n_keys,
    )
    expected_ranks = {(1, 49): 1, (1, 99): 2, (1, 149): 3, (2, 8): 1, (None, 7): 1}
    assert_same_rows(ranked_df, [(*row, expected_ranks.get(row[:2])) for row in rows])
