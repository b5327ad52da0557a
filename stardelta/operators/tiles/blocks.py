"""Partition profiles into training tiles, so that each pair of a user's movies is processed in exactly one tile."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, shiftright, signum

from stardelta.functions.hashing import hash_partition_id
from stardelta.limits import Limits, count_partitions
from stardelta.operators.profiles import Profiles
from stardelta.operators.relational import replicate_rows, lookup_join
from stardelta.operators.tiles.grid import (
    FEW_PARTS,
    replicate_to_partitions,
    choose_tile_stride,
    choose_tile_count,
)
from stardelta.operators.tiles.packing import pack_if_low_cardinality
from stardelta.sources.scratch import store_with_metrics

# Each additional block replicates all rows again, so this fraction of the target tile count is accepted.
MIN_TILE_RATIO = 0.75


class BlockTiles(NamedTuple):
    """Profile rows, each replicated to the tiles that pair its block with a partner block.

    Attributes:
        rows: the rows with their ``tile`` and ``side``: -1 in the tile's first block, 1 in its second,
            and 0 if the two are the same.
        n_tiles: an upper bound on the tile ids.
        is_sharded: whether any block pair spans several tiles, whose results must then be summed.
    """

    rows: DataFrame
    n_tiles: int
    is_sharded: bool


def partition_into_tiles(profiles: Profiles) -> BlockTiles:
    """Partition profiles into tiles that stay near the per-tile movie and row limits."""
    n_blocks = count_partitions(
        profiles.n_movies, Limits.of(profiles.spark).block_movies
    )
    return (
        _partition_evenly(profiles, n_blocks)
        if n_blocks <= FEW_PARTS
        else _partition_by_load(profiles, n_blocks)
    )


def _partition_evenly(profiles: Profiles, min_blocks: int) -> BlockTiles:
    """Partition a small catalogue: replicate each row to every block and give all block pairs the same shard count."""
    n_blocks, n_shards = _choose_block_and_shard_counts(profiles, min_blocks)
    partition_columns = {
        "block": hash_partition_id(n_blocks, "movie_id"),
        "shard": hash_partition_id(n_shards, "user_id"),
    }
    n_partitions = profiles.n_scenarios * n_blocks * n_shards
    packed = pack_if_low_cardinality(
        profiles.rows.withColumns(partition_columns),
        [*profiles.by, *partition_columns],
        n_partitions,
    )
    return _assign_tile_ids(
        replicate_rows(packed, "partner", n_blocks), n_blocks, stride=n_shards
    )


def _choose_block_and_shard_counts(
    profiles: Profiles, min_blocks: int
) -> tuple[int, int]:
    """Choose block and shard counts, preferring a few extra blocks to a second shard, which needs a final aggregation."""
    tile_rows = Limits.of(profiles.spark).tile_rows
    n_tiles = choose_tile_count(
        profiles.spark, profiles.n_rows / tile_rows, profiles.n_scenarios
    )

    def count_shards(n_blocks: int) -> int:
        return count_partitions(profiles.n_rows * min(1, 2 / n_blocks), tile_rows)

    for n_blocks in range(min_blocks, FEW_PARTS + 1):
        if (
            count_shards(n_blocks) == 1
            and _count_block_pairs(n_blocks) >= MIN_TILE_RATIO * n_tiles
        ):
            return n_blocks, 1
    return min_blocks, max(
        count_shards(min_blocks), n_tiles // _count_block_pairs(min_blocks)
    )


def _partition_by_load(profiles: Profiles, n_blocks: int) -> BlockTiles:
    """Partition a large catalogue: replicate each row only to the blocks in which its user has ratings.

    One popular movie can have more rows than hundreds of blocks. To handle this skew, each block pair's
    shard count scales with its row count.
    """
    df = profiles.rows.withColumn("block", hash_partition_id(n_blocks, "movie_id"))
    load = count("*") / Limits.of(profiles.spark).tile_rows
    block_loads, metrics = store_with_metrics(
        df.groupBy(*profiles.by, "block").agg(load.alias("load")),
        heaviest=F.max("load"),
    )
    df = replicate_to_partitions(
        df, df.withColumnRenamed("block", "partner"), "partner"
    )
    for block_column in ("block", "partner"):
        join_keys = [*profiles.by, block_column]
        df = lookup_join(
            df,
            block_loads.toDF(*join_keys, f"{block_column}_load"),
            join_keys,
            "inner",
            profiles.n_scenarios * n_blocks,
        )
    n_shards = ceil(col("block_load") + col("partner_load"))
    df = df.withColumn("shard", hash_partition_id(n_shards, "user_id")).drop(
        "block_load", "partner_load"
    )
    max_shards = count_partitions(2 * (metrics["heaviest"] or 0), 1)
    return _assign_tile_ids(
        df,
        n_blocks,
        choose_tile_stride(profiles.spark, max_shards, profiles.n_scenarios),
    )


def _assign_tile_ids(df: DataFrame, n_blocks: int, stride: int) -> BlockTiles:
    """Replace ``block``, ``partner`` and ``shard`` (which must be less than ``stride``) with ``tile`` and ``side``."""
    low = least("block", "partner")
    high = greatest("block", "partner")
    block_pair = shiftright(high * (high + 1), 1) + low
    side = signum(col("block") - col("partner")).cast("byte")
    df = df.withColumns({"tile": block_pair * stride + col("shard"), "side": side})
    return BlockTiles(
        df.drop("block", "partner", "shard"),
        _count_block_pairs(n_blocks) * stride,
        is_sharded=stride > 1,
    )


def _count_block_pairs(n_blocks: int) -> int:
    return n_blocks * (n_blocks + 1) // 2
