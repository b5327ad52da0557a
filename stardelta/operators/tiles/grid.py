"""Plan the number of tiles for a job and assign rows to them."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, sequence

from stardelta.functions.hashing import hash_partition_id
from stardelta.limits import Limits, count_partitions
from stardelta.operators.relational import fan_out, lookup_join, shuffle_partition_count
from stardelta.operators.sized import scenario_columns
from stardelta.operators.tiles.kernels import (
    TASKS_PER_CORE,
    Kernel,
    Prepare,
    run_lanes,
    run_tiles,
    tasks_per_scenario,
)
from stardelta.operators.tiles.packing import pack_if_low_cardinality
from stardelta.operators.tiles.sparse import Arrays
from stardelta.sources.scratch import store_with_metrics

# Up to this many blocks or stripes, replicating a row to all of them is cheaper than computing which ones need it.
FEW_PARTS = 8
# The minimum tile size, as a fraction of the limit, when splitting tiles only to use idle cores.
SMALLEST_TILE = 1 / 64
# Merging a result row across stripes costs about as much as shuffling this many rows to a tile.
MERGE_COST = 12
# Each lane needs its own copy of the stripe; this many shards amortise that cost.
SHARDS_PER_LANE = 8
# A full shard is processed in this many slices. Unlike extra shards, slices do not replicate the stripe.
SLICES_PER_SHARD = 4
# A prime modulus and a multiplier near the prime divided by the golden ratio, to spread regularly spaced ids evenly.
HASH_PRIME = 2_147_483_647
HASH_MULTIPLIER = 1_327_217_885


def assign_stripes[Ids: (Column, np.ndarray)](movie_ids: Ids, n_stripes: int) -> Ids:
    """Hash 64-bit movie ids to stripes, using plain arithmetic so that Spark and NumPy give the same result."""
    return (
        (movie_ids % HASH_PRIME + HASH_PRIME) * HASH_MULTIPLIER % HASH_PRIME % n_stripes
    )


def choose_tile_count(spark: SparkSession, load: float, n_scenarios: int = 1) -> int:
    """Choose enough tiles per scenario to hold ``load`` (measured in full tiles) and keep all cores busy."""
    cores = count_partitions(spark.sparkContext.defaultParallelism, n_scenarios)
    return min(
        cores * count_partitions(load, cores), count_partitions(load / SMALLEST_TILE, 1)
    )


def choose_tile_stride(
    spark: SparkSession, most_shards: int, n_scenarios: int = 1
) -> int:
    """Choose how many tile ids to reserve for each stripe or block pair with up to ``most_shards`` shards.

    Most use only their first few ids. A stride that is coprime with the number of
    tasks still distributes those ids across all tasks.
    """
    n_tasks = tasks_per_scenario(spark, n_scenarios)
    return next(
        stride for stride in count(most_shards) if math.gcd(stride, n_tasks) == 1
    )


def replicate_to_partitions(
    rows: DataFrame, assignments: DataFrame, partition_column: str
) -> DataFrame:
    """Replicate each user's rows to every ``partition_column`` value that the user has in ``assignments``."""
    join_keys = [*scenario_columns(rows), "user_id"]
    n_partitions = shuffle_partition_count(rows.sparkSession)
    # The join fans out its input, so set an explicit partition count that adaptive query execution will not coalesce.
    user_partitions = (
        assignments.select(*join_keys, partition_column)
        .repartition(n_partitions, *join_keys)
        .distinct()
    )
    return rows.repartition(n_partitions, *join_keys).join(
        user_partitions.hint("merge"), join_keys
    )


@dataclass(frozen=True)
class Grid:
    """A partitioning of users into shards and target movies into stripes; a tile pairs one shard with one stripe."""

    n_shards: int
    n_stripes: int
    n_scenarios: int = 1
    n_slices: int = 1

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        user_rows: int,
        cells: int,
        *,
        result_rows: int = 0,
        min_tiles: int = 0,
        n_scenarios: int = 1,
    ) -> Self:
        """Choose the grid that shuffles the least data while keeping tiles within the limits and the cluster busy.

        User rows are replicated to every stripe and cells to every shard. ``result_rows`` is the size of a
        result keyed by user, which has to be merged across stripes if there are several.
        """
        limits = Limits.of(spark)
        user_load = (user_rows + result_rows) / limits.tile_rows
        movie_load = cells / limits.tile_cells
        min_shards = count_partitions(user_load, 1)
        min_stripes = count_partitions(movie_load, 1)
        n_tiles = choose_tile_count(
            spark, max(user_load * min_stripes, movie_load, min_tiles), n_scenarios
        )

        def estimate_shuffle_cost(grid: Self) -> int:
            merge_cost = MERGE_COST * result_rows if grid.n_stripes > 1 else 0
            return (user_rows + merge_cost) * grid.n_stripes + cells * grid.n_shards

        max_stripes = max(min_stripes, n_tiles // min_shards)
        stripe_counts = (
            min(min_stripes << doublings, max_stripes)
            for doublings in range(n_tiles.bit_length())
        )
        grids = (
            cls(max(min_shards, count_partitions(n_tiles, n)), n, n_scenarios)
            for n in stripe_counts
        )
        grid = min(grids, key=estimate_shuffle_cost)
        return replace(
            grid, n_slices=count_partitions(SLICES_PER_SHARD * user_load, grid.n_shards)
        )

    def in_own_stripe(self, rows: DataFrame) -> DataFrame:
        """Add a ``stripe`` column derived from ``movie_id``."""
        return rows.withColumn(
            "stripe", assign_stripes(col("movie_id").cast("long"), self.n_stripes)
        )

    def run(
        self,
        kernel: Kernel,
        schema: str,
        user_side: DataFrame,
        movie_side: DataFrame,
        prepare: Prepare = pa.table,
    ) -> DataFrame:
        """Run a kernel on each tile's user rows and the result of applying ``prepare`` to its movie rows.

        Each movie row is replicated to all shards of its ``stripe``. Each user row is sent to its
        user's shard: in its ``stripe`` if it has one, otherwise in all stripes. The kernel is called for
        each of a shard's ``n_slices``, with all rows of the slice's users.

        With more tiles than cores, the shards of a stripe are grouped into a few lanes, each with one copy of
        the stripe. Replication then scales with the cluster size rather than the number of users.
        """

        def process_slices(
            slices: Iterable[pa.Table], stripe: object
        ) -> Iterator[Arrays]:
            for users in slices:
                yield from kernel(users, stripe)

        return self.sweep(process_slices, schema, user_side, movie_side, prepare)

    def sweep(
        self,
        kernel: Kernel,
        schema: str,
        user_side: DataFrame,
        movie_side: DataFrame,
        prepare: Prepare = pa.table,
    ) -> DataFrame:
        """Like ``run``, but pass the kernel an iterator over a lane's slices so that it can aggregate across them."""
        if "stripe" not in user_side.columns:
            user_side = user_side.withColumn("stripe", lit(None).cast("long"))
        users = pack_if_low_cardinality(
            user_side.withColumn(
                "shard", hash_partition_id(self.n_shards * self.n_slices, "user_id")
            ),
            [*scenario_columns(user_side), "stripe", "shard"],
            self.n_scenarios * self.n_stripes * self.n_shards,
        )
        stripes = sequence(
            coalesce("stripe", lit(0)), coalesce("stripe", lit(self.n_stripes - 1))
        )
        users = users.withColumn("stripe", explode(stripes))
        n_lanes = self._n_lanes(users.sparkSession)
        movies = fan_out(movie_side, "lane", n_lanes, most=n_lanes, by=["stripe"])
        tile, users = col("stripe") * n_lanes + col("lane"), users.withColumn(
            "lane", col("shard") % n_lanes
        )
        sides = (
            side.withColumn("tile", tile).drop("stripe", "lane")
            for side in (users, movies)
        )
        return run_lanes(
            kernel, schema, *sides, self.n_stripes * n_lanes, self.n_scenarios, prepare
        )

    def run_by_load(
        self,
        kernel: Kernel,
        schema: str,
        user_side: DataFrame,
        movie_side: DataFrame,
        prepare: Prepare = pa.table,
    ) -> DataFrame:
        """Like ``run``, but scale each stripe's shard count with its load. Every user row must have a ``stripe``."""
        spark = user_side.sparkSession
        keys = [*scenario_columns(user_side), "stripe"]
        shard_counts = user_side.groupBy(*keys).agg(
            ceil(F.count("*") / Limits.of(spark).tile_rows).alias("n_shards")
        )
        shard_counts, metrics = store_with_metrics(
            shard_counts, n_rows=F.count("*"), most=F.max("n_shards")
        )
        max_shards = metrics["most"] or 1
        users, movies = (
            lookup_join(side, shard_counts, keys, "inner", metrics["n_rows"])
            for side in (user_side, movie_side)
        )
        sides = (
            users.withColumn(
                "shard", hash_partition_id(col("n_shards"), "user_id")
            ).drop("n_shards"),
            fan_out(movies, "shard", col("n_shards"), max_shards, by=keys).drop(
                "n_shards"
            ),
        )
        stride = choose_tile_stride(spark, max_shards, self.n_scenarios)
        return self._run(
            lambda shard, stripe: kernel(shard, prepare(stripe)), schema, sides, stride
        )

    def _n_lanes(self, spark: SparkSession) -> int:
        """Choose enough lanes per stripe and scenario to keep all cores busy, adding more only once those are full."""
        min_lanes = count_partitions(
            spark.sparkContext.defaultParallelism, self.n_stripes * self.n_scenarios
        )
        max_lanes = count_partitions(
            shuffle_partition_count(spark, TASKS_PER_CORE), self.n_stripes
        )
        return min(
            self.n_shards,
            max_lanes,
            min_lanes * count_partitions(self.n_shards, min_lanes * SHARDS_PER_LANE),
        )

    def _run(
        self,
        kernel: Kernel,
        schema: str,
        sides: tuple[DataFrame, DataFrame],
        stride: int,
    ) -> DataFrame:
        tile = col("stripe") * stride + col("shard")
        tiled_sides = [
            side.withColumn("tile", tile).drop("stripe", "shard") for side in sides
        ]
        return run_tiles(
            kernel, schema, tiled_sides, self.n_stripes * stride, self.n_scenarios
        )
