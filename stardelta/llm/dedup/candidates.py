"""Generate candidate pairs of shingle sets for exact overlap verification.

Sets that share a probe are neighbours. A probe's ``hub`` is the lowest-id set that has it as a leading probe.
Probes with the same hub form one neighbourhood, so near duplicates are compared a few times rather than once
per shingle. Neighbourhoods are partitioned into tiles, where the bitmap filter prunes most pairs.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from stardelta.llm.dedup.blocks import replicate_to_tiles
from stardelta.llm.dedup.outlines import fold_bitmaps, similarity_bounds
from stardelta.llm.support.kernels import map_tiles
from stardelta.llm.support.rows import broadcast_or_skew_join, hash_bucket
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame

# Rounds of hash partitioning for an oversized neighbourhood. Two independent rounds suffice to connect its blocks.
N_PARTITION_ROUNDS = 2


@dataclass(frozen=True)
class Neighbourhoods:
    """Shingle ``sets`` and their ``hub, set_id`` memberships, in which any two near-duplicate sets share a hub."""

    members: SizedFrame
    sets: SizedFrame
    threshold: float
    block_rows: int

    @classmethod
    def of(
        cls, outlines: DataFrame, sets: SizedFrame, threshold: float, block_rows: int
    ) -> Self:
        """Build neighbourhoods from all rows' outlines and the deduplicated sets, each keyed by its first row id."""
        prefix_probes = outlines.select(
            "row", explode(F.slice("probes", 1, "n_leading")).alias("probe")
        )
        hubs = prefix_probes.groupBy("probe").agg(F.min("row").alias("hub"))
        probes = outlines.select(
            col("row").alias("set_id"), explode("probes").alias("probe")
        )
        matches = lookup_join(probes, hubs, "probe", "inner").where(
            col("set_id") != col("hub")
        )
        members = matches.select(
            "hub", explode(array("hub", "set_id")).alias("set_id")
        ).distinct()
        return cls(
            SizedFrame.store(
                broadcast_or_skew_join(members, sets.select("set_id"), "set_id")
            ),
            sets,
            threshold,
            block_rows,
        )

    def crowds(self) -> SizedFrame:
        """Return ``hub`` and ``n_blocks`` for the neighbourhoods that exceed one block."""
        n_blocks = ceil(count("*") / self.block_rows).alias("n_blocks")
        return self.members.with_rows(
            self.members.rows.groupBy("hub").agg(n_blocks).where(col("n_blocks") > 1)
        )

    def likeliest_pairs(self) -> DataFrame:
        """Return ``hub, a, b`` candidate pairs that form a maximum spanning forest of each block.

        The cost is linear even for oversized neighbourhoods. If every pair passes verification, the pairs
        fully determine the connected components within the block.
        """
        members = broadcast_or_skew_join(
            self.members.rows, self.crowds(), "hub", "left"
        ).fillna({"n_blocks": 1})
        assignments = (
            struct(lit(n), hash_bucket(col("n_blocks"), "hub", "set_id", lit(n)))
            for n in range(N_PARTITION_ROUNDS)
        )
        blocks = F.slice(
            array(*assignments),
            1,
            when(col("n_blocks") > 1, N_PARTITION_ROUNDS).otherwise(1),
        )
        partitioned = self._with_outlines(members).withColumn("block", explode(blocks))
        tiles = partitioned.select(
            xxhash64("hub", "block").alias("tile"),
            "hub",
            "set_id",
            "n_shingles",
            "bitmap",
        )
        return map_tiles(
            tiles,
            partial(_max_spanning_forest, threshold=self.threshold),
            "hub long, a long, b long",
        )

    def pairs_across(self, members: SizedFrame) -> DataFrame:
        """Return all cross-component candidate pairs ``a, b`` from ``hub, set_id, component`` rows.

        A neighbourhood's largest component is never compared with itself, so its near duplicates add no pairs here.
        """
        component_sizes = members.rows.groupBy("hub", "component").count()
        n_largest = F.max("count")
        n_other = F.sum("count") - F.max("count")
        layouts = component_sizes.groupBy("hub").agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(n_largest / self.block_rows).cast("int").alias("inner_blocks"),
            ceil(n_other / self.block_rows).cast("int").alias("outer_blocks"),
        )
        multi_component = broadcast_or_skew_join(
            members.rows,
            members.with_rows(layouts.where(col("outer_blocks") > 0)),
            "hub",
        )
        in_largest = col("component") == col("largest")
        inner_blocks = col("inner_blocks")
        outer_blocks = col("outer_blocks")
        block = when(
            in_largest, outer_blocks + hash_bucket(inner_blocks, "set_id")
        ).otherwise(hash_bucket(outer_blocks, "set_id"))
        n_partner_blocks = when(in_largest, outer_blocks).otherwise(
            outer_blocks + inner_blocks
        )
        tiles = replicate_to_tiles(
            self._with_outlines(multi_component), ["hub"], block, n_partner_blocks
        )
        tiles = tiles.select(
            "tile", "is_left", "is_right", "set_id", "component", "n_shingles", "bitmap"
        )
        return map_tiles(
            tiles,
            partial(_find_candidate_pairs, threshold=self.threshold),
            "a long, b long",
        ).distinct()

    def _with_outlines(self, members: DataFrame) -> DataFrame:
        return lookup_join(
            members,
            self.sets.rows.select("set_id", "n_shingles", "bitmap"),
            "set_id",
            "inner",
        )


def _max_spanning_forest(tile: pa.Table, threshold: float) -> dict[str, np.ndarray]:
    """Run Prim's algorithm on the similarity upper bounds, dropping pairs whose bound is below the threshold."""
    order = np.argsort(tile["set_id"].to_numpy())
    ids = tile["set_id"].to_numpy()[order]
    sizes = tile["n_shingles"].to_numpy()[order]
    bitmaps = fold_bitmaps(tile["bitmap"].to_pylist())[order]
    best_bounds = np.zeros(len(ids))
    parents = np.zeros(len(ids), int)
    current, unvisited = 0, np.arange(1, len(ids))
    while len(unvisited):
        bounds = similarity_bounds(sizes, bitmaps, current, unvisited)
        is_better = bounds > best_bounds[unvisited]
        best_bounds[unvisited[is_better]], parents[unvisited[is_better]] = (
            bounds[is_better],
            current,
        )
        current = unvisited[best_bounds[unvisited].argmax()]
        unvisited = unvisited[unvisited != current]
    is_candidate = best_bounds >= threshold
    return {"hub": tile["hub"].to_numpy()[is_candidate]} | _normalise_pairs(
        ids[is_candidate], ids[parents[is_candidate]]
    )


def _find_candidate_pairs(tile: pa.Table, threshold: float) -> dict[str, np.ndarray]:
    ids, components, sizes = (
        tile[name].to_numpy() for name in ("set_id", "component", "n_shingles")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    bitmaps = fold_bitmaps(tile["bitmap"].to_pylist())
    is_candidate = components[left, None] != components[right]
    for row_mask, set_idx in zip(is_candidate, left):
        row_mask &= similarity_bounds(sizes, bitmaps, set_idx, right) >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate) if np.array_equal(left, right) else is_candidate
    )
    return _normalise_pairs(ids[left[left_idx]], ids[right[right_idx]])


def _normalise_pairs(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    return {"a": np.minimum(a, b), "b": np.maximum(a, b)}
