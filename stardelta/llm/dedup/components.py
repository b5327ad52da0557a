"""Distributed connected components for edge lists of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from stardelta.limits import Limits, count_partitions
from stardelta.llm.support.arrays import mix64
from stardelta.llm.support.kernels import map_tiles
from stardelta.llm.support.rows import broadcast_or_skew_join, hash_bucket
from stardelta.operators.sized import SizedFrame


def find_connected_components(edges: SizedFrame, iteration: int = 0) -> SizedFrame:
    """Return ``node, component`` for every endpoint of the ``a, b`` edges. A component's id is any one of its nodes.

    Edges are hash-partitioned into bounded-size tiles, each of which is contracted to star graphs. Every node is
    then assigned to its root with the lowest random rank, and the contracted graph is solved recursively.
    Ranks are rehashed in each iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    n_tiles = count_partitions(edges.n_rows, Limits.of(edges.spark).tile_rows)
    tiles = edges.rows.select("a", "b", hash_bucket(n_tiles, "a", "b").alias("tile"))
    schema = "node long, component long, lot long"
    stars = SizedFrame.store(
        map_tiles(
            tiles, lambda tile: _contract_to_stars(tile, iteration), schema, n_tiles
        )
    )
    if n_tiles == 1:
        return stars.select("node", "component")
    roots = SizedFrame.store(
        stars.rows.groupBy("node").agg(min_by("component", "lot").alias("component"))
    )
    relabelled = relabel(
        relabel(stars.rows.toDF("a", "b", "lot"), "a", roots), "b", roots
    )
    contracted = (
        relabelled.where(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    root_components = find_connected_components(
        SizedFrame.store(contracted.distinct()), iteration + 1
    )
    return SizedFrame.store(
        relabel(roots.rows, "component", root_components).select("node", "component")
    )


def relabel(
    df: DataFrame, node_col: str, components: SizedFrame, into: str | None = None
) -> DataFrame:
    """Map node ids to component ids, in place or in the ``into`` column. Isolated nodes keep their own id."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("found")
    )
    labelled = broadcast_or_skew_join(df, labels, node_col, "left")
    return labelled.withColumn(into or node_col, coalesce("found", node_col)).drop(
        "found"
    )


def find_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Find connected components in memory, labelling each zero-based node with the lowest id in its component."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _contract_to_stars(tile: pa.Table, iteration: int) -> dict[str, np.ndarray]:
    endpoints = np.concatenate([tile["a"].to_numpy(), tile["b"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(iteration)).view(
        np.int64
    )
    ranks, first_idx, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    roots = find_local_components(len(ranks), *local_ids.reshape(2, -1))
    return {"node": nodes, "component": nodes[roots], "lot": ranks[roots]}
