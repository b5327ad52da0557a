"""Near-duplicate detection for embeddings: filter candidates with binary codes, then verify them exactly.

Identical vectors are deduplicated, and each distinct vector is stored with its code and correction factor.
Vectors with the same label are compared in bounded-size tiles; large labels are first bucketed by LSH banding.
Within a tile, cosine similarity is estimated from the codes, and only pairs whose upper confidence bound
reaches the threshold are verified. Each tile returns link counts and star graphs rather than all matching pairs.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stardelta.llm.dedup.binary_codes import Quantiser, to_units
from stardelta.llm.dedup.blocks import replicate_to_tiles
from stardelta.llm.dedup.code_bands import Banding, compute_band_buckets, choose_banding
from stardelta.llm.dedup.components import (
    find_connected_components,
    find_local_components,
    relabel,
)
from stardelta.llm.support.arrays import from_matrix, to_matrix
from stardelta.llm.support.kernels import map_tiles, cache_per_worker
from stardelta.llm.support.rows import (
    broadcast_or_skew_join,
    hash_bucket,
    materialise_with_row_ids,
)
from stardelta.operators.sized import SizedFrame

# Tolerance for float32 rounding error in the estimates.
ROUNDING_MARGIN = 1e-4

QuantiserProvider = Callable[[], Callable[[int], Quantiser]]


@dataclass(frozen=True)
class SearchSettings:
    """Similarity threshold and recall settings for the near-duplicate search.

    Attributes:
        min_cosine: minimum cosine similarity for two vectors to be linked. Pairs below it are never linked.
        confidence: standard errors in the upper bound, which misses a link with probability < exp(-confidence**2 / 2).
        miss_rate: fraction of links at the threshold that LSH banding may miss in a large label.
        block_rows: number of vectors on one side of a tile.
    """

    min_cosine: float = 0.93
    confidence: float = 6.0
    miss_rate: float = 1e-4
    block_rows: int = 2_048
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.min_cosine < 1:
            raise ValueError(
                f"min_cosine must lie between 0 and 1, got {self.min_cosine}"
            )


def group_embeddings(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Cluster near-duplicate ``vec_id, embedding, label`` rows, returning ``vec_id, n_links, component_id, kept``.

    For each input row, ``n_links`` counts the other rows with the same label that meet the similarity threshold,
    including exact duplicates. ``component_id`` is the smallest id in the row's connected component, and ``kept``
    is true if that is the row's own id. Rows with a null label, or with a vector that is null, empty, zero or has
    a null or non-finite element, are never linked; neither are vectors of different dimensions. Rows with a null
    id are linked as usual but are ignored when choosing the component id.
    """
    group_key = xxhash64("label", F.size("embedding")).alias("space")
    digest = struct(
        xxhash64("label", "embedding").alias("high"),
        xxhash64("embedding", "label").alias("low"),
    )
    rows = materialise_with_row_ids(
        vectors.select(
            "vec_id",
            "embedding",
            group_key,
            when(_is_valid_embedding(), digest).alias("digest"),
        )
    )
    quantisers = cache_per_worker(
        vectors.sparkSession, _cached_quantisers, settings.seed
    )
    points = SizedFrame.store(_encode(_deduplicate_vectors(rows.rows), quantisers))

    compare_tile = partial(_compare_vectors, quantisers=quantisers, settings=settings)
    matches = SizedFrame.store(
        map_tiles(
            _assign_tiles(points, settings),
            compare_tile,
            "point long, root long, n_links long",
        )
    )
    edges = (
        matches.rows.where(col("point") != col("root"))
        .select("point", "root")
        .distinct()
        .toDF("a", "b")
    )
    degrees = matches.with_rows(
        matches.rows.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    )

    clustered = broadcast_or_skew_join(points.rows, degrees, "point", "left")
    clustered = relabel(
        clustered,
        "point",
        find_connected_components(SizedFrame.store(edges)),
        into="component",
    )
    n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
    clustered = SizedFrame.store(
        clustered.select("digest", "component", "first_id", n_links.alias("n_links"))
    )
    component_ids = clustered.with_rows(
        clustered.rows.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    annotated = broadcast_or_skew_join(
        rows.rows,
        clustered.with_rows(
            broadcast_or_skew_join(clustered.rows, component_ids, "component")
        ),
        "digest",
        "left",
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return annotated.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _cached_quantisers(seed: int) -> Callable[[int], Quantiser]:
    return lru_cache(8)(partial(Quantiser, seed=seed))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by label and vector, returning one ``point`` for each distinct combination."""
    shared_cols = (any_value(name).alias(name) for name in ("space", "embedding"))
    aggregates = (
        F.min("row").alias("point"),
        F.min("vec_id").alias("first_id"),
        count("*").alias("n_copies"),
    )
    return (
        df.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(*aggregates, *shared_cols)
    )


def _encode(points: DataFrame, quantisers: QuantiserProvider) -> DataFrame:
    """Add each point's binary ``code`` and correction ``factor``."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _split_by(
                batch, batch["embedding"].value_lengths().to_numpy()
            ):
                unit_vectors = to_units(to_matrix(group["embedding"]))
                codes, factors = quantisers()(unit_vectors.shape[1]).encode(
                    unit_vectors
                )
                yield group.append_column("code", from_matrix(codes)).append_column(
                    "factor", pa.array(factors)
                )

    added_fields = StructType.fromDDL("code array<long>, factor double")
    return points.mapInArrow(
        encode_batches, StructType([*points.schema, *added_fields])
    )


def _assign_buckets(points: SizedFrame, settings: SearchSettings) -> DataFrame:
    """Return ``point, space, n_bits, band, bucket`` rows, choosing the LSH banding by each space's point count."""
    sizes = [2**power for power in range(points.n_rows.bit_length() + 1)]
    bandings = [
        choose_banding(
            size, settings.block_rows, settings.min_cosine, settings.miss_rate
        )
        for size in sizes
    ]
    space_sizes = points.rows.groupBy("space").agg(
        F.round(log2(count("*"))).cast("int").alias("power")
    )
    points_with_size = broadcast_or_skew_join(
        points.rows.select("point", "space", "code"),
        SizedFrame.store(space_sizes.where(col("power") > 0)),
        "space",
    )

    def add_band_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _split_by(
                batch,
                batch["power"].to_numpy(),
                batch["code"].value_lengths().to_numpy(),
            ):
                banding = bandings[group["power"][0].as_py()]
                buckets = from_matrix(
                    compute_band_buckets(
                        to_matrix(group["code"]), banding, settings.seed
                    )
                )
                n_bits = pa.repeat(banding.n_bits, len(group))
                yield group.select(["point", "space"]).append_column(
                    "n_bits", n_bits
                ).append_column("buckets", buckets)

    banded = points_with_size.mapInArrow(
        add_band_buckets, "point long, space long, n_bits long, buckets array<long>"
    )
    return banded.select(
        "point", "space", "n_bits", posexplode("buckets").alias("band", "bucket")
    )


def _assign_tiles(points: SizedFrame, settings: SearchSettings) -> DataFrame:
    """Assign points to tiles. Buckets skewed by near duplicates are split into blocks, with a tile per block pair."""
    bucket_cols = ["space", "band", "bucket"]
    members = SizedFrame.store(_assign_buckets(points, settings))
    candidate_buckets = (
        members.rows.groupBy(*bucket_cols).count().where(col("count") > 1)
    )
    n_blocks = ceil(col("count") / settings.block_rows)
    payload_cols = ["point", "n_copies", "code", "factor", "embedding"]
    bucketed = broadcast_or_skew_join(
        members.rows, members.with_rows(candidate_buckets), bucket_cols
    ).join(points.rows.select(payload_cols), "point")
    tiles = replicate_to_tiles(
        bucketed, bucket_cols, hash_bucket(n_blocks, "point"), n_blocks
    )
    return tiles.select("tile", "is_left", "is_right", "band", "n_bits", *payload_cols)


def _compare_vectors(
    tile: pa.Table, quantisers: QuantiserProvider, settings: SearchSettings
) -> dict[str, np.ndarray]:
    """Return the linked row count and local component root for each point that has links in this tile."""
    unit_vectors = to_units(to_matrix(tile["embedding"]))
    codes = to_matrix(tile["code"])
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    quantiser = quantisers()(unit_vectors.shape[1])
    factors = tile["factor"].to_numpy()[left]
    margins = (
        settings.confidence * quantiser.standard_errors(factors, settings.min_cosine)
        + ROUNDING_MARGIN
    )
    is_candidate = (
        quantiser.estimate(codes[left], factors, unit_vectors[right])
        >= (settings.min_cosine - margins)[:, None]
    )
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[row_mask][:, col_mask]
    # To avoid double counting, keep a pair only in the first band where it shares a bucket.
    earlier_bands = Banding(tile["band"][0].as_py(), tile["n_bits"][0].as_py())
    for buckets in compute_band_buckets(codes, earlier_bands, settings.seed).T:
        is_candidate &= buckets[left, None] != buckets[right]
    left_idx, right_idx = np.nonzero(
        is_candidate
        & (unit_vectors[left] @ unit_vectors[right].T >= settings.min_cosine)
    )

    a = left[left_idx]
    b = right[right_idx]
    points = tile["point"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = (
        np.bincount(a, n_copies[b], len(tile)) + np.bincount(b, n_copies[a], len(tile))
    ).astype(np.int64)
    has_links = n_links > 0
    roots = find_local_components(len(tile), a, b)
    return {
        "point": points[has_links],
        "root": points[roots[has_links]],
        "n_links": n_links[has_links],
    }


def _split_by(batch: pa.RecordBatch, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    distinct_keys, group_ids = np.unique(
        np.column_stack(keys), axis=0, return_inverse=True
    )
    return (
        batch.filter(group_ids == group_id) for group_id in range(len(distinct_keys))
    )
