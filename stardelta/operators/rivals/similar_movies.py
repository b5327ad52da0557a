"""Approximate nearest-neighbour search over movie factors, avoiding an all-pairs comparison.

Some movies are sampled as landmarks, and every movie is assigned to the Voronoi cell of its nearest one.
Each query probes the cells of its nearest landmarks exhaustively. Cell size stays constant as the
catalogue grows, so the work per movie and the recall stay about the same.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from stardelta.functions.hashing import uniform_hash
from stardelta.functions.metrics import null_to_zero
from stardelta.limits import count_partitions
from stardelta.operators.relational import top_per_group
from stardelta.operators.rivals.factors import FactorModel
from stardelta.operators.tiles.kernels import run_tiles, to_matrix
from stardelta.operators.tiles.sparse import (
    Arrays,
    top_k_per_row,
    ranked_top_k_per_row,
    row_batches,
)
from stardelta.sources.scratch import store

# Noise added before cell assignment to avoid skew: it spreads identical vectors across their duplicate landmarks.
JITTER = 1e-3
# Caps the broadcast size. Beyond this limit cells grow, which increases both runtime and recall.
MAX_LANDMARKS = 200_000


def similar_by_factors(
    model: FactorModel, n: int = 10, movies_per_cell: int = 128, n_probes: int = 16
) -> DataFrame:
    """Return each movie's ``n`` approximate nearest neighbours, with the exact cosine similarity of their factors.

    The bias is excluded because it reflects a movie's overall quality rather than its characteristics.
    """
    movies = store(_normalise_factors(model.only(0)))
    n_cells = min(count_partitions(model.n_movies, movies_per_cell), MAX_LANDMARKS)
    sampled_vectors = (
        movies.orderBy(xxhash64("movie_id"))
        .limit(n_cells)
        .select("place")
        .toArrow()["place"]
    )
    landmarks = movies.sparkSession.sparkContext.broadcast(sampled_vectors)

    @arrow_udf("array<long>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        return _nearest_landmarks(
            to_matrix(pa.chunked_array([vectors])), to_matrix(landmarks.value), n_probes
        )

    assignments = store(
        movies.select("movie_id", "vector", find_nearest_cells("place").alias("cells"))
    )
    queries = assignments.select("movie_id", "vector", explode("cells").alias("tile"))
    members = assignments.select("movie_id", "vector", col("cells")[0].alias("tile"))
    schema = "movie_id long, neighbour_id long, similarity double"
    cell_top_n = run_tiles(
        partial(_nearest_in_cell, n), schema, [queries, members], n_cells
    )
    ranked = top_per_group(
        cell_top_n, ["movie_id"], [desc("similarity"), "neighbour_id"], n
    )
    return ranked.select("movie_id", "rank", "neighbour_id", "similarity")


def _normalise_factors(model: FactorModel) -> DataFrame:
    """Return each movie's L2-normalised factors as ``vector`` (zeros if the norm is 0), and jittered as ``place``."""
    factors = F.slice("vector", 2, model.settings[0].n_factors)
    norm = sqrt(aggregate(factors, lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform(factors, lambda x: null_to_zero(try_divide(x, "length")))
    movies = model.movies.withColumn("length", norm).select(
        "movie_id", unit_vector.alias("vector")
    )
    return movies.withColumn(
        "place",
        transform("vector", lambda x, i: x + JITTER * uniform_hash("movie_id", i)),
    )


def _nearest_landmarks(vectors: np.ndarray, landmarks: np.ndarray, n: int) -> pa.Array:
    half_squared_norms, n = (landmarks**2).sum(axis=1) / 2, min(n, len(landmarks))
    batches = row_batches(len(vectors), len(landmarks))
    nearest = [
        ranked_top_k_per_row(vectors[batch] @ landmarks.T - half_squared_norms, n)[1]
        for batch in batches
    ]
    return pa.FixedSizeListArray.from_arrays(np.concatenate(nearest), n).cast(
        pa.list_(pa.int64())
    )


def _nearest_in_cell(n: int, seekers: pa.Table, members: pa.Table) -> Iterator[Arrays]:
    members = members.sort_by("movie_id")
    query_ids = seekers["movie_id"].to_numpy()
    member_ids = members["movie_id"].to_numpy()
    for batch in row_batches(len(query_ids), len(member_ids)):
        similarities = (
            to_matrix(seekers["vector"][batch]) @ to_matrix(members["vector"]).T
        )
        rows, columns = top_k_per_row(
            np.where(query_ids[batch, None] != member_ids, similarities, -np.inf), n
        )
        yield {
            "movie_id": query_ids[batch][rows],
            "neighbour_id": member_ids[columns],
            "similarity": similarities[rows, columns],
        }
