"""Connected components of the movie co-rating graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from stardelta.functions.ratings import CELL_KEYS
from stardelta.operators.profiles import Profiles
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.half_matrix import mirror_cells


def find_connected_components(profiles: Profiles) -> DataFrame:
    """Label each rated movie with its component: ``component_id`` (smallest movie id), ``n_movies`` and ``n_users``.

    Linking each of a user's movies to one anchor movie gives the same components as linking all pairs. The
    graph is then reduced by randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges
    remain, which takes a logarithmic number of iterations even for long chains.
    """
    anchors = profiles.rows.groupBy("user_id").agg(F.min("movie_id").alias("movie_j"))
    rated = profiles.rows.select("user_id", col("movie_id").alias("movie_i"))
    anchor_edges = lookup_join(rated, anchors, "user_id", "inner", profiles.n_users)
    n_anchored = count_if(col("movie_i") == col("movie_j")).alias("n_anchored")
    movies = (
        anchor_edges.groupBy(col("movie_i").alias("movie_id"))
        .agg(n_anchored)
        .withColumn("island", col("movie_id"))
    )
    edges = _deduplicate_edges(anchor_edges)
    for iteration in count():
        if not edges.n_rows:
            break
        representatives = _choose_representatives(edges.rows, iteration)
        movies = _map_to_representatives(movies, "island", representatives)
        edges = _deduplicate_edges(
            _map_to_representatives(
                _map_to_representatives(edges.rows, "movie_i", representatives),
                "movie_j",
                representatives,
            )
        )

    movies = SizedFrame.store(movies)
    components = movies.rows.groupBy("island").agg(
        F.min("movie_id").alias("component_id"),
        F.count("*").alias("n_movies"),
        F.sum("n_anchored").alias("n_users"),
    )
    return lookup_join(movies.rows, components, "island", "inner", movies.n_rows).drop(
        "island", "n_anchored"
    )


def _deduplicate_edges(edges: DataFrame) -> SizedFrame:
    ordered = edges.select(least(*CELL_KEYS), greatest(*CELL_KEYS)).toDF(*CELL_KEYS)
    return SizedFrame.store(ordered.where(col("movie_i") != col("movie_j")).distinct())


def _choose_representatives(edges: DataFrame, iteration: int) -> SizedFrame:
    """Map each movie to the neighbour with the lowest hash in this iteration, if that hash is lower than its own."""

    def vertex_hash(movie_col: str) -> Column:
        return xxhash64(movie_col, lit(iteration))

    min_neighbours = (
        mirror_cells(edges)
        .groupBy("movie_i")
        .agg(min_by("movie_j", vertex_hash("movie_j")).alias("movie_j"))
    )
    return SizedFrame.store(
        min_neighbours.where(vertex_hash("movie_j") < vertex_hash("movie_i"))
    )


def _map_to_representatives(
    df: DataFrame, movie_col: str, representatives: SizedFrame
) -> DataFrame:
    """Replace each movie id in ``movie_col`` with its representative, if it has one."""
    joined = lookup_join(
        df,
        representatives.rows.toDF(movie_col, "leader"),
        movie_col,
        table_rows=representatives.n_rows,
    )
    return joined.withColumn(movie_col, coalesce("leader", movie_col)).drop("leader")
