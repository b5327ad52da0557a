"""Item-based collaborative filtering using the cosine similarity of movie rating vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sqrt

from stardelta.operators.profiles import Profiles, mean_rating
from stardelta.operators.relational import lookup_join, top_per_group
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.co_rating import (
    CellFormula,
    co_rating_matrix,
    co_rating_sums,
)
from stardelta.operators.tiles.half_matrix import mirror_cells
from stardelta.operators.tiles.pair_scoring import Sources, sum_over_sources

# Round similarities to this many decimals before ranking, so that floating-point error cannot break a tie.
RANKING_DECIMALS = 9

# With ratings L2-normalised per movie, the dot product equals the cosine similarity.
COSINE = {"similarity": [(1.0, "scaled", "scaled")]}
COMMON_USERS = {"n_common": [(1.0, "rated", "rated")]}


def nearest_movies(profiles: Profiles, k: int = 20) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours with their common user counts; ties go to the smaller id."""
    half_matrix = co_rating_sums(
        _normalise_movie_vectors(profiles),
        CellFormula(COSINE | COMMON_USERS, counts=COMMON_USERS),
    )
    similarities = mirror_cells(
        half_matrix.withColumn("closeness", F.round("similarity", RANKING_DECIMALS))
    )
    ranked = top_per_group(similarities, ["movie_i"], [desc("closeness"), "movie_j"], k)
    renames = {"movie_i": "movie_id", "movie_j": "neighbour_id"}
    return ranked.select(
        "movie_i", "rank", "movie_j", "similarity", "n_common"
    ).withColumnsRenamed(renames)


def predict_item_based(profiles: Profiles, pairs: SizedFrame, k: int = 20) -> DataFrame:
    """Predict each pair as the similarity-weighted mean rating of the user's ``k`` movies nearest to the target.

    Returns the pairs that have at least one neighbour, with ``n_neighbours`` and ``predicted_rating`` added.
    """

    def compute_neighbour_terms(sources: Sources) -> dict:
        is_neighbour = sources.ranks(sources["similarity"].round(RANKING_DECIMALS)) <= k
        weight = sources["similarity"] * is_neighbour
        rating = sources["rating_sum"] / sources["n_ratings"]
        return {
            "n_neighbours": is_neighbour,
            "weight": weight,
            "weighted_rating": weight * rating,
        }

    matrix = co_rating_matrix(_normalise_movie_vectors(profiles), CellFormula(COSINE))
    sums = sum_over_sources(
        profiles,
        matrix,
        pairs,
        ["n_neighbours", "weight", "weighted_rating"],
        compute_neighbour_terms,
    )
    return sums.where(col("n_neighbours") > 0).select(
        *pairs.rows.columns,
        col("n_neighbours").cast("long"),
        (col("weighted_rating") / col("weight")).alias("predicted_rating"),
    )


def _normalise_movie_vectors(profiles: Profiles) -> Profiles:
    """Add each pair's mean rating, L2-normalised per movie, as ``scaled``, along with a ``rated`` flag."""
    norms = profiles.rows.groupBy("movie_id").agg(
        sqrt(F.sum(mean_rating() ** 2)).alias("norm")
    )
    joined = lookup_join(profiles.rows, norms, "movie_id", "inner", profiles.n_movies)
    return profiles.with_rows(
        joined.withColumns({"scaled": mean_rating() / col("norm"), "rated": lit(True)})
    )
