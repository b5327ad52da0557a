"""Reports on the deviation matrix: movie scores, drift and highest-support neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
)

from stardelta.functions.ratings import CELL_KEYS
from stardelta.operators.deviation import DeviationModel, deviation, deviation_cells
from stardelta.operators.iteration import iterate_with_checkpoints
from stardelta.operators.profiles import Profiles, mean_rating
from stardelta.operators.relational import lookup_join, top_per_group
from stardelta.operators.sized import SizedFrame
from stardelta.sources.scratch import store

SERVING_SCHEMA = "movie_i long, neighbours array<struct<rank int, movie_j long, deviation double, cardinality long>>"


def build_serving_records(model: DeviationModel, k: int = 50) -> DataFrame:
    """Build one compact serving record per movie, with its top ``k`` deviations ordered by cardinality."""
    top_neighbours = top_per_group(
        model.deviations(), ["movie_i"], [desc("cardinality"), "movie_j"], k
    )
    neighbour = struct("rank", "movie_j", "deviation", "cardinality")
    return top_neighbours.groupBy("movie_i").agg(
        sort_array(collect_list(neighbour)).alias("neighbours")
    )


def measure_drift(ratings: DataFrame, cutoff: int) -> DataFrame:
    """Compare each movie's deviations before ``cutoff`` (epoch seconds) with those at or after it.

    Only cells present in both periods are included, each weighted by the smaller of its two cardinalities.
    """
    is_second_period = col("rated_at") >= cutoff
    periods = ratings.where(col("rated_at") > 0).withColumn(
        "scenario", is_second_period.cast("int")
    )
    shifts = (
        deviation_cells(Profiles.of(periods, n_scenarios=2))
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("n_periods"),
            F.min("cardinality").alias("weight"),
            F.sum((2 * col("scenario") - 1) * deviation()).alias("shift"),
        )
        .where(col("n_periods") == 2)
    )
    weight, shift = col("weight"), col("shift")
    movie_shifts = (
        struct(col(key).alias("movie_id"), (sign * shift).alias("shift"))
        for key, sign in zip(CELL_KEYS, (1, -1))
    )
    return (
        shifts.select("weight", inline(array(*movie_shifts)))
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_cells"),
            F.sum(weight).alias("total_weight"),
            sqrt(F.sum(weight * shift * shift) / F.sum(weight)).alias("rms_shift"),
            count_if(shift > 0).alias("n_risen"),
            count_if(shift < 0).alias("n_fallen"),
        )
    )


def score_movies(model: DeviationModel, n_iterations: int = 20) -> DataFrame:
    """Fit a score to the deviations of each movie in the matrix, correcting for user rating bias.

    Scores start at the mean rating. Each iteration moves a score halfway to the weighted mean of
    deviation plus score over the movie's neighbours. Iterations read only the matrix, whose size does not
    depend on the number of users.
    """
    matrix = model.matrix.whole()
    supports = matrix.groupBy(col("movie_i").alias("movie_id")).agg(
        F.sum("cardinality").alias("support")
    )
    movies = supports.join(model.profiles.totals("movie_id"), "movie_id")
    movies = SizedFrame.store(
        movies.select("movie_id", "support", mean_rating().alias("mean_rating"))
    )
    # A self-loop with the combined weight of all other neighbours damps each update by half.
    self_loops = movies.rows.select("movie_id", "movie_id", lit(0.0), "support").toDF(
        *matrix.columns
    )
    cells = store(matrix.unionByName(self_loops))
    updated_score = F.sum(col("diff_sum") + col("cardinality") * col("score")) / F.sum(
        "cardinality"
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        scored = lookup_join(
            cells, scores.toDF("movie_j", "score"), "movie_j", "inner", movies.n_rows
        )
        return scored.groupBy(col("movie_i").alias("movie_id")).agg(
            updated_score.alias("score")
        )

    return movies.rows.join(
        iterate_with_checkpoints(
            update_scores, movies.rows.select("movie_id", "mean_rating"), n_iterations
        ),
        "movie_id",
    )
