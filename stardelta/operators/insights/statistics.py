"""Descriptive statistics of the ratings, computed before model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from stardelta.functions.metrics import null_to_zero
from stardelta.functions.ratings import PAIR_KEYS, damped_mean, has_ids, is_valid_rating
from stardelta.operators.profiles import mean_rating, aggregate_ratings
from stardelta.operators.relational import repartition_by_row_count
from stardelta.sources.scratch import store_with_metrics


def summarise_dataset(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarise raw ratings in one row: total, valid and distinct counts, rating scale and sparsity."""
    # Aggregate in one pass to one row per user-movie pair, plus a single row for all invalid ratings.
    masked_columns = {
        name: when(is_valid_rating(), col(name)) for name in (*PAIR_KEYS, "rating")
    }
    pairs = aggregate_ratings(
        ratings.withColumns(masked_columns),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    pairs, metrics = store_with_metrics(pairs, n_rows=F.sum("n_ratings"))
    valid_pairs = pairs.where(has_ids())
    per_movie = valid_pairs.groupBy("movie_id").agg(
        count("*").alias("n_users"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    catalogue = movies.select("movie_id", lit(True).alias("known")).distinct()
    totals = per_movie.join(catalogue, "movie_id", "left").agg(
        null_to_zero(F.sum("n_ratings")).alias("n_valid"),
        count("*").alias("n_rated_movies"),
        null_to_zero(F.sum("n_users")).alias("n_user_movies"),
        count_if(col("known").isNull()).alias("n_unknown_movies"),
        F.min("lowest").alias("min_rating"),
        F.max("highest").alias("max_rating"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
    )
    summary = totals.select(
        lit(metrics["n_rows"] or 0).cast("long").alias("n_rows"),
        movies.agg(count("*")).scalar().alias("n_catalogue"),
        "n_valid",
        valid_pairs.agg(count_distinct("user_id")).scalar().alias("n_users"),
        *totals.drop("n_valid").columns,
    )
    possible_pairs = col("n_users").cast("double") * col("n_rated_movies")
    return summary.withColumn(
        "sparsity", 1 - try_divide("n_user_movies", possible_pairs)
    )


def describe_movies(
    ratings: DataFrame, movies: DataFrame, damping: float = 25
) -> DataFrame:
    """Compute the count, mean, standard deviation, exact median and damped mean of each movie's valid ratings.

    The statistics come from a per-movie rating histogram, so even a heavily rated movie needs only
    a few rows rather than a sort of all its ratings.
    """
    n = col("count")
    rating = col("rating")
    cumulative_count = col("reached")
    total = col("n_ratings")
    movie_window = Window.partitionBy("movie_id")
    rating_counts, metrics = store_with_metrics(
        ratings.groupBy(*PAIR_KEYS, "rating").count(), mean=F.sum(n * rating) / F.sum(n)
    )
    histogram = rating_counts.groupBy("movie_id", "rating").agg(F.sum(n).alias("count"))
    histogram = histogram.withColumns(
        {
            "reached": F.sum(n).over(movie_window.orderBy("rating")),
            "n_ratings": F.sum(n).over(movie_window),
            "rating_sum": F.sum(n * rating).over(movie_window),
        }
    )
    median_bounds = F.min(when(2 * cumulative_count >= total, rating)), F.min(
        when(2 * cumulative_count > total, rating)
    )
    movie_stats = histogram.groupBy("movie_id", "n_ratings", "rating_sum").agg(
        sqrt(F.sum(n * (rating - mean_rating()) ** 2) / F.sum(n)).alias(
            "stddev_rating"
        ),
        (sum(median_bounds) / 2).alias("median_rating"),
    )
    user_counts = rating_counts.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    overall_mean = lit(metrics["mean"]).cast("double")
    return movies.join(
        movie_stats.join(user_counts, "movie_id"), "movie_id", "full"
    ).select(
        "movie_id",
        "title",
        null_to_zero("n_ratings").alias("n_ratings"),
        null_to_zero("n_users").alias("n_users"),
        mean_rating().alias("mean_rating"),
        "stddev_rating",
        "median_rating",
        damped_mean(
            null_to_zero("rating_sum"), null_to_zero("n_ratings"), overall_mean, damping
        ).alias("damped_mean"),
    )


def measure_pair_load(ratings: DataFrame) -> DataFrame:
    """Count the ordered pairs of ratings on different movies that each user contributes to the matrix.

    The pairs are never materialised. The sum of absolute differences is derived from cumulative counts
    over sorted ratings, computed for the user's full history minus the pairs within each movie.
    """
    n = col("n")
    per_user_and_per_movie = ratings.groupingSets(
        [["user_id", "rating"], [*PAIR_KEYS, "rating"]], *PAIR_KEYS, "rating"
    )
    histogram = repartition_by_row_count(
        per_user_and_per_movie.agg(count("*").alias("n")),
        2 * ratings.count(),
        *PAIR_KEYS,
    )
    group_window = Window.partitionBy(*PAIR_KEYS)
    cumulative_count = F.sum(n).over(group_window.orderBy("rating"))
    lower_minus_higher = (cumulative_count - n) - (
        F.sum(n).over(group_window) - cumulative_count
    )
    group_totals = (
        histogram.withColumn("differences", 2 * col("rating") * n * lower_minus_higher)
        .groupBy(*PAIR_KEYS)
        .agg(F.sum(n).alias("n"), F.sum("differences").alias("differences"))
    )
    sign = when(col("movie_id").isNull(), 1).otherwise(-1)
    n_pairs = F.sum(sign * n * n)
    user_stats = group_totals.groupBy("user_id").agg(
        F.max(n).alias("n_ratings"),
        count("movie_id").alias("n_movies"),
        n_pairs.alias("n_pairs"),
        try_divide(F.sum(sign * col("differences")), n_pairs).alias(
            "mean_abs_difference"
        ),
    )
    user_stats, metrics = store_with_metrics(
        user_stats, all_pairs=F.sum(col("n_pairs").cast("double"))
    )
    return user_stats.withColumn(
        "pair_share", try_divide("n_pairs", lit(metrics["all_pairs"] or 0.0))
    )
