"""Specialised recommendation lists and reports on them.

Lists have the columns ``user_id, rank, movie_id, predicted_rating``; ``catalogue.recommend`` builds them for all users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, lit, try_divide

from stardelta.functions.metrics import has_prediction, null_to_zero
from stardelta.functions.ratings import PAIR_KEYS, clip, has_ids
from stardelta.operators.catalogue import rank_movies, recommend
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.prediction import predict_pairs
from stardelta.operators.profiles import Profiles, distinct_pairs
from stardelta.operators.relational import (
    replicate_rows,
    lookup_join,
    with_global_row_number,
    top_per_group,
)
from stardelta.sources.scratch import store, store_with_metrics


def with_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Add title and genres to recommendations. Movies missing from the catalogue are kept, with nulls."""
    enriched = lookup_join(
        recommendations, movies.select("movie_id", "title", "genres"), "movie_id"
    )
    return enriched.select(
        "user_id", "rank", "movie_id", "title", "genres", "predicted_rating"
    )


def recommend_for_user(profiles: Profiles, user_id: int, n: int = 10) -> DataFrame:
    """Return the same list as ``recommend`` for a single user, in time linear in the number of profile rows.

    No matrix is built. Its cells are sums over users, so predictions can be aggregated by user
    instead: each contributes their ratings, weighted by their ``overlap`` with the target user and offset
    by the rating difference (``gap``) between the two on co-rated movies.
    """
    count = col("n_ratings")
    total = col("rating_sum")
    user_profile = profiles.rows.where(col("user_id") == user_id)
    user_profile = user_profile.select(
        "movie_id", count.alias("own_n"), total.alias("own_sum")
    )
    neighbours = (
        lookup_join(profiles.rows, user_profile, "movie_id", "inner", profiles.n_movies)
        .groupBy("user_id")
        .agg(
            F.sum(count * col("own_n")).alias("overlap"),
            F.sum(count * col("own_sum") - total * col("own_n")).alias("gap"),
        )
    )
    predicted = F.sum(total * col("overlap") + count * col("gap")) / F.sum(
        count * col("overlap")
    )
    predictions = (
        lookup_join(profiles.rows, neighbours, "user_id", "inner", profiles.n_users)
        .groupBy("movie_id")
        .agg(clip(predicted).alias("predicted_rating"))
    )
    top_n = (
        predictions.join(user_profile, "movie_id", "left_anti")
        .orderBy(desc("predicted_rating"), "movie_id")
        .limit(n)
    )
    return rank_movies(
        top_n.withColumn("user_id", lit(user_id).cast("long")), ["user_id"], n
    )


def recommend_with_fallback(
    model: DeviationModel, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return a full list for each of the distinct ``users``, including those unknown to the model.

    Predicted movies rank first (``origin`` 'model'); the most rated unseen movies fill the rest ('popular').
    """
    recommendations = store(recommend(model, n).join(users, "user_id", "left_semi"))
    fallback_users = users.select("user_id").join(
        recommendations.where(col("rank") == n), "user_id", "left_anti"
    )
    excluded = model.profiles.rows.select(*PAIR_KEYS).unionByName(
        recommendations.select(*PAIR_KEYS)
    )
    fallbacks = _most_rated_excluding(
        model.profiles, fallback_users, excluded, n
    ).withColumn("origin", lit("popular"))
    predicted = recommendations.withColumnRenamed("rank", "place").withColumn(
        "origin", lit("model")
    )
    candidates = predicted.unionByName(fallbacks, allowMissingColumns=True)
    ranked = top_per_group(
        candidates, ["user_id"], [col("origin") == "popular", "place"], n
    )
    return ranked.select("user_id", "rank", "movie_id", "origin", "predicted_rating")


def _most_rated_excluding(
    profiles: Profiles, users: DataFrame, excluded: DataFrame, n: int
) -> DataFrame:
    """Return at least the ``n`` most rated movies not ``excluded`` for each user, with popularity rank in ``place``."""
    # Taking the excluded count plus n is enough, even if all of a user's excluded movies rank highest.
    excluded_counts = users.join(excluded.groupBy("user_id").count(), "user_id", "left")
    depths = excluded_counts.select(
        "user_id", (null_to_zero("count") + n).alias("depth")
    )
    depths, metrics = store_with_metrics(
        depths, n_users=F.count("*"), deepest=null_to_zero(F.max("depth"))
    )
    popularity_ranks = with_global_row_number(
        profiles.totals("movie_id"), [desc("n_ratings"), "movie_id"], "place"
    )
    top_movies = popularity_ranks.where(col("place") < metrics["deepest"]).select(
        "place", "movie_id"
    )
    candidates = lookup_join(
        replicate_rows(depths, "place", col("depth")),
        top_movies,
        "place",
        "inner",
        metrics["deepest"],
    )
    user_exclusions = lookup_join(
        excluded, depths, "user_id", "left_semi", metrics["n_users"]
    )
    return candidates.join(user_exclusions, PAIR_KEYS, "left_anti").select(
        *PAIR_KEYS, "place"
    )


def rerank(model: DeviationModel, candidates: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` candidates per ``slate_id`` and user, keeping only unseen movies with a prediction."""
    slates = (
        candidates.where(has_ids() & col("slate_id").isNotNull())
        .select("slate_id", *PAIR_KEYS)
        .distinct()
    )
    pairs = distinct_pairs(slates)
    unseen = pairs.with_rows(
        pairs.rows.join(model.profiles.rows, PAIR_KEYS, "left_anti")
    )
    predictions = predict_pairs(model, unseen).where(has_prediction())
    return rank_movies(
        lookup_join(slates, predictions, PAIR_KEYS, "inner", pairs.n_rows),
        ["slate_id", "user_id"],
        n,
    )


def measure_exposure(
    recommendations: DataFrame, profiles: Profiles, movies: DataFrame
) -> DataFrame:
    """Compute the rating count, recommendation frequency and mean rank of every rated or catalogued movie."""
    exposure = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"),
        avg("rank").alias("mean_rank"),
        count_if(col("rank") == 1).alias("n_led"),
    )
    exposure, metrics = store_with_metrics(exposure, all_lists=F.sum("n_led"))
    all_movies = movies.select("movie_id").join(
        profiles.totals("movie_id"), "movie_id", "full"
    )
    return all_movies.join(exposure, "movie_id", "left").select(
        "movie_id",
        null_to_zero("n_ratings").alias("n_ratings"),
        null_to_zero("n_lists").alias("n_lists"),
        "mean_rank",
        try_divide(null_to_zero("n_lists"), lit(metrics["all_lists"] or 0)).alias(
            "list_share"
        ),
    )


def find_rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs whose rank differs between two versions of the lists; the rank is null where a pair is absent."""
    old_ranks = old.select(*PAIR_KEYS, col("rank").alias("old_rank"))
    new_ranks = new.select(*PAIR_KEYS, col("rank").alias("new_rank"))
    return old_ranks.join(new_ranks, PAIR_KEYS, "full").where(
        ~col("old_rank").eqNullSafe(col("new_rank"))
    )
