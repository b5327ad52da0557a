"""Evaluation metrics for a model on held-out ratings.

``scored`` always refers to the rows of ``Holdout.test``, one per test pair, with a ``predicted_rating``
that is null where the model has no prediction. Those rows are retained so that coverage is reported
accurately. The few metrics that cannot be computed from per-pair aggregates take ``scored_ratings``,
which has one row per test rating.

Each user has at most ``n_movies`` pairs; when that number is very large, ranking is split across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from stardelta.functions.labels import (
    activity_bucket,
    age_group,
    normalise_gender,
    parse_genres,
)
from stardelta.functions.metrics import (
    coverage_and_rmse,
    has_prediction,
    mae,
    null_to_zero,
    rmse,
)
from stardelta.functions.ratings import LIKE_THRESHOLD, PAIR_KEYS, round_to_half_star
from stardelta.operators.profiles import Profiles, mean_rating
from stardelta.operators.relational import lookup_join, with_places

NO_GENRE = "(none)"
SUBTOTAL = "all"


def compute_error_metrics(scored_ratings: DataFrame) -> DataFrame:
    """Return one row with the number of test ratings, the number with a prediction, RMSE and MAE."""
    n_test = count("*").alias("n_test")
    n_covered = count("predicted_rating").alias("n_covered")
    return scored_ratings.agg(
        n_test, n_covered, rmse().alias("rmse"), mae().alias("mae")
    )


def compute_quality_metrics(
    scored: DataFrame,
    n_movies: int,
    ks: Sequence[int] = (10,),
    like_threshold: float = LIKE_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute error and ranking metrics in one pass, as a single row or one row per ``by`` group.

    Returns ``n_test, n_covered, rmse, n_users`` and, for each k, ``precision_at_<k>`` and ``recall_at_<k>``.
    A user's top-k list holds their k test movies with the highest predictions. A movie is relevant if any of
    the user's test ratings for it is at least ``like_threshold``, even if it has no prediction.
    ``n_users`` counts the users with at least one relevant movie.
    """
    rank = col("place")
    is_relevant = col("top_rating") >= like_threshold
    user_metrics = (
        with_places(
            scored, [*by, "user_id"], "predicted_rating", "movie_id", max(ks), n_movies
        )
        .groupBy(*by, "user_id")
        .agg(
            *coverage_and_rmse(),
            count_if(is_relevant).alias("n_relevant"),
            *(count_if(rank <= k).alias(f"listed_{k}") for k in ks),
            *(count_if((rank <= k) & is_relevant).alias(f"hits_{k}") for k in ks),
        )
    )
    return user_metrics.groupBy(*by).agg(
        null_to_zero(F.sum("n_test")).alias("n_test"),
        null_to_zero(F.sum("n_covered")).alias("n_covered"),
        sqrt(
            try_divide(F.sum(col("n_covered") * col("rmse") ** 2), F.sum("n_covered"))
        ).alias("rmse"),
        count_if(col("n_relevant") > 0).alias("n_users"),
        *(metric for k in ks for metric in _precision_and_recall(k)),
    )


def precision_recall_by_k(
    scored: DataFrame,
    n_movies: int,
    ks: Sequence[int],
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Return the precision and recall from ``compute_quality_metrics`` as one row per cutoff ``k``."""
    metric_structs = (
        struct(
            lit(k).alias("k"),
            "n_users",
            col(f"precision_at_{k}").alias("precision_at_k"),
            col(f"recall_at_{k}").alias("recall_at_k"),
        )
        for k in ks
    )
    return compute_quality_metrics(scored, n_movies, ks, like_threshold).select(
        inline(array(*metric_structs))
    )


def evaluate_recommendations(
    recommendations: DataFrame,
    test: Profiles,
    k: int = 10,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Return one row of hits, precision and recall at ``k`` for published recommendations against relevant held-out movies."""
    top_k = recommendations.where(col("rank") <= k).select(
        *PAIR_KEYS, lit(True).alias("listed")
    )
    relevant = test.rows.where(col("top_rating") >= like_threshold).select(
        *PAIR_KEYS, lit(True).alias("relevant")
    )
    user_metrics = (
        top_k.join(relevant, PAIR_KEYS, "full")
        .groupBy("user_id")
        .agg(
            count_if("relevant").alias("n_relevant"),
            count_if("listed").alias(f"listed_{k}"),
            count_if(col("listed") & col("relevant")).alias(f"hits_{k}"),
        )
    )
    n_users = count_if(col("n_relevant") > 0)
    n_hits = null_to_zero(F.sum(f"hits_{k}"))
    return user_metrics.agg(
        n_users.alias("n_users"), n_hits.alias("n_hits"), *_precision_and_recall(k)
    )


def compute_ranking_metrics(
    scored: DataFrame,
    n_movies: int,
    k: int = 10,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Compute NDCG and reciprocal rank at ``k`` per user, over the test movies that have a prediction.

    A movie's gain is the user's mean test rating of it.
    """
    gain = col("gain")

    def compute_dcg(rank_column: str) -> Column:
        return F.sum(gain / log2(col(rank_column) + 1))

    first_relevant_rank = F.min(when(gain >= like_threshold, col("place")))
    return (
        scored.where(has_prediction())
        .withColumn("gain", mean_rating())
        .transform(
            with_places, ["user_id"], "predicted_rating", "movie_id", k, n_movies
        )
        .transform(
            with_places, ["user_id"], "gain", "movie_id", k, n_movies, "ideal_place"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ranked"),
            (compute_dcg("place") / compute_dcg("ideal_place")).alias(f"ndcg_at_{k}"),
            null_to_zero(1 / first_relevant_rank).alias("reciprocal_rank"),
        )
    )


def rating_confusion_matrix(scored_ratings: DataFrame) -> DataFrame:
    """Count predicted test ratings by actual and predicted half-star value, with shares normalised per actual value."""
    source_columns = {"actual_stars": "rating", "predicted_stars": "predicted_rating"}
    rounded = (
        round_to_half_star(col(source)).alias(name)
        for name, source in source_columns.items()
    )
    grouped = scored_ratings.where(has_prediction()).groupBy(*rounded)
    row_total = F.sum("n_ratings").over(Window.partitionBy("actual_stars"))
    return grouped.agg(count("*").alias("n_ratings")).withColumn(
        "row_share", col("n_ratings") / row_total
    )


def find_coverage_gaps(scored: DataFrame, train: Profiles) -> DataFrame:
    """Return test pairs without a prediction and the reason: a cold-start user, movie or both, or no co-ratings."""
    gaps = _with_training_counts(scored.where(~has_prediction()), train)
    is_new_user = col("user_ratings").isNull()
    is_new_movie = col("movie_ratings").isNull()
    reason = (
        when(is_new_user & is_new_movie, "new_both")
        .when(is_new_user, "new_user")
        .when(is_new_movie, "new_movie")
    )
    return gaps.select(
        *PAIR_KEYS,
        col("n_ratings").alias("n_rows"),
        reason.otherwise("no_link").alias("reason"),
    )


def errors_by_activity(scored: DataFrame, train: Profiles) -> DataFrame:
    """Compute RMSE and coverage by the order of magnitude of the user's and movie's training rating counts."""
    buckets = (
        activity_bucket(col(f"{entity}_ratings")).alias(f"{entity}_band")
        for entity in ("user", "movie")
    )
    return (
        _with_training_counts(scored, train).groupBy(*buckets).agg(*coverage_and_rmse())
    )


def errors_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Report RMSE, coverage and bias per genre. A rating counts towards every genre of its movie."""
    genres = movies.select(
        "movie_id", explode(parse_genres(col("genres"))).alias("genre")
    )
    n_covered = when(has_prediction(), col("n_ratings"))
    means = {"mean_rating": mean_rating(), "mean_prediction": col("predicted_rating")}
    return (
        lookup_join(scored, genres, "movie_id")
        .groupBy(coalesce("genre", lit(NO_GENRE)).alias("genre"))
        .agg(
            *coverage_and_rmse(),
            *(
                (F.sum(n_covered * value) / F.sum(n_covered)).alias(name)
                for name, value in means.items()
            ),
        )
    )


def errors_by_segment(scored: DataFrame, users: DataFrame) -> DataFrame:
    """Compute RMSE and coverage by gender and age group, with subtotals labelled 'all'."""
    dimensions = {
        "gender": normalise_gender(col("gender")),
        "age_group": age_group(col("age_years")),
    }
    enriched = lookup_join(
        scored, users.select("user_id", "gender", "age_years"), "user_id"
    ).withColumns(dimensions)
    return (
        enriched.cube(*dimensions)
        .agg(*coverage_and_rmse())
        .fillna(SUBTOTAL, list(dimensions))
    )


def _precision_and_recall(k: int) -> list[Column]:
    """Average precision and recall over users with relevant movies, from ``n_relevant``, ``listed_<k>`` and ``hits_<k>``."""
    has_relevant = col("n_relevant") > 0
    return [
        avg(
            when(has_relevant, null_to_zero(try_divide(f"hits_{k}", f"listed_{k}")))
        ).alias(f"precision_at_{k}"),
        avg(try_divide(f"hits_{k}", "n_relevant")).alias(f"recall_at_{k}"),
    ]


def _with_training_counts(df: DataFrame, train: Profiles) -> DataFrame:
    """Add the training rating counts ``user_ratings`` and ``movie_ratings``, which are null if there are no ratings."""
    df = train.annotate(df, "user_id", col("n_ratings").alias("user_ratings"))
    return train.annotate(df, "movie_id", col("n_ratings").alias("movie_ratings"))
