"""Streaming jobs that serve scores and recommendations from a static, pretrained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from stardelta.functions.metrics import has_prediction
from stardelta.functions.ratings import PAIR_KEYS
from stardelta.jobs.upserts import RecommendationStore
from stardelta.operators.catalogue import recommend
from stardelta.operators.changes import is_valid_rating_event
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.prediction import predict
from stardelta.operators.profiles import (
    PROFILE_SCHEMA,
    Profiles,
    sum_rating_totals,
    distinct_users,
    mean_rating,
    filter_by_users,
    aggregate_ratings,
)
from stardelta.operators.relational import lookup_join
from stardelta.sources.partitioning import BY_USER
from stardelta.sources.scratch import store_with_metrics
from stardelta.sources.versioned import VersionedTable
from stardelta.streaming.deliveries import open_event_log, open_request_log
from stardelta.streaming.job import StreamingJob


class ScoringStream(StreamingJob):
    """Scores each request once, however late, falling back from the model to the movie mean, then the global mean."""

    def __init__(self, model: DeviationModel, path: str):
        super().__init__(model.profiles.spark, path)
        self._model = model
        self.requests = open_request_log(self.spark, path)
        schema = (
            "request_id long, user_id long, movie_id long, score double, origin string"
        )
        self._answers = VersionedTable(self.spark, f"{path}/answers", schema)
        global_mean = F.sum("rating_sum") / F.sum("n_ratings")
        self._movies, metrics = store_with_metrics(
            model.profiles.totals("movie_id"), mean=global_mean
        )
        self._overall_mean = metrics["mean"]

    def process(self, df: DataFrame, batch_name: str) -> None:
        predictions = predict(
            self._model,
            self.requests.admit(df, batch_name).select("request_id", *PAIR_KEYS),
        )
        scored = lookup_join(
            predictions,
            self._movies,
            "movie_id",
            table_rows=self._model.profiles.n_movies,
        )
        score = coalesce("predicted_rating", mean_rating(), lit(self._overall_mean))
        origin = (
            when(has_prediction(), "model")
            .when(mean_rating().isNotNull(), "movie_mean")
            .otherwise("global_mean")
        )
        self._answers.append(
            scored.withColumns({"score": score, "origin": origin}), batch_name
        )

    def result(self) -> DataFrame:
        """Return every request with its ``score`` and the score's ``origin``."""
        return self._answers.read()


class RecommendationStream(StreamingJob):
    """Refreshes a user's recommendations on each new rating. Profiles are updated but the matrix is not retrained."""

    def __init__(self, model: DeviationModel, path: str, n: int = 10):
        super().__init__(model.profiles.spark, path)
        self._model, self._n = model, n
        self.events = open_event_log(self.spark, path)
        self._added = VersionedTable(
            self.spark,
            f"{path}/added",
            PROFILE_SCHEMA,
            lambda df: sum_rating_totals(df, *PAIR_KEYS),
            BY_USER,
        )
        self._lists = RecommendationStore(self.spark, f"{path}/lists")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.where(is_valid_rating_event())

    def process(self, df: DataFrame, batch_name: str) -> None:
        ratings = self.events.admit(df, batch_name)
        self._added.append(aggregate_ratings(ratings), batch_name)
        affected_users = distinct_users(ratings)
        profile_deltas = filter_by_users(
            self._added.read_near(affected_users.rows), affected_users
        )
        profiles = Profiles.from_tallies(
            self._model.profiles.rows_of(affected_users).unionByName(profile_deltas)
        )
        model = self._model.around(profiles.rows).with_profiles(profiles)
        self._lists.replace_for(
            affected_users.rows, recommend(model, self._n), batch_name
        )

    def result(self) -> DataFrame:
        """Return recommendations for all users who have rated a movie since the stream started."""
        return self._lists.read()
