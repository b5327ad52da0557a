"""Streaming jobs that monitor prediction error, trending movies and recommendation outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
)

from stardelta.functions.labels import utc_day
from stardelta.functions.metrics import prediction_error, has_prediction
from stardelta.functions.ratings import LIKE_THRESHOLD, PAIR_KEYS, has_ids
from stardelta.operators.changes import is_valid_rating_event
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.prediction import predict
from stardelta.operators.profiles import sum_rating_totals, mean_rating
from stardelta.operators.relational import top_per_group
from stardelta.sources.partitioning import daily_partitioning
from stardelta.sources.versioned import VersionedTable
from stardelta.streaming.deliveries import open_event_log, open_request_log
from stardelta.streaming.job import StreamingJob

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


class DailyErrorStream(StreamingJob):
    """Evaluates a deployed model against incoming ratings. Late ratings count toward their event date."""

    def __init__(self, model: DeviationModel, path: str):
        super().__init__(model.profiles.spark, path)
        self._model = model
        self.events = open_event_log(self.spark, path)
        schema = "event_day date, n_events long, n_covered long, squared_error double"
        self._days = VersionedTable(self.spark, f"{path}/days", schema, self._add_up)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.where(_is_timestamped_rating())

    def process(self, df: DataFrame, batch_name: str) -> None:
        event_day = utc_day(col("event_time")).alias("event_day")
        ratings = self.events.admit(df, batch_name).select(
            *PAIR_KEYS, "rating", event_day
        )
        agg_inputs = {
            "n_events": lit(1),
            "n_covered": has_prediction().cast("int"),
            "squared_error": prediction_error() ** 2,
        }
        self._days.append(
            self._add_up(predict(self._model, ratings).withColumns(agg_inputs)),
            batch_name,
        )

    def result(self) -> DataFrame:
        """Return the event count, prediction count and RMSE for each UTC day."""
        rmse = sqrt(try_divide("squared_error", "n_covered")).alias("rmse")
        return self._days.read().select("event_day", "n_events", "n_covered", rmse)

    @staticmethod
    def _add_up(days: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("n_events", "n_covered", "squared_error")
        )
        return days.groupBy("event_day").agg(*sums)


class TrendingStream(StreamingJob):
    """Tracks the ``n`` most rated movies in sliding windows of ``days`` days, starting at each UTC midnight.

    Ratings that arrive more than ``stale_hours`` after their event time are dropped as too stale for a trend.
    Unlike a watermark, this filter depends only on the event, so results are independent of batch boundaries.

    Storing the top N per batch is sufficient because counts only increase: a movie in a window's final
    top N was also in the top N of the counts updated by the batch containing its last rating.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n: int = 10,
        days: int = 7,
        stale_hours: int = 72,
    ):
        super().__init__(spark, path)
        self._n = n
        self._days = days
        self._stale_hours = stale_hours
        self.events = open_event_log(spark, path)
        schema = "midnight timestamp, movie_id long, n_ratings long, rating_sum double"
        keys = ("midnight", "movie_id")
        self._daily = VersionedTable(
            spark,
            f"{path}/daily",
            schema,
            lambda df: sum_rating_totals(df, *keys),
            daily_partitioning(*keys),
        )
        schema = "window_start date, rank int, movie_id long, n_ratings long, mean_rating double"
        self._leaders = VersionedTable(
            spark, f"{path}/leaders", schema, self._merge_leaders
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        lag_micros = unix_micros("arrived_at") - unix_micros("event_time")
        return feed.where(
            is_valid_rating_event()
            & (lag_micros <= self._stale_hours * MICROS_PER_HOUR)
        )

    def process(self, df: DataFrame, batch_name: str) -> None:
        agg_inputs = {
            "midnight": _day_starts_in_window("event_time")[0],
            "n_ratings": lit(1),
            "rating_sum": col("rating"),
        }
        ratings = self.events.admit(df, batch_name).withColumns(agg_inputs)
        self._daily.append(
            sum_rating_totals(ratings, "midnight", "movie_id"), batch_name
        )

        batch_totals = self._daily.read_batch(batch_name)
        overlap_hours = 24 * (self._days - 1)
        keys = ["window_start", "movie_id"]
        daily_totals = self._daily.read_near(
            _explode_window_days(batch_totals, "midnight", overlap_hours, overlap_hours)
        )
        window_start = explode(
            transform(
                _day_starts_in_window("midnight", hours_before=overlap_hours), utc_day
            )
        ).alias("window_start")
        counts = sum_rating_totals(
            daily_totals.select("*", window_start), *keys
        ).withColumn("mean_rating", mean_rating())
        self._leaders.append(
            self._rank(
                counts.join(
                    batch_totals.select("movie_id", window_start), keys, "left_semi"
                )
            ),
            batch_name,
        )

    def result(self) -> DataFrame:
        """Return the top movies for every window that has ratings, including windows that are still open."""
        return self._leaders.read()

    def _rank(self, counts: DataFrame) -> DataFrame:
        ranked = top_per_group(
            counts, ["window_start"], [desc("n_ratings"), "movie_id"], self._n
        )
        return ranked.select(
            "window_start", "rank", "movie_id", "n_ratings", "mean_rating"
        )

    def _merge_leaders(self, top_movies: DataFrame) -> DataFrame:
        latest_aggs = F.max("n_ratings").alias("n_ratings"), max_by(
            "mean_rating", "n_ratings"
        ).alias("mean_rating")
        return self._rank(
            top_movies.groupBy("window_start", "movie_id").agg(*latest_aggs)
        )


class OutcomeStream(StreamingJob):
    """Joins each candidate shown to a user with that user's ratings of it within the next ``hours`` hours.

    Takes two streams, the requests and the rating feed, and stores both partitioned by day. New rows on
    each side are joined to the relevant partitions of the other, so either side can arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, path: str, hours: int = 24):
        super().__init__(spark, path)
        self._hours = hours
        self.requests = open_request_log(spark, path)
        self.events = open_event_log(spark, path, time="event_time")
        schema = "request_id long, event_id long, user_id long, movie_id long, rating double, delay_s long, liked boolean"
        self._matches = VersionedTable(spark, f"{path}/matches", schema)

    def prepare(self, requests: DataFrame, feed: DataFrame) -> DataFrame:
        candidates = requests.where(has_ids())
        return candidates.unionByName(
            feed.where(_is_timestamped_rating()), allowMissingColumns=True
        )

    def process(self, df: DataFrame, batch_name: str) -> None:
        is_request = col("request_id").isNotNull()
        new_requests = self.requests.admit(df.where(is_request), batch_name)
        new_events = self.events.admit(df.where(~is_request), batch_name)
        event_days = _explode_window_days(
            new_requests, "requested_at", hours_after=self._hours
        ).toDF("event_time")
        request_days = _explode_window_days(
            new_events, "event_time", hours_before=self._hours
        ).toDF("requested_at")
        old_requests = self.requests.read_near(request_days).join(
            new_requests, "request_id", "left_anti"
        )
        matches = self._match(new_requests, self.events.read_near(event_days))
        self._matches.append(
            matches.unionByName(self._match(old_requests, new_events)), batch_name
        )

    def result(self) -> DataFrame:
        """Return one row per matched request-event pair."""
        return self._matches.read()

    def _match(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        # A matching event falls in the request's time bucket or the next. Adding the bucket to the join key
        # spreads skewed user-movie pairs across tasks and limits comparisons to rows that are close in time.
        request_ts = unix_micros("requested_at")
        event_ts = unix_micros("event_time")
        window_micros = self._hours * MICROS_PER_HOUR
        time_buckets = explode(
            array(
                floor(request_ts / window_micros), floor(request_ts / window_micros) + 1
            )
        )
        return (
            requests.withColumn("slot", time_buckets)
            .join(
                events.withColumn("slot", floor(event_ts / window_micros)),
                [*PAIR_KEYS, "slot"],
            )
            .where((event_ts - request_ts).between(0, window_micros))
            .withColumn("delay_s", floor((event_ts - request_ts) / MICROS_PER_SECOND))
            .withColumn("liked", col("rating") >= LIKE_THRESHOLD)
        )


def _is_timestamped_rating() -> Column:
    return is_valid_rating_event() & col("event_time").isNotNull()


def _day_starts_in_window(
    time_column: str, hours_before: int = 0, hours_after: int = 0
) -> Column:
    """Return an array with the start of each UTC day that overlaps the window around a timestamp."""
    bounds = (
        unix_micros(time_column) + hours * MICROS_PER_HOUR
        for hours in (-hours_before, hours_after)
    )
    first_day, last_day = (bound - pmod(bound, lit(MICROS_PER_DAY)) for bound in bounds)
    return transform(
        sequence(first_day, last_day, lit(MICROS_PER_DAY)), timestamp_micros
    )


def _explode_window_days(
    df: DataFrame, time_column: str, hours_before: int = 0, hours_after: int = 0
) -> DataFrame:
    return df.select(
        explode(_day_starts_in_window(time_column, hours_before, hours_after)).alias(
            time_column
        )
    )
