"""Test streaming jobs with crashes, duplicate deliveries and out-of-order events."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from stardelta.operators.deviation import DeviationModel
from stardelta.plans import streams
from stardelta.sources.tables import SCHEMAS
from stardelta.streaming.ingestion import (
    CurrentRatingStream,
    MatrixStream,
    RatingFileStream,
    read_text_stream,
)
from stardelta.streaming.job import StreamingJob
from stardelta.streaming.monitoring import (
    DailyErrorStream,
    OutcomeStream,
    TrendingStream,
)
from stardelta.streaming.serving import RecommendationStream, ScoringStream
from tests.support.compare import assert_same_rows, rows_of
from tests.support.failures import SimulatedCrash, inject_crash
from tests.support.tables import SAMPLE_RATINGS, timestamp_at, table, write_tables


@pytest.fixture(scope="module")
def model(spark) -> DeviationModel:
    return DeviationModel.fit(table(spark, "ratings", SAMPLE_RATINGS))


@pytest.fixture
def deliver(spark: SparkSession, tmp_path):
    """Return a function that appends rows to a source table and returns a stream over the whole table."""

    def append_and_read_stream(table_name: str, *rows: tuple) -> DataFrame:
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/{table_name}"
        )
        return spark.readStream.schema(SCHEMAS[table_name]).parquet(
            f"{tmp_path}/{table_name}"
        )

    return append_and_read_stream


def make_rating_event(
    event_id: int,
    user_id: int,
    movie_id: int,
    rating: float,
    day: float = 0,
    logged: float | None = None,
) -> tuple:
    return (
        event_id,
        user_id,
        movie_id,
        "rate",
        rating,
        timestamp_at(days=day),
        timestamp_at(days=day if logged is None else logged),
    )


def crash_before_commit(job: StreamingJob, *streams: DataFrame) -> None:
    """Process a micro-batch, then fail before Spark commits it so that it is replayed on restart."""
    original_process = job.process

    def process_then_crash(batch_df: DataFrame, batch_name: str) -> None:
        original_process(batch_df, batch_name)
        raise SimulatedCrash("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(job, "process", process_then_crash)
        job.catch_up(*streams)


def count_state_rows(job: StreamingJob, *streams: DataFrame) -> int:
    query = job.start(*streams)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_files_are_ingested_exactly_once_after_crash_between_table_writes(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    job_dir = f"{tmp_path}/job"
    landing_dir.mkdir()
    # The malformed line is synthetic.
    (landing_dir / "first.dat").write_text("1::10::4::7\n1::10::4::7\nbroken\n")
    job = RatingFileStream(spark, job_dir)
    with inject_crash(job.intake.quarantine, "append"), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        job.catch_up(read_text_stream(spark, str(landing_dir)))
    (landing_dir / "second.dat").write_text("2::10::1::9\n")
    job = RatingFileStream(spark, job_dir)
    job.catch_up(read_text_stream(spark, str(landing_dir)))
    assert rows_of(job.result()) == [(10, 3, 3.0, 9)]
    assert job.intake.ratings.read().count() == 3
    assert rows_of(job.intake.quarantine.read().select("line_text", "reason")) == [
        ("broken", "bad_user")
    ]


def test_late_rating_does_not_override_newer_withdrawal(spark, tmp_path, deliver):
    job = CurrentRatingStream(spark, f"{tmp_path}/job")
    crash_before_commit(
        job,
        deliver(
            "rating_feed",
            (2, 1, 10, "withdraw", None, timestamp_at(days=1), timestamp_at(days=1)),
        ),
    )
    job.catch_up(
        deliver("rating_feed", make_rating_event(3, 1, 10, 4.0, day=-900, logged=2))
    )
    assert_same_rows(job.result(), [(1, 10, 2, timestamp_at(days=1), True, None)])


def test_online_matrix_recovers_from_crash_between_matrix_and_ratings_writes(
    spark, tmp_path, deliver
):
    job = MatrixStream(spark, f"{tmp_path}/job")
    with inject_crash(job.model.ratings, "merge"), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        job.catch_up(
            deliver(
                "rating_feed",
                make_rating_event(1, 1, 10, 5.0),
                make_rating_event(2, 1, 20, 3.0),
                make_rating_event(3, 1, 30, 1.0),
            )
        )
    job = MatrixStream(spark, f"{tmp_path}/job")
    withdrawal = (
        5,
        1,
        30,
        "withdraw",
        None,
        timestamp_at(days=1),
        timestamp_at(days=1),
    )
    job.catch_up(
        deliver(
            "rating_feed",
            make_rating_event(4, 1, 20, 4.5, day=1),
            withdrawal,
            make_rating_event(2, 1, 20, 3.0),
        )
    )
    assert rows_of(job.result()) == [(10, 20, 0.5, 1)]


def test_requests_are_scored_exactly_once_with_fallback_to_means(
    model, tmp_path, deliver
):
    requests = [
        (1, 1, 3, 10, timestamp_at()),
        (2, 2, None, 20, timestamp_at()),
        (3, 3, 3, 99, timestamp_at(days=-400)),
    ]
    job = ScoringStream(model, f"{tmp_path}/job")
    crash_before_commit(job, deliver("score_requests", *requests[:2]))
    job.catch_up(deliver("score_requests", *requests))
    expected = [
        (1, 3, 10, 13 / 3, "model"),
        (2, None, 20, 3.0, "movie_mean"),
        (3, 3, 99, 24 / 7, "global_mean"),
    ]
    assert_same_rows(job.result(), expected)


def test_recommendations_are_created_for_new_user_and_cleared_when_all_movies_are_rated(
    model, tmp_path, deliver
):
    job = RecommendationStream(model, f"{tmp_path}/job")
    crash_before_commit(
        job,
        deliver(
            "rating_feed",
            make_rating_event(1, 8, 20, 3.0),
            make_rating_event(2, 9, 20, 3.0),
        ),
    )
    assert rows_of(job.result().where("user_id = 9")) == [
        (9, 1, 30, 4.0),
        (9, 2, 10, 3.5),
    ]
    job.catch_up(
        deliver(
            "rating_feed",
            make_rating_event(3, 8, 10, 5.0),
            make_rating_event(4, 9, 10, 1.0),
            make_rating_event(5, 9, 30, 1.0),
        )
    )
    assert_same_rows(job.result(), [(8, 1, 30, 10 / 3)])


def test_late_events_are_counted_and_duplicates_are_dropped(model, tmp_path, deliver):
    job = DailyErrorStream(model, f"{tmp_path}/job")
    assert (
        count_state_rows(
            job,
            deliver(
                "rating_feed",
                make_rating_event(1, 1, 10, 5.0),
                make_rating_event(2, 9, 10, 5.0, day=40),
            ),
        )
        == 0
    )
    late_event = make_rating_event(3, 3, 20, 3.0, day=0.5)
    clock_skew_event = make_rating_event(4, 9, 10, 5.0, day=40, logged=-20_000)
    with inject_crash(job.events, "read_batch"), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        job.catch_up(
            deliver(
                "rating_feed",
                make_rating_event(1, 1, 10, 5.0),
                late_event,
                late_event,
                clock_skew_event,
            )
        )
    job.catch_up(deliver("rating_feed", late_event, clock_skew_event))
    assert rows_of(job.result()) == [
        (timestamp_at().date(), 2, 2, 1.0),
        (timestamp_at(days=40).date(), 2, 0, None),
    ]


def test_deduplication_reads_only_date_partitions_in_batch(spark, tmp_path, capsys):
    events = TrendingStream(spark, str(tmp_path)).events
    events.admit(
        table(
            spark,
            "rating_feed",
            [make_rating_event(day, 1, 10, 4.0, day) for day in range(5)],
        ),
        "history",
    )
    pruned_df = events.read_near(
        table(
            spark,
            "rating_feed",
            [make_rating_event(0, 1, 10, 4.0, 0), make_rating_event(4, 1, 10, 4.0, 4)],
        )
    )
    pruned_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[part#\d+ IN", capsys.readouterr().out)
    assert rows_of(pruned_df.select("event_id")) == [(0,), (4,)]


def test_trending_rank_aggregates_ratings_across_batches(spark, tmp_path, deliver):
    job = TrendingStream(spark, f"{tmp_path}/job", n=1, days=1)
    crash_before_commit(
        job,
        deliver(
            "rating_feed",
            make_rating_event(1, 1, 10, 5.0),
            make_rating_event(2, 2, 10, 5.0),
            make_rating_event(3, 1, 20, 1.0),
        ),
    )
    stale_event = make_rating_event(6, 3, 10, 5.0, logged=3.5)
    job.catch_up(
        deliver(
            "rating_feed",
            make_rating_event(4, 2, 20, 2.0),
            make_rating_event(5, 3, 20, 3.0, logged=3),
            stale_event,
        )
    )
    assert rows_of(job.result()) == [(timestamp_at().date(), 1, 20, 3, 2.0)]


def test_outcome_join_matches_regardless_of_arrival_order_or_lateness(
    spark, tmp_path, deliver
):
    job = OutcomeStream(spark, f"{tmp_path}/job")
    early_request = (1, 1, 1, 10, timestamp_at(days=300))
    early_rating = make_rating_event(1, 2, 20, 3.0, day=1)
    job.catch_up(
        deliver("score_requests", early_request), deliver("rating_feed", early_rating)
    )
    job.catch_up(
        deliver(
            "score_requests",
            early_request,
            (2, 2, 2, 20, timestamp_at()),
            (3, 3, 2, 20, timestamp_at(seconds=-1)),
        ),
        deliver("rating_feed", early_rating, make_rating_event(2, 1, 10, 3.5, day=300)),
    )
    assert rows_of(job.result()) == [
        (1, 2, 1, 10, 3.5, 0, True),
        (2, 1, 2, 20, 3.0, 86_400, False),
    ]


def test_outcomes_within_one_batch_count_once_and_leave_no_state(
    spark, tmp_path, deliver
):
    job = OutcomeStream(spark, f"{tmp_path}/job")
    request_stream = deliver(
        "score_requests",
        *(
            (day, day, 1, 10, timestamp_at(days=day + 0.75))
            for day in range(0, 100, 10)
        ),
    )
    rating_stream = deliver(
        "rating_feed",
        *(make_rating_event(day, 1, 10, 4.0, day + 1.25) for day in range(0, 100, 10)),
    )
    crash_before_commit(job, request_stream, rating_stream)
    assert count_state_rows(job, request_stream, rating_stream) == 0
    assert job.result().count() == 10


def test_streaming_queries_resume_from_previous_run(spark, tmp_path):
    lines = [(1, "a.dat", "1::10::4::7"), (2, "b.dat", "2::10::1::9")]
    events = [make_rating_event(1, 1, 10, 5.0), make_rating_event(2, 3, 20, 3.0)]
    for n_rows in (1, 2):
        tables_dir = write_tables(
            tmp_path,
            ratings=SAMPLE_RATINGS,
            rating_dat_lines=lines[:n_rows],
            rating_feed=events[:n_rows],
        )
        totals_df = streams.stream_ingest_rating_files(
            spark, tables_dir, f"{tmp_path}/files"
        )
        errors_df = streams.stream_daily_error(spark, tables_dir, f"{tmp_path}/errors")
    assert rows_of(totals_df) == [(10, 2, 2.5, 9)]
    assert rows_of(errors_df) == [(timestamp_at().date(), 2, 2, 1.0)]
