"""Tests for duplicate, late and interrupted updates to the ratings, catalogue, recommendation and matrix tables."""

import json

import pandas as pd
import pytest

from stardelta.jobs.duplicates import MovieMerger
from stardelta.jobs.ingest import RatingIngestor
from stardelta.jobs.releases import ModelRegistry
from stardelta.jobs.upkeep import CurrentModel, HistoryModel
from stardelta.jobs.upserts import Catalogue, CurrentRatings, RecommendationStore
from stardelta.operators.deviation import DeviationModel
from tests.support.compare import assert_same_rows, rows_of
from tests.support.failures import SimulatedCrash, simulate_separate_run, inject_crash
from tests.support.tables import SAMPLE_RATINGS, timestamp_at, table

NEW_RATINGS = [
    (1, 2, 30, "rate", 1.5, timestamp_at(), timestamp_at()),
    (2, 4, 10, "rate", 2.0, timestamp_at(), timestamp_at()),
    (3, 4, 40, "rate", 5.0, timestamp_at(), timestamp_at()),
]


@pytest.fixture
def history(spark, tmp_path) -> HistoryModel:
    model = HistoryModel(spark, str(tmp_path))
    model.start_from(table(spark, "ratings", SAMPLE_RATINGS))
    return model


def rebuild_cells(spark, ratings: list[tuple]) -> list[tuple]:
    return rows_of(DeviationModel.fit(table(spark, "ratings", ratings)).matrix.half())


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    # The malformed lines are synthetic test data.
    raw_lines = [
        "1::10::4::x",
        "1::10::4::x",
        "",
        "u::10::4",
        "1::::4",
        "1::10::NaN",
        "1::10::6",
    ]
    inputs = {
        "dat": table(
            spark,
            "rating_dat_lines",
            [(index, "a.dat", text) for index, text in enumerate(raw_lines)],
        )
    }
    for _ in range(2):
        ingestor = RatingIngestor(spark, str(tmp_path))
        assert sum(row.n_lines for row in ingestor.ingest(inputs).collect()) == len(
            raw_lines
        )
        assert rows_of(ingestor.ratings.read()) == [(1, 10, 4.0, None)] * 2
        reasons = ["bad_user", "bad_movie", "bad_rating", "out_of_range"]
        assert_same_rows(
            ingestor.quarantine.read(),
            [("dat", "a.dat", *pair) for pair in zip(raw_lines[3:], reasons)],
        )


def test_ingest_adds_only_new_files_after_crash(spark, tmp_path):
    def make_inputs(*user_ids: int) -> dict:
        return {
            "dat": table(
                spark,
                "rating_dat_lines",
                [(user, f"{user}.dat", f"{user}::10::4") for user in user_ids],
            )
        }

    ingestor = RatingIngestor(spark, str(tmp_path))
    ingestor.ingest(make_inputs(1))
    with inject_crash(ingestor.quarantine, "append"), pytest.raises(SimulatedCrash):
        ingestor.ingest(make_inputs(1, 2))
    with pytest.raises(RuntimeError, match="interrupted"):
        ingestor.ingest(make_inputs(3))
    ingestor.ingest(make_inputs(1, 2, 3))
    assert rows_of(ingestor.ratings.read().select("user_id")) == [(1,), (2,), (3,)]


def test_late_event_does_not_restore_withdrawn_rating(spark, tmp_path):
    current = CurrentRatings(spark, str(tmp_path))
    current.start_from(table(spark, "ratings", [(1, 10, 5.0, 100), (1, 20, 3.0, 100)]))
    first_batch = [
        (2, 1, 10, "withdraw", None, timestamp_at(days=2), timestamp_at(days=2)),
        (3, None, 10, "rate", 4.0, timestamp_at(), timestamp_at()),
    ]
    current.merge(table(spark, "rating_feed", first_batch), "first")
    current.versions.compact()
    current.merge(
        table(
            spark,
            "rating_feed",
            [
                (1, 1, 10, "rate", 4.0, timestamp_at(days=1), timestamp_at(days=3)),
                *first_batch,
            ],
        ),
        "second",
    )
    assert rows_of(current.read()) == [(1, 20, 3.0, 100, "stored")]
    assert rows_of(current.set_aside.read().select("event_id", "reason")) == [
        (3, "missing_id")
    ]


def test_catalogue_upsert_is_idempotent(spark, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))
    catalogue.movies.replace(
        table(spark, "movies", [(1, "Old", "War"), (2, "Kept", "")])
    )
    schema = "line_id long, movie_id long, title string, genres string"
    updates = spark.createDataFrame(
        [(1, 1, "Draft", "War"), (2, 1, "New", None), (3, 3, "Added", "Drama")], schema
    )
    for expected_outcomes in (
        ["updated", "kept", "inserted"],
        ["unchanged", "kept", "unchanged"],
    ):
        assert [
            row[-1] for row in rows_of(catalogue.merge(updates))
        ] == expected_outcomes
        assert rows_of(catalogue.movies.read()) == [
            (1, "New", None),
            (2, "Kept", None),
            (3, "Added", "Drama"),
        ]


def test_replacing_recommendations_preserves_other_users(spark, tmp_path):
    store = RecommendationStore(spark, str(tmp_path))
    schema = "user_id long, rank int, movie_id long, predicted_rating double"
    store.replace_all(
        spark.createDataFrame(
            [(user, rank, rank, 4.0) for user in (1, 2, 3) for rank in (1, 2)], schema
        )
    )
    store.replace_for(
        spark.range(1, 3).toDF("user_id"),
        spark.createDataFrame([(1, 1, 9, 5.0)], schema),
        "new",
    )
    assert rows_of(store.read()) == [(1, 1, 9, 5.0), (3, 1, 1, 4.0), (3, 2, 2, 4.0)]


def test_incremental_append_matches_rebuild_despite_crash_and_duplicates(
    spark, history, tmp_path
):
    events = table(spark, "rating_feed", NEW_RATINGS * 2)
    with inject_crash(history.ratings, "append"), pytest.raises(SimulatedCrash):
        history.add_events(events, "monday")
    restarted = HistoryModel(spark, str(tmp_path))
    restarted.add_events(events, "monday")
    restarted.add_events(events, "tuesday")
    expected_ratings = [*SAMPLE_RATINGS, (2, 30, 1.5), (4, 10, 2.0), (4, 40, 5.0)]
    assert rows_of(
        restarted.ratings.read().select("user_id", "movie_id", "rating")
    ) == sorted(expected_ratings)
    assert rows_of(restarted.matrix.read()) == rebuild_cells(spark, expected_ratings)


def test_new_batch_is_rejected_until_interrupted_batch_completes(spark, history):
    events = table(spark, "rating_feed", NEW_RATINGS)
    with inject_crash(history.ratings, "append"), pytest.raises(SimulatedCrash):
        history.add_events(events, "monday")
    with pytest.raises(RuntimeError, match="monday"):
        history.add_events(events, "tuesday")


def test_corrections_match_rebuild_and_remove_zero_cardinality_cells(spark, tmp_path):
    model = CurrentModel(spark, str(tmp_path))
    model.start_from(table(spark, "ratings", SAMPLE_RATINGS))
    changes = [
        (1, 1, 30, "withdraw", None, timestamp_at(), timestamp_at()),
        (2, 2, 20, "rate", 0.5, timestamp_at(), timestamp_at()),
    ]
    model.apply_events(table(spark, "rating_feed", changes), "monday")
    model.matrix.compact()
    expected_ratings = [
        (1, 10, 5.0),
        (1, 20, 3.0),
        (2, 10, 3.0),
        (2, 20, 0.5),
        (3, 20, 2.0),
        (3, 30, 5.0),
    ]
    assert rows_of(model.matrix.read_unmerged()) == rebuild_cells(
        spark, expected_ratings
    )


def read_rows_from_disk(table_dir, columns: list[str]) -> list[tuple]:
    frames = (
        pd.read_parquet(part_file)[columns]
        for part_file in table_dir.rglob("*.parquet")
    )
    return rows_of(pd.concat(frames).itertuples(index=False))


def test_erasure_purges_user_from_all_ratings_and_matrix_files(
    spark, history, tmp_path
):
    history.add_events(
        table(
            spark,
            "rating_feed",
            [(9, 1, 40, "rate", 1.5, timestamp_at(), timestamp_at())],
        ),
        "monday",
    )
    assert (
        HistoryModel(spark, str(tmp_path))
        .forget(spark.range(1, 2).toDF("user_id"), "erasure")
        .leftovers
        == []
    )
    assert (
        read_rows_from_disk(tmp_path / "ratings", ["user_id", "movie_id", "rating"])
        == SAMPLE_RATINGS[3:]
    )
    assert read_rows_from_disk(
        tmp_path / "matrix", history.matrix.read().columns
    ) == rebuild_cells(spark, SAMPLE_RATINGS[3:])


def test_erasure_recovers_from_crash_and_reports_stale_dirs_from_earlier_runs(
    spark, tmp_path, caplog
):
    history = HistoryModel(spark, str(tmp_path))
    users_to_erase = spark.range(1, 2).toDF("user_id")
    with simulate_separate_run():
        history.start_from(table(spark, "ratings", SAMPLE_RATINGS))
    with inject_crash(history.ratings, "replace"), pytest.raises(SimulatedCrash):
        history.forget(users_to_erase, "erasure")
    stale_dirs = history.forget(users_to_erase, "erasure").leftovers
    assert (
        sorted(stale_dirs) == sorted(map(str, tmp_path.glob("*/*initial*")))
        and len(stale_dirs) == 2
    )
    assert (
        json.loads((tmp_path / "still_to_erase.json").read_text()) == stale_dirs
        and "NOT complete" in caplog.text
    )
    assert rows_of(history.matrix.read()) == rebuild_cells(spark, SAMPLE_RATINGS[3:])


def test_movie_deduplication_combines_ratings_despite_crash_and_rerun(spark, tmp_path):
    merger = MovieMerger(spark, str(tmp_path))
    movies = [(10, "Twin"), (20, " "), (30, " TWIN "), (40, " ")]
    merger.catalogue.movies.replace(table(spark, "movies", movies))
    merger.history.start_from(table(spark, "ratings", SAMPLE_RATINGS))
    with inject_crash(merger.history.ratings, "replace"), pytest.raises(SimulatedCrash):
        merger.merge("first")
    merger.merge("first")
    merger.merge("second")
    expected_ratings = sorted(
        (user, 10 if movie == 30 else movie, rating)
        for user, movie, rating in SAMPLE_RATINGS
    )
    assert rows_of(merger.redirects.read()) == [(30, 10)]
    assert rows_of(merger.catalogue.movies.read().select("movie_id")) == [
        (10,),
        (20,),
        (40,),
    ]
    assert (
        rows_of(merger.history.ratings.read().select("user_id", "movie_id", "rating"))
        == expected_ratings
    )
    assert rows_of(merger.history.matrix.read()) == [(10, 20, 3.0, 4)]


def test_better_model_is_promoted_atomically_and_can_be_rolled_back(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    test_ratings = table(spark, "ratings", [(3, 10, 2.0)])
    deployed = registry.train(table(spark, "ratings", SAMPLE_RATINGS))
    candidate = registry.train(
        table(spark, "ratings", [*SAMPLE_RATINGS, (4, 10, 1.0), (4, 30, 5.0)])
    )
    registry.serve(deployed)
    initial_recommendations = rows_of(registry.published_lists())
    with inject_crash(RecommendationStore, "replace_all"), pytest.raises(
        SimulatedCrash
    ):
        registry.promote_if_better(deployed, candidate, test_ratings)
    assert registry.in_service() == deployed

    with inject_crash(DeviationModel, "fit"):
        report = registry.promote_if_better(deployed, candidate, test_ratings)
        assert rows_of(report) == [
            ("candidate", 9, 1, 1, 1, 1.5, True),
            ("deployed", 7, 1, 1, 1, 2.3333, False),
        ]
        assert (
            registry.in_service() == candidate
            and rows_of(registry.published_lists()) != initial_recommendations
        )
        registry.serve(registry.train(table(spark, "ratings", SAMPLE_RATINGS[::-1])))
    assert rows_of(registry.published_lists()) == initial_recommendations
