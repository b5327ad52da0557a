"""Tests for the batch recommendation job: CLI, published outputs and restart behaviour."""

import json
import logging

import pytest

from stardelta import cli
from stardelta.jobs import recommend
from stardelta.jobs.recommend import RunSettings
from stardelta.jobs.stages import fingerprint
from stardelta.plans.batch_runs import RECOMMEND_JOB_DAT_SQL
from stardelta.sources.archive import restore_folder
from stardelta.sources.results import read_published_recommendations
from stardelta.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows_of, run_sql
from tests.support.tables import table


@pytest.fixture
def ratings(spark, odd_tables):
    return read_table(spark, odd_tables, "ratings")


def test_run_publishes_recommendations_and_metrics_and_logs_sample(
    spark, odd_tables, tmp_path, caplog
):
    data_dir = restore_folder(
        spark, odd_tables, f"{tmp_path}/data", ["ratings.dat", "movies.dat"]
    )
    with caplog.at_level(logging.INFO, "stardelta"):
        cli.main(
            [
                "run",
                "--data-dir",
                data_dir,
                "--results-dir",
                f"{tmp_path}/results",
                "--top-n",
                "2",
            ]
        )

    expected = run_sql(odd_tables, f"{RECOMMEND_JOB_DAT_SQL} WHERE rank <= 2")
    assert_same_rows(
        read_published_recommendations(spark, f"{tmp_path}/results"), expected
    )
    metrics = json.loads((tmp_path / "results" / "metrics.json").read_text())
    sweep = metrics.pop("scalability")
    assert set(metrics) == {
        "rmse",
        "precision_at_10",
        "recall_at_10",
        "deviation_time_s",
        "train_size",
        "test_size",
    }
    assert all(value > 0 for value in metrics.values())
    assert [step["fraction"] for step in sweep] == [0.25, 0.5, 0.75, 1.0]
    assert sweep[-1]["n_ratings"] == metrics["train_size"] + metrics["test_size"]
    assert all(step["deviation_time_s"] > 0 for step in sweep)
    assert "User 1, rank 2" in caplog.text and "matrix of 75%" in caplog.text


def test_restart_reuses_matrix_and_can_skip_sweep(
    spark, odd_tables, ratings, tmp_path, monkeypatch
):
    assert not recommend.train(ratings, str(tmp_path)).matrix.reused
    monkeypatch.setattr(
        recommend,
        "deviation_cells",
        lambda _: pytest.fail("The matrix was built again"),
    )
    movies = read_table(spark, odd_tables, "movies")
    settings = RunSettings(top_n=3, skip_sweep=True)
    result = recommend.run(ratings.repartition(3), movies, str(tmp_path), settings)
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["scalability"] == []
    assert result.metrics.first().asDict().items() <= metrics.items()
    assert rows_of(read_published_recommendations(spark, str(tmp_path))) == rows_of(
        result.lists
    )


@pytest.mark.parametrize("damaged", ["matrix-*/part-*", "matrix.json"])
def test_partially_written_stage_is_recomputed(ratings, tmp_path, damaged):
    expected_cells = rows_of(
        recommend.train(ratings, str(tmp_path)).model.matrix.half()
    )
    next((tmp_path / "stages").glob(damaged)).write_text("{")
    restarted = recommend.train(ratings, str(tmp_path))
    assert (restarted.split.reused, restarted.matrix.reused) == (True, False)
    assert rows_of(restarted.model.matrix.half()) == expected_cells


def test_changed_ratings_or_settings_invalidate_cached_stages(ratings, tmp_path):
    recommend.train(ratings, str(tmp_path))
    assert not recommend.train(
        ratings, str(tmp_path), RunSettings(seed=1)
    ).matrix.reused
    assert not recommend.train(
        ratings.where("user_id != 3"), str(tmp_path), RunSettings(seed=1)
    ).matrix.reused


def test_fingerprint_detects_swapped_values_and_duplicate_rows(spark):
    variants = [
        [(1, None, 3.0)],
        [(None, 1, 3.0)],
        [(1, None, 3.0)] * 2,
        [(2, None, 3.0)] * 2,
    ]
    assert len(
        {fingerprint(table(spark, "ratings", rows))["checksum"] for rows in variants}
    ) == len(variants)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("options", "message"),
    [([], "holds neither ratings.dat"), (["--top-n", "0"], "at least 1")],
)
def test_invalid_arguments_exit_with_error_and_write_no_output(
    tmp_path, options, message
):
    with pytest.raises(SystemExit, match=message):
        cli.main(
            [
                "run",
                "--data-dir",
                str(tmp_path),
                "--results-dir",
                f"{tmp_path}/results",
                *options,
            ]
        )
    assert not list(tmp_path.iterdir())
