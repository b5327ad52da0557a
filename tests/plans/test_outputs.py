"""Test the query CLI and the artifacts that queries persist."""

import json

import pyarrow.parquet as pq
import pytest

from stardelta import cli
from stardelta.operators.deviation import DeviationModel
from stardelta.plans import training
from stardelta.plans.registry import all_queries
from tests.support.compare import assert_same_rows, rows_of, run_sql
from tests.support.tables import write_tables


def test_cli_lists_all_queries(capsys):
    cli.main(["list"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_query_saves_result_and_model_without_overwriting_existing_model(
    spark, odd_tables, tmp_path
):
    command = [
        "query",
        "deviation_matrix",
        "--tables-dir",
        odd_tables,
        "--keep-dir",
        f"{tmp_path}/model",
    ]
    cli.main([*command, "--output", f"{tmp_path}/result"])
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(command)
    expected = run_sql(odd_tables, training.DEVIATION_MATRIX_SQL)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert_same_rows(
        DeviationModel.load(spark, f"{tmp_path}/model").deviations(), expected
    )


def test_query_without_artifacts_rejects_keep_dir(odd_tables, tmp_path):
    with pytest.raises(SystemExit, match="stores nothing"):
        cli.main(
            [
                "query",
                "latest_ratings",
                "--tables-dir",
                odd_tables,
                "--keep-dir",
                str(tmp_path),
            ]
        )


def test_export_overwrites_previous_export(spark, odd_tables, tmp_path):
    training.pruned_model_export(spark, odd_tables, f"{tmp_path}/export")
    other_tables_dir = write_tables(tmp_path, ratings=[(1, 10, 5.0), (1, 20, 3.0)])
    exported_df = training.pruned_model_export(
        spark, other_tables_dir, f"{tmp_path}/export"
    )
    assert rows_of(exported_df) == [(10, 1, 20, 2.0, 1), (20, 1, 10, -2.0, 1)]


def test_scalability_sweep_records_timing_per_fraction(spark, odd_tables, tmp_path):
    sweep_df = training.scalability_sweep(spark, odd_tables, str(tmp_path))
    timings = json.loads((tmp_path / "scalability.json").read_text())
    assert [(timing["fraction"], timing["n_ratings"]) for timing in timings] == rows_of(
        sweep_df.select("fraction", "n_ratings")
    )
    assert all(timing["deviation_time_s"] > 0 for timing in timings)
