"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stardelta.limits import SETTING_PREFIX
from tests.support.odd_tables import generate_edge_case_rows
from tests.support.tables import write_tables

# Simulate cluster scale: a few dozen movies count as a large catalogue and nothing is broadcast.
TIGHT_LIMITS = {
    "tile_rows": 150,
    "tile_cells": 120,
    "block_movies": 4,
    "broadcast_rows": 0,
}


def shared_tables_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        # Some tests force repeated retries of one stage by making it lose its input.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark) -> SparkSession:
    """Return a session with low limits, so small tables exercise the large-table code paths."""
    session = spark.newSession()
    for name, limit in TIGHT_LIMITS.items():
        session.conf.set(SETTING_PREFIX + name, limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return shared_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to a dataset with enough ratings to train models."""
    return shared_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
