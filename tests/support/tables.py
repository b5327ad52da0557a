"""Helpers for building small test tables as Parquet files or DataFrames."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stardelta.sources.tables import SCHEMAS

ID = pa.int64()
TEXT = pa.string()
STARS = pa.float32()
INSTANT = pa.timestamp("us", "UTC")
STORED_TYPES = {
    "ratings": {"user_id": ID, "movie_id": ID, "rating": STARS, "rated_at": ID},
    "movies": {"movie_id": ID, "title": TEXT, "genres": TEXT},
    "viewers": {
        "user_id": ID,
        "gender": TEXT,
        "age_years": pa.int32(),
        "closed_at": INSTANT,
    },
    "rating_feed": {
        "event_id": ID,
        "user_id": ID,
        "movie_id": ID,
        "change_kind": TEXT,
        "rating": STARS,
        "event_time": INSTANT,
        "arrived_at": INSTANT,
    },
    "score_requests": {
        "request_id": ID,
        "slate_id": ID,
        "user_id": ID,
        "movie_id": ID,
        "requested_at": INSTANT,
    },
    "rating_dat_lines": {"line_id": ID, "file_name": TEXT, "line_text": TEXT},
    "rating_csv_lines": {"line_id": ID, "file_name": TEXT, "line_text": TEXT},
    "movie_dat_lines": {"line_id": ID, "line_bytes": pa.binary()},
    "movie_csv_lines": {"line_id": ID, "line_text": TEXT},
}

# Three users and three movies, few enough to work out the matrix and the predictions by hand.
SAMPLE_RATINGS = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (1, 30, 2.0),
    (2, 10, 3.0),
    (2, 20, 4.0),
    (3, 20, 2.0),
    (3, 30, 5.0),
]


def timestamp_at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write every rating service table to ``folder`` as Parquet. Tables omitted from ``rows`` are written empty."""
    for table_name in STORED_TYPES:
        pq.write_table(
            _to_arrow(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def table(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing trailing values in a row default to null."""
    return spark.createDataFrame(_to_arrow(table_name, rows), SCHEMAS[table_name])


def _to_arrow(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    column_types = STORED_TYPES[table_name]
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
