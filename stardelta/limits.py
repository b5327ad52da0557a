"""Size limits that control how work is partitioned into tasks.

Each limit can be set on the session as ``spark.stardelta.<name>``. Limits affect the query plan
and per-task memory usage, but never the results.
"""

import math
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.stardelta."


@dataclass(frozen=True)
class Limits:
    """Task size limits. The defaults cap a tile's input at about 200 MB; a Python worker needs a few times that.

    Attributes:
        tile_rows: number of user-movie pairs processed per tile.
        tile_cells: number of model cells processed per tile.
        block_movies: number of movies along one side of a tile when building a matrix.
        broadcast_rows: maximum row count for broadcasting a table with a few numeric columns.
        bucket_rows: maximum rows per bucket of a stored table; larger tables are written with more buckets.
        wave_rows: maximum neighbour rows a search may hold on disk at once; larger searches run in several waves.
    """

    tile_rows: int = 1_000_000
    tile_cells: int = 4_000_000
    block_movies: int = 2_048
    broadcast_rows: int = 500_000
    bucket_rows: int = 8_000_000
    wave_rows: int = 150_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + field.name, str(field.default)))
                for field in fields(cls)
            )
        )


def count_partitions(total_size: float, max_partition_size: float) -> int:
    """Return the number of partitions needed to keep each one within the size limit (at least one)."""
    return max(1, math.ceil(total_size / max_partition_size))
