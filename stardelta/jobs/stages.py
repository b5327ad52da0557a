"""Stage checkpointing, so that a restarted job can skip completed stages."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from stardelta.operators.sized import SizedFrame
from stardelta.sources import files
from stardelta.sources.scratch import unique_name


def checksum(*columns: str) -> Column:
    """Compute an aggregate checksum of the columns, independent of row order and file layout."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    return F.sum(
        xxhash64(*columns, *(col(name).isNull() for name in columns)).cast(
            "decimal(28,0)"
        )
    )


def fingerprint(df: DataFrame) -> dict:
    """Return the DataFrame's row count and checksum."""
    n_rows, hash_sum = df.agg(count("*"), checksum(*df.columns)).first()
    return {"n_rows": n_rows, "checksum": f"{int(hash_sum or 0) % 2**64:016x}"}


def content_addressed_name(prefix: str, df: DataFrame) -> str:
    """Build a deterministic batch id or directory name from the DataFrame's fingerprint."""
    return "{}-{n_rows}-{checksum}".format(prefix, **fingerprint(df))


@dataclass(frozen=True)
class StageResult:
    """A stage's output table, its original build time in seconds, and whether it was reused from an earlier run."""

    table: SizedFrame
    seconds: float
    reused: bool


class StageCache:
    """A directory of cached stage outputs, keyed by ``recipe``: the input fingerprints and parameters.

    A stage's manifest is written after its table. The stage is reused only if the manifest is complete,
    its cache key matches, and the table's files and size still match those recorded in the manifest.
    """

    def __init__(self, spark: SparkSession, folder: str, recipe: dict):
        self._spark = spark
        self._folder = folder
        self._recipe = recipe

    def get(
        self,
        name: str,
        build: Callable[[], DataFrame],
        frame_cls: type[SizedFrame] = SizedFrame,
    ) -> StageResult:
        """Return the named stage, building and checkpointing it on a cache miss."""
        if manifest := self._valid_manifest(name):
            reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
            table = frame_cls(
                rows=reader.parquet(f"{self._folder}/{manifest['table']}"),
                **manifest["sizes"],
            )
            return StageResult(table, manifest["seconds"], reused=True)
        table_name = unique_name(name)
        start_time = time.perf_counter()
        table = frame_cls.store(build(), path=f"{self._folder}/{table_name}")
        manifest = {
            "recipe": self._recipe,
            "seconds": time.perf_counter() - start_time,
            "table": table_name,
            "footprint": files.get_disk_usage(
                self._spark, f"{self._folder}/{table_name}"
            ),
            "sizes": table.sizes,
            "schema": table.rows.schema.jsonValue(),
        }
        files.write_json(self._spark, f"{self._folder}/{name}.json", manifest)
        return StageResult(table, manifest["seconds"], reused=False)

    def _valid_manifest(self, name: str) -> dict | None:
        try:
            manifest = files.read_json(self._spark, f"{self._folder}/{name}.json")
        except (FileNotFoundError, ValueError):
            return None
        is_intact = manifest["footprint"] == files.get_disk_usage(
            self._spark, f"{self._folder}/{manifest['table']}"
        )
        return manifest if is_intact and manifest["recipe"] == self._recipe else None
