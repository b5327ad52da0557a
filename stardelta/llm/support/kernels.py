"""Helpers for running NumPy kernels on columns and groups of rows, using Arrow batches of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stardelta.llm.support.arrays import run_starts
from stardelta.operators.relational import shuffle_partition_count
from stardelta.operators.tiles.kernels import iter_sorted_groups

# Kernels use tens of bytes of memory per byte of text; this sub-batch size keeps the working set in the CPU cache.
SUB_BATCH_BYTES = 1 << 19
# Fixed overhead added to each row's text size, so that a sub-batch of empty texts is bounded too.
ROW_OVERHEAD_BYTES = 64
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size so long texts reach Python in small batches, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def iter_sub_batches(
    texts: pa.Array | pa.ChunkedArray, *extra_columns: pa.Array
) -> Iterator[list[list]]:
    """Yield consecutive sub-batches of about ``SUB_BATCH_BYTES``, as one Python list per column. Texts are never split."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES)
        // SUB_BATCH_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(batch_ids)).tolist(), len(texts)]
    ):
        yield [column[start:end].to_pylist() for column in (texts, *extra_columns)]


def map_texts(
    kernel: Callable[..., Any],
    result_type: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Apply a kernel to a text column as an Arrow UDF, without a shuffle.

    The kernel receives a list of UTF-8 texts and one list per extra column. It returns one value per
    text or, for a struct result, a dict of such columns.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _to_arrow(kernel(*sub_batch), arrow_type)
            for sub_batch in iter_sub_batches(*columns)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(encode_utf8(text), *extra_columns)


def map_tiles(
    df: DataFrame,
    kernel: Callable[[pa.Table], dict[str, np.ndarray]],
    schema: str,
    max_tiles: float = math.inf,
) -> DataFrame:
    """Apply a kernel to each tile, a bounded group of rows that share a caller-assigned ``tile`` key.

    Each partition streams its tiles in sorted order, which is faster for many small tiles than one UDF call per tile.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (kernel(tile) for _, tile in iter_sorted_groups(batches, ["tile"]))
        return (
            pa.record_batch(result, arrow_schema)
            for result in results
            if len(result[arrow_schema.names[0]])
        )

    tiles = df.repartition(
        min(shuffle_partition_count(df.sparkSession), max_tiles), "tile"
    ).sortWithinPartitions("tile")
    return tiles.mapInArrow(process_partition, schema)


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for ``factory(*args)``, which each Python worker computes once and caches across tasks.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def _to_arrow(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [_to_arrow(values[field.name], field.type) for field in arrow_type],
            fields=arrow_type,
        )
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
