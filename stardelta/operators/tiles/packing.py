"""Pack multiple rows into a single row of arrays.

Shuffling, sorting and transferring rows to Python cost far more per row than per value. Rows that
belong to the same tiles are therefore packed once, replicated to those tiles, and unpacked there.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline
from pyspark.sql.types import ArrayType, StructField, StructType

from stardelta.operators.tiles.sparse import position_in_group

# Name of the struct column in a packed row, which holds one array per non-key column.
PACKED = "packed"
# Number of batches packed together, and the maximum number of rows in each.
BATCHES_PER_FOLD, ROWS_PER_BATCH = 16, 16_384
# Maximum rows per packed row. Spark sends Python 10,000 rows per batch, so long arrays would load whole tiles at once.
PACKED_LENGTH = 32
# Above this key cardinality, nearby unsorted rows rarely share a key.
MAX_UNSORTED_KEYS = 10_000


def pack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack nearby rows with the same key into one row, without a shuffle. A key may produce several packed rows."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_and_release_memory(pack_batches(batches, keys))

    return df.mapInArrow(pack_partition, packed_schema(df.schema, keys))


def pack_if_low_cardinality(
    df: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Pack unsorted rows if key cardinality is low enough to benefit; ``unpack`` accepts either format."""
    return pack(df, keys) if n_keys <= MAX_UNSORTED_KEYS else df


def explode_packed(df: DataFrame) -> DataFrame:
    """Explode packed rows into individual rows. Unpacked input is returned unchanged."""
    if PACKED not in df.columns:
        return df
    arrays = (
        col(PACKED)[name].alias(name) for name in df.schema[PACKED].dataType.names
    )
    return df.select(
        *(key for key in df.columns if key != PACKED), inline(arrays_zip(*arrays))
    )


def packed_schema(schema: StructType, keys: Sequence[str]) -> StructType:
    """Return the schema produced by packing on ``keys``."""
    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in schema
        if field.name not in keys
    ]
    return StructType([StructField(key, schema[key].dataType) for key in keys]).add(
        PACKED, StructType(array_fields)
    )


def pack_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack Arrow batches by key. This is the per-task implementation of ``pack``."""
    small_batches = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(ROWS_PER_BATCH)
    )
    for batch_group in batched(small_batches, BATCHES_PER_FOLD):
        table = pa.Table.from_batches(batch_group)
        indexed_keys = table.select(keys).append_column(
            "position", pa.array(np.arange(table.num_rows))
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("position", "list")]
        )
        positions = groups["position_list"].combine_chunks()
        values = table.drop_columns(keys).take(positions.values)
        group_indices, offsets = _chunk_lists(positions.offsets.to_numpy())
        arrays = [
            pa.ListArray.from_arrays(offsets, column.combine_chunks())
            for column in values.columns
        ]
        packed = pa.StructArray.from_arrays(arrays, values.column_names)
        yield from groups.select(keys).take(group_indices).append_column(
            PACKED, packed
        ).to_batches()


def _chunk_lists(offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Split lists into chunks of at most ``PACKED_LENGTH`` and return their parent list indices and offsets."""
    n_chunks = -(-np.diff(offsets) // PACKED_LENGTH)
    parent_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
    starts = offsets[parent_indices] + PACKED_LENGTH * position_in_group(parent_indices)
    return parent_indices, pa.array(np.append(starts, offsets[-1]), pa.int32())


def release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_and_release_memory[Item](items: Iterable[Item]) -> Iterator[Item]:
    """Yield all items, then call ``release_memory``."""
    yield from items
    release_memory()


def unpack(table: pa.Table) -> pa.Table:
    """Unpack an Arrow table within a task, like ``explode_packed``. The packed values are not copied."""
    if PACKED not in table.column_names:
        return table
    arrays = table[PACKED].flatten()
    columns = {
        field.name: pc.list_flatten(array)
        for field, array in zip(table[PACKED].type, arrays)
    }
    for key in table.drop_columns(PACKED).column_names:
        columns[key] = table[key].take(
            np.repeat(np.arange(table.num_rows), _list_lengths(arrays[0]))
        )
    return pa.table(columns)


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
