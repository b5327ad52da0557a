"""Run NumPy kernels on tiles via Arrow and return the results as DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

import stardelta.operators
from stardelta.limits import count_partitions
from stardelta.operators.relational import shuffle_partition_count
from stardelta.operators.sized import scenario_columns
from stardelta.operators.tiles.packing import (
    pack_batches,
    packed_schema,
    release_memory,
    iter_and_release_memory,
    unpack,
)
from stardelta.operators.tiles.sparse import Arrays

# Pickle kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(stardelta.operators)

# Takes one Arrow table per side of a tile and yields batches of result columns.
Kernel = Callable[..., Iterable[Arrays]]
# Converts the side shared by multiple tiles into the format the kernel expects.
Prepare = Callable[[pa.Table], object]

# Tile costs are skewed, so run several tasks per core to balance the load.
TASKS_PER_CORE = 4
GROUP_KEYS = ["tile", "task"]


def tasks_per_scenario(spark: SparkSession, n_scenarios: int) -> int:
    """Return the task count per scenario. Each task handles one scenario so it can aggregate before the shuffle."""
    return count_partitions(shuffle_partition_count(spark, TASKS_PER_CORE), n_scenarios)


def run_tiles(
    kernel: Kernel,
    schema: str,
    sides: Sequence[DataFrame],
    n_tiles: int,
    n_scenarios: int = 1,
    pack_by: str | None = None,
) -> DataFrame:
    """Run a kernel on each tile of one or two DataFrames, separately for each scenario.

    Args:
        kernel: Receives each side's rows for a tile, without the ``tile`` and ``scenario`` columns.
        schema: DDL schema of the kernel output. A ``scenario`` column is added if the inputs have one.
        sides: Input DataFrames, each with a ``tile`` column.
        n_tiles: Upper bound on tile IDs.
        n_scenarios: Upper bound on scenario IDs.
        pack_by: Optional result column to pack the output by.
    """
    scenario_cols = scenario_columns(sides[0])
    result_schema = StructType.fromDDL(
        f"scenario int, {schema}" if scenario_cols else schema
    )
    output_schema = (
        packed_schema(result_schema, [*scenario_cols, pack_by])
        if pack_by
        else result_schema
    )
    result_arrow_schema = to_arrow_schema(result_schema)
    output_arrow_schema = to_arrow_schema(output_schema)

    def to_output_batches(
        key: tuple, results: Iterable[Arrays]
    ) -> Iterator[pa.RecordBatch]:
        labels = {"scenario": key[0].as_py() % n_scenarios}
        batches = (
            _to_record_batch(labels | result, result_arrow_schema) for result in results
        )
        return iter_and_release_memory(
            pack_batches(batches, [*scenario_cols, pack_by]) if pack_by else batches
        )

    def run_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from to_output_batches(
            key, kernel(pa.Table.from_batches(batches).drop_columns(GROUP_KEYS))
        )

    def run_cogroup(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        results = kernel(left.drop_columns(GROUP_KEYS), right.drop_columns(GROUP_KEYS))
        return pa.Table.from_batches(
            to_output_batches(key, results), output_arrow_schema
        )

    n_tasks = n_scenarios * min(
        n_tiles, tasks_per_scenario(sides[0].sparkSession, n_scenarios)
    )
    groups = [
        _assign_tiles_round_robin(side, n_tasks, n_scenarios).groupBy(*GROUP_KEYS)
        for side in sides
    ]
    if len(groups) == 1:
        return groups[0].applyInArrow(run_group, output_schema)
    return groups[0].cogroup(groups[1]).applyInArrow(run_cogroup, output_schema)


def run_lanes(
    kernel: Kernel,
    schema: str,
    passing: DataFrame,
    resident: DataFrame,
    n_lanes: int,
    n_scenarios: int = 1,
    prepare: Prepare = pa.table,
) -> DataFrame:
    """Run a kernel like ``run_tiles``, but on lanes: groups of tiles that share their second side.

    Here ``tile`` is the lane ID. Each lane receives the ``resident`` rows (the build side) once and retains only
    the output of ``prepare``. The kernel is called once per lane with an iterator that streams the ``passing``
    rows one ``shard`` at a time, and with the prepared build side. Results are yielded incrementally.
    """
    scenario_cols = scenario_columns(passing)
    result_schema = StructType.fromDDL(
        f"scenario int, {schema}" if scenario_cols else schema
    )
    result_arrow_schema = to_arrow_schema(result_schema)
    keys = [*scenario_cols, "tile", "shard"]
    resident_arrow_schema = to_arrow_schema(resident.drop(*keys).schema)

    def extract_side(batches: Iterable[pa.RecordBatch], name: str) -> pa.Table:
        return pa.Table.from_batches(
            [pa.RecordBatch.from_struct_array(batch[name]) for batch in batches]
        )

    def iter_shard_tables(
        shards: Iterable[tuple[int, Iterable[pa.RecordBatch]]],
    ) -> Iterator[pa.Table]:
        for _, batches in shards:
            release_memory()
            yield extract_side(batches, "passing")

    def run_lane(
        lane: int, keyed_batches: Iterable[tuple[list[int], pa.RecordBatch]]
    ) -> Iterator[pa.RecordBatch]:
        shards = (
            (shard, map(itemgetter(1), group))
            for (_, shard), group in groupby(keyed_batches, itemgetter(0))
        )
        shard, batches = next(shards)
        if shard < 0:
            build_side = prepare(extract_side(batches, "resident"))
        else:
            build_side = prepare(resident_arrow_schema.empty_table())
            shards = chain([(shard, batches)], shards)
        for result in kernel(iter_shard_tables(shards), build_side):
            yield _to_record_batch(
                {"scenario": lane % n_scenarios} | result, result_arrow_schema
            )

    def run_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes = groupby(
            _split_batches_by_key(batches, ["tile", "shard"]),
            lambda keyed_batch: keyed_batch[0][0],
        )
        return iter_and_release_memory(chain.from_iterable(starmap(run_lane, lanes)))

    sides = {"passing": passing, "resident": resident.withColumn("shard", lit(-1))}
    placeholders = {
        name: _placeholder_value(df.drop(*keys).schema) for name, df in sides.items()
    }
    wrapped_dfs = (
        df.withColumns(placeholders | {name: struct(df.drop(*keys).columns)}).select(
            *keys, *sides
        )
        for name, df in sides.items()
    )
    partitioned_df = _assign_tiles_round_robin(
        DataFrame.unionByName(*wrapped_dfs), n_lanes * n_scenarios, n_scenarios
    )
    return partitioned_df.sortWithinPartitions("tile", "shard").mapInArrow(
        run_partition, result_schema
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.Table]]:
    """Yield (key values, rows) for each group. The batches must be sorted by the integer ``keys``."""
    for key_values, group in groupby(
        _split_batches_by_key(batches, keys), itemgetter(0)
    ):
        yield key_values, pa.Table.from_batches([batch for _, batch in group])


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches at key boundaries and yield (key values, batch slice) pairs."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch[start:end]


def to_arrays(table: pa.Table) -> Arrays:
    """Convert a table's columns to NumPy arrays, unpacking any packed rows."""
    unpacked = unpack(table)
    return {name: unpacked[name].to_numpy() for name in unpacked.column_names}


def to_array_batches(table: pa.Table) -> list[Arrays]:
    """Apply ``to_arrays`` per batch to avoid a concatenation copy. Always returns at least one batch."""
    return [to_arrays(pa.table(batch)) for batch in table.to_batches()] or [
        to_arrays(table)
    ]


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _placeholder_value(data_type: DataType) -> Column:
    """Build a null-filled placeholder. Arrays are empty, as Spark sends runs of null arrays to Python very slowly."""
    if isinstance(data_type, StructType):
        return struct(
            *(
                _placeholder_value(field.dataType).alias(field.name)
                for field in data_type
            )
        )
    return (
        array().cast(data_type)
        if isinstance(data_type, ArrayType)
        else lit(None).cast(data_type)
    )


def _assign_tiles_round_robin(
    df: DataFrame, n_tasks: int, n_scenarios: int
) -> DataFrame:
    """Assign tiles to tasks round-robin; hash partitioning would overload some tasks and leave others idle."""
    scenario_cols = scenario_columns(df)
    tile_id = col("tile").cast("long") * n_scenarios + (
        col("scenario") if scenario_cols else 0
    )
    keyed_df = df.withColumns(
        {"tile": tile_id, "task": (tile_id % n_tasks).cast("int")}
    ).drop(*scenario_cols)
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup come from the same table.
    return keyed_df.toDF(*keyed_df.columns).repartitionById(n_tasks, "task")


def _to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, repeating scalars and converting 2D arrays to array columns."""
    n_rows = next(len(column) for column in columns.values() if not np.isscalar(column))

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        if np.isscalar(column):
            return pa.repeat(pa.scalar(column, data_type), n_rows)
        if isinstance(column, pa.ChunkedArray):
            return column.combine_chunks().cast(data_type)
        if column.ndim == 2:
            return pa.FixedSizeListArray.from_arrays(
                column.ravel(), column.shape[1]
            ).cast(data_type)
        return pa.array(column).cast(data_type)

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
