"""Join and ranking helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from stardelta.functions.hashing import hash_partition_id
from stardelta.limits import Limits, count_partitions
from stardelta.sources.scratch import store

# Replication factors for a small table: the maximum for the first stage, and the factor for each later stage.
MAX_FAN_OUT = 32
INTERMEDIATE_FAN_OUT = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    The table is broadcast only if ``table_rows``, a measured bound on its size, is within the
    limit. Otherwise the join shuffles, and adaptive query execution (AQE) splits skewed partitions.
    """
    if (
        table_rows is not None
        and table_rows <= Limits.of(rows.sparkSession).broadcast_rows
    ):
        return rows.join(broadcast(table), on, how)
    # Spark skips skew join optimisation when the join shares its partitioning with an aggregate before or after it.
    # An extra join key derived from the others gives the join its own partitioning without changing the matches.
    join_keys = [on] if isinstance(on, str) else on
    derived_key = F.hash(*(col(key).cast("string") for key in join_keys))
    joined = rows.withColumn("own_key", derived_key).join(
        table.withColumn("own_key", derived_key), [*join_keys, "own_key"], how
    )
    return joined.drop("own_key")


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank``.

    For ``k`` up to 1000, Spark limits each group before the shuffle, so no task receives all rows of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= k)


def with_places(
    rows: DataFrame,
    group: Sequence[str],
    measure: str,
    key: str,
    k: int,
    n_keys: int,
    name: str = "place",
) -> DataFrame:
    """Add a 1-based rank to the ``k`` rows with the highest ``measure`` per group; all other rows get null.

    Ties go to the smaller ``key``, which must be unique within a group. If ``n_keys`` rows are too many for one
    task, each group is first ranked within hash buckets, and only each bucket's top ``k`` are ranked together.
    """

    def rank_within(*partition_cols: Column | str) -> Column:
        rank = F.row_number().over(
            Window.partitionBy(*group, *partition_cols).orderBy(
                desc_nulls_last(measure), key
            )
        )
        return when(col(measure).isNotNull() & (rank <= k), rank)

    n_buckets = count_partitions(n_keys, Limits.of(rows.sparkSession).tile_rows)
    if n_buckets == 1:
        return rows.withColumn(name, rank_within())
    bucket = hash_partition_id(n_buckets, key)
    preranked = rows.withColumn("lost_heat", when(rank_within(bucket).isNull(), bucket))
    return preranked.withColumn(
        name, when(col("lost_heat").isNull(), rank_within("lost_heat"))
    ).drop("lost_heat")


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], column: str
) -> DataFrame:
    """Add a 0-based global row number. The ordering must have no ties.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    partitioned = store(
        rows.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )
    # This unpartitioned window has only one row per shuffle partition.
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("start"))
    )
    row_number = (
        col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(*order))
        - 1
    )
    with_offsets = lookup_join(
        partitioned,
        partition_offsets,
        "range",
        "inner",
        shuffle_partition_count(rows.sparkSession),
    )
    return with_offsets.select(*rows.columns, row_number.alias(column))


def replicate_rows(rows: DataFrame, column: str, n_copies: int | Column) -> DataFrame:
    """Replicate each row ``n_copies`` times, with a 0-based replica index in ``column``."""
    return rows.withColumn(column, explode(sequence(lit(0), lit(n_copies) - 1)))


def fan_out(
    rows: DataFrame, column: str, n_copies: int | Column, most: int, by: Sequence[str]
) -> DataFrame:
    """Replicate a small table like ``replicate_rows``, but in stages. ``most`` is an upper bound on ``n_copies``.

    The few tasks that hold the table would be a bottleneck if they wrote every copy. Instead they write a few
    intermediate copies, which are repartitioned on the replica index and ``by``, then replicated further.
    """
    if most <= MAX_FAN_OUT:
        return replicate_rows(rows, column, n_copies)
    intermediate = fan_out(
        rows,
        column,
        ceil(lit(n_copies) / INTERMEDIATE_FAN_OUT),
        count_partitions(most, INTERMEDIATE_FAN_OUT),
        by,
    )
    start_index = col(column) * INTERMEDIATE_FAN_OUT
    replica_indices = sequence(
        start_index, least(start_index + INTERMEDIATE_FAN_OUT, lit(n_copies)) - 1
    )
    return intermediate.repartition(
        shuffle_partition_count(rows.sparkSession), column, *by
    ).withColumn(column, explode(replica_indices))


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to group or sort ``n_rows`` rows.

    AQE sizes partitions by compressed bytes and never exceeds the configured partition count,
    so relying on it would let per-task memory grow with the table.
    """
    spark = rows.sparkSession
    n_partitions = max(
        count_partitions(n_rows, Limits.of(spark).tile_rows),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(n_partitions, *keys)


def shuffle_partition_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return a partition count for a stage whose cost AQE would underestimate from its input size."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, tasks_per_core * spark.sparkContext.defaultParallelism)
