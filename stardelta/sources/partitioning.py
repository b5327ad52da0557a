"""Table partitioning that lets a small batch scan only the relevant partitions and row groups."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, unix_date, xxhash64

from stardelta.functions.labels import utc_day
from stardelta.limits import Limits, count_partitions

# The partition column, which is included when a table is read back.
PARTITION_COLUMN = "part"
# These values are part of the storage format. Days wrap around, so bad timestamps cannot create unbounded partitions.
BUCKET_COUNTS, N_DAYS = (16, 256, 4_096), 1_024


@dataclass(frozen=True)
class Partitioning:
    """A scheme that partitions rows by ``number`` modulo a bucket count and sorts each file by ``key``.

    Each write uses the smallest bucket count in ``widths`` that fits its size; all must divide the last.
    Each bucket count has its own range of partition ids, so readers need not know which were used,
    and a large snapshot and its small batches can be read as one table.
    """

    number: Callable[[], Column]
    key: str
    widths: tuple[int, ...]

    def write(self, df: DataFrame, path: str, n_rows: int = 0) -> None:
        """Append an estimated ``n_rows`` rows to ``path``. Adaptive execution splits skewed partitions across tasks."""
        n_partitions = count_partitions(n_rows, Limits.of(df.sparkSession).bucket_rows)
        n_buckets = next(
            (count for count in self.widths if count >= n_partitions), self.widths[-1]
        )
        partition_id = self._part(self._remainder(), n_buckets)
        partitioned_df = (
            df.withColumn(PARTITION_COLUMN, partition_id)
            .hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, self.key)
        )
        partitioned_df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)

    def narrow(self, stored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Prune ``stored_df`` to the partitions of ``lookup_df`` and, if that has the key column, to its key range.

        Both filters are pushed down to the scan. An unpartitioned table is returned unfiltered.
        """
        if PARTITION_COLUMN not in stored_df.columns:
            return stored_df
        min_max_exprs = (
            [F.min(self.key), F.max(self.key)] if self.key in lookup_df.columns else []
        )
        remainders, *key_bounds = lookup_df.agg(
            collect_set(self._remainder()), *min_max_exprs
        ).first()
        partition_ids = sorted(
            {
                self._part(remainder, n_buckets)
                for remainder in remainders
                for n_buckets in self.widths
            }
        )
        # Use a SQL string, since ``isin`` would make one JVM call per partition id and there can be thousands.
        pruned_df = stored_df.where(
            f"{PARTITION_COLUMN} IN ({', '.join(map(str, partition_ids)) or 'NULL'})"
        ).drop(PARTITION_COLUMN)
        return (
            pruned_df.where(col(self.key).between(*key_bounds))
            if key_bounds
            else pruned_df
        )

    def _remainder(self) -> Column:
        return pmod(self.number(), lit(self.widths[-1]))

    def _part[Number: (int, Column)](self, remainder: Number, n_buckets: int) -> Number:
        return n_buckets - self.widths[0] + remainder % n_buckets


def hash_partitioning(key: str) -> Partitioning:
    """Return a scheme that partitions by the hash of an id column."""
    return Partitioning(lambda: xxhash64(col(key).cast("long")), key, BUCKET_COUNTS)


def daily_partitioning(timestamp_col: str, key: str) -> Partitioning:
    """Return a scheme that partitions by the UTC day of a timestamp column, which must not contain nulls."""
    return Partitioning(lambda: unix_date(utc_day(col(timestamp_col))), key, (N_DAYS,))


BY_USER = hash_partitioning("user_id")
BY_TARGET = hash_partitioning("movie_i")
