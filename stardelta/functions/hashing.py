"""Deterministic hashes used instead of random numbers, so that task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring, xxhash64

N_HASH_BUCKETS = 10_000


def pair_bucket(salt: int | str) -> Column:
    """Hash the user id, movie id and salt to a bucket in ``[0, N_HASH_BUCKETS)``.

    Uses MD5 so that other systems can reproduce a rating's split assignment.
    """
    digest = md5(concat_ws("|", "user_id", "movie_id", lit(str(salt))))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % N_HASH_BUCKETS).cast(
        "int"
    )


def bucket_threshold(fraction: float) -> int:
    """Return the exclusive upper bucket bound that selects ``fraction`` of all user-movie pairs."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, got {fraction}")
    return round(fraction * N_HASH_BUCKETS)


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    """Return the zero-based partition id from hash partitioning the keys into ``n_partitions``."""
    return pmod(xxhash64(*keys), lit(n_partitions))


def uniform_hash(*keys: str | Column) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    n_buckets = 1 << 40
    return hash_partition_id(n_buckets, *keys) / float(n_buckets)
