"""Surrogate keys for rows whose ids may be null or duplicated, plus join and bucketing helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from stardelta.llm.support.kernels import encode_utf8
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame


def materialise_with_row_ids(df: DataFrame) -> SizedFrame:
    """Add a unique ``row`` id and materialise the result eagerly, so that task retries cannot change the ids."""
    return SizedFrame.store(df.withColumn("row", monotonically_increasing_id()))


def split_by_size(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, SizedFrame]:
    """Split ``doc_id, text`` rows into those up to ``max_bytes`` and longer ones, which are materialised with row ids."""
    texts = docs.select("doc_id", "text")
    is_long = octet_length(encode_utf8("text")) > max_bytes
    return texts.where(~is_long), materialise_with_row_ids(texts.where(is_long))


def broadcast_or_skew_join(
    df: DataFrame, lookup: SizedFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of known size with few rows per key. Broadcast it if small, otherwise split hot keys."""
    return lookup_join(df, lookup.rows, on, how, lookup.n_rows)


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")
