"""Build training batches using length buckets that minimise padding for the corpus.

Every sequence is padded to the upper boundary of its bucket. The optimal boundaries are computed by
dynamic programming over the sequence length histogram, which has at most ``max_length`` rows
regardless of corpus size. Within a bucket, sequences are shuffled and assigned to batches that
fill a token budget, so only the last batch of a bucket can be partial.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stardelta.llm.support.arrays import lengths_to_offsets
from stardelta.llm.support.rows import materialise_with_row_ids
from stardelta.operators.relational import replicate_rows, with_global_row_number


@dataclass(frozen=True)
class PackingSettings:
    """Batching settings. ``token_budget`` caps tokens per batch, including padding; ``seed`` controls shuffling."""

    max_length: int = 2_048
    n_buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.max_length <= self.token_budget or self.n_buckets < 1:
            raise ValueError(
                f"There must be a bucket, and the longest sequence must fit the budget: {self}"
            )


def plan_batches(
    docs: DataFrame,
    n_tokens: Column | str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Compute batch assignments from each document's ``doc_id`` and token count, returning one row per sequence.

    Documents are split into sequences of ``max_length`` plus a remainder, so nothing is truncated. Sequences are
    indexed by ``piece`` and span ``n_tokens`` from ``first_token``. Each gets a ``bucket``, its ``padded_length``,
    a ``batch_id`` and a ``slot`` in that batch; all indices are zero-based and contiguous. A document with a
    null, zero or negative length yields one row with zero tokens and null assignment columns.
    """
    return _assign_batches(
        materialise_with_row_ids(
            docs.select("doc_id", n_tokens).toDF("doc_id", "total")
        ).rows,
        settings,
    ).drop("row")


def fill_batches(
    encoded: DataFrame, pad_id: int, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Build one row per training batch from ``doc_id, token_ids`` rows, assigned as in ``plan_batches``.

    Returns ``batch_id`` and ``padded_length``, plus ``doc_ids``, ``lengths`` and padded ``input_ids`` in slot order.
    """
    docs = materialise_with_row_ids(
        encoded.select("doc_id", "token_ids", size("token_ids").alias("total"))
    ).rows
    token_slices = transform(
        sequence(lit(1), col("total"), lit(settings.max_length)),
        lambda start: F.slice("token_ids", start, settings.max_length),
    )
    sequences = docs.where(col("total") > 0).select(
        "row", posexplode(token_slices).alias("piece", "ids")
    )
    padding = array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    member = struct("slot", "doc_id", "n_tokens", concat("ids", padding).alias("ids"))
    batches = (
        _assign_batches(docs, settings)
        .join(sequences, ["row", "piece"])
        .groupBy("batch_id", "padded_length")
    )
    fields = {
        "doc_ids": "members.doc_id",
        "lengths": "members.n_tokens",
        "input_ids": "members.ids",
    }
    aggregated = batches.agg(sort_array(collect_list(member)).alias("members"))
    return aggregated.withColumns(
        {name: col(field) for name, field in fields.items()}
    ).drop("members")


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` upper boundaries that minimise padding for a histogram sorted by ascending length."""
    prefix_counts = lengths_to_offsets(counts)
    costs = prefix_counts * np.append(0, lengths)
    splits_by_bucket = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, splits = _add_bucket(costs, lengths, prefix_counts)
        splits_by_bucket.append(splits)
    ends = [len(lengths)]
    for splits in reversed(splits_by_bucket):
        ends.append(splits[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def _add_bucket(
    costs: np.ndarray, lengths: np.ndarray, prefix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram prefix's minimum padded token count with one more bucket, and that bucket's start index.

    The optimal start is non-decreasing in the prefix length, which allows a divide-and-conquer search.
    """
    min_costs = np.zeros_like(costs)
    splits = np.zeros_like(costs)
    ranges = [(1, len(lengths), 0, len(lengths) - 1)]
    while ranges:
        min_end, max_end, min_start, max_start = ranges.pop()
        if min_end <= max_end:
            end = (min_end + max_end) // 2
            starts = slice(min_start, min(max_start + 1, end))
            candidate_costs = costs[starts] + lengths[end - 1] * (
                prefix_counts[end] - prefix_counts[starts]
            )
            min_costs[end], splits[end] = (
                candidate_costs.min(),
                min_start + candidate_costs.argmin(),
            )
            ranges += [
                (min_end, end - 1, min_start, splits[end]),
                (end + 1, max_end, splits[end], max_start),
            ]
    return min_costs, splits


def _assign_batches(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Plan batches for materialised ``row, doc_id, total`` rows. Range-partitioned numbering avoids bucket skew."""
    sequences = _split_into_sequences(docs, settings.max_length)
    non_empty = sequences.where(col("n_tokens") > 0)
    histogram = non_empty.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (
        column.to_numpy().astype(np.int64) for column in histogram.columns
    )
    boundaries = np.array(
        optimal_boundaries(lengths, counts, settings.n_buckets) or [settings.max_length]
    )
    sequence_offsets = lengths_to_offsets(counts)[
        np.searchsorted(lengths, [0, *boundaries], side="right")
    ]
    batch_sizes = settings.token_budget // boundaries
    batch_offsets = lengths_to_offsets(-(-np.diff(sequence_offsets) // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist())[col("bucket")]

    bucket = size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < col("n_tokens"))
    )
    sort_keys = [
        "bucket",
        xxhash64("doc_id", "piece", lit(settings.seed)),
        "n_tokens",
        "row",
        "piece",
    ]
    numbered = with_global_row_number(
        non_empty.withColumn("bucket", bucket), sort_keys, "number"
    )
    index_in_bucket = col("number") - lookup_by_bucket(sequence_offsets)
    assignment_cols = {
        "padded_length": lookup_by_bucket(boundaries),
        "batch_id": lookup_by_bucket(batch_offsets)
        + call_function("div", index_in_bucket, lookup_by_bucket(batch_sizes)),
        "slot": (index_in_bucket % lookup_by_bucket(batch_sizes)).cast("int"),
    }
    empty = sequences.where(col("n_tokens") == 0)
    return (
        numbered.withColumns(assignment_cols)
        .drop("number")
        .unionByName(empty, allowMissingColumns=True)
    )


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    total = greatest(col("total").cast("long"), lit(0))
    sequences = replicate_rows(
        docs, "piece", greatest(ceil(total / max_length), lit(1))
    )
    first_token = col("piece") * max_length
    n_tokens = least(total - first_token, lit(max_length)).cast("int")
    return sequences.select(
        "row",
        "doc_id",
        "piece",
        first_token.alias("first_token"),
        n_tokens.alias("n_tokens"),
    )
