"""Tests for length bucket boundaries against an exhaustive search, and for batching within buckets."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stardelta.llm.tokens.packing import (
    PackingSettings,
    fill_batches,
    optimal_boundaries,
    plan_batches,
)
from tests.llm.corpora import add_clashing_columns
from tests.support.compare import assert_same_rows, rows_of

SMALL_SETTINGS = PackingSettings(max_length=100, n_buckets=4, token_budget=450)
SCHEMA = "doc_id long, length long"


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(end for end in boundaries if end >= length)
            for length, count in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    actual = optimal_boundaries(lengths, counts, n_buckets)
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    assert len(actual) <= n_buckets and actual == sorted(set(actual))
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*candidate, lengths[-1]]) for candidate in candidates
    )


def test_batch_plan_matches_hand_computed_example(spark):
    docs_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 3), (4, 9), (5, 12), (6, 0), (7, None), (8, -4)], SCHEMA
    )
    plan_df = plan_batches(
        add_clashing_columns(docs_df),
        "length",
        PackingSettings(max_length=10, n_buckets=2, token_budget=20),
    )
    assert rows_of(plan_df.drop("slot")) == [
        (1, 0, 0, 2, 0, 3, 0),
        (2, 0, 0, 3, 0, 3, 0),
        (3, 0, 0, 3, 0, 3, 0),
        (4, 0, 0, 9, 1, 10, 1),
        (5, 0, 0, 10, 1, 10, 1),
        (5, 1, 10, 2, 0, 3, 0),
        *((doc_id, 0, 0, 0, None, None, None) for doc_id in (6, 7, 8)),
    ]


def test_batches_are_full_lossless_and_independent_of_input_order(spark):
    session, rng = spark.newSession(), Random(9)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *((doc_id, rng.randint(1, 350)) for doc_id in range(600)),
        *[(7, 33)] * 300,
        (None, 5_000),
    ]
    plan_df, reversed_plan_df = (
        plan_batches(session.createDataFrame(data, SCHEMA), "length", SMALL_SETTINGS)
        for data in (rows, rows[::-1])
    )
    assert_same_rows(plan_df, reversed_plan_df)

    sequences = plan_df.toArrow().to_pandas()
    assert sequences.n_tokens.sum() == sum(length for _, length in rows)
    assert (sequences.n_tokens <= sequences.padded_length).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sequences.groupby("batch_id").slot
    )
    batches = (
        sequences.groupby(["batch_id", "padded_length"])
        .size()
        .reset_index(name="n_sequences")
    )
    assert batches.batch_id.tolist() == list(range(len(batches)))
    free_slots = (
        SMALL_SETTINGS.token_budget // batches.padded_length - batches.n_sequences
    )
    assert (free_slots >= 0).all() and not free_slots[
        batches.padded_length.duplicated(keep="last")
    ].any()


def test_fill_batches_returns_padded_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5]), (2, []), (3, None)], "doc_id long, token_ids array<int>"
    )
    [batch] = fill_batches(
        encoded_df, pad_id=0, settings=PackingSettings(3, n_buckets=1, token_budget=6)
    ).collect()
    assert (batch.batch_id, batch.padded_length, batch.doc_ids) == (0, 3, [1, 1])
    assert sorted(zip(batch.input_ids, batch.lengths)) == [
        ([1, 2, 3], 3),
        ([4, 5, 0], 2),
    ]


def test_packing_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert plan_batches(spark.createDataFrame([], SCHEMA), "length").count() == 0
    with pytest.raises(ValueError, match="budget"):
        PackingSettings(max_length=100, token_budget=99)
