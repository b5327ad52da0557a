"""Tests for the shingle-based Jaccard similarity join against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stardelta.llm.dedup.jaccard import JoinSettings, ShingleJoin
from stardelta.llm.dedup.outlines import (
    fold_bitmaps,
    compute_set_signatures,
    similarity_bounds,
)
from stardelta.llm.support.arrays import lengths_to_offsets, distinct_per_row, mix64
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, rows_of

TINY_BLOCK_SETTINGS = JoinSettings(
    shingle_words=3, threshold=0.8, cell_bits=10, block_rows=8
)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def numbered_words(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(3)
    short_text = generate_text(rng, 70)
    long_text = generate_text(rng, 1_900)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 80)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, short_text, rng.randint(0, 4)) for _ in range(70)),
        # These are close enough to the threshold that the bitmap filter produces false positives.
        *(apply_random_edits(rng, long_text, rng.randint(34, 46)) for _ in range(14)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}"
            for _ in range(40)
        ),
        *edit_chain,
        *(numbered_words("exact", n_shingles + 2) for n_shingles in (56, 70)),
        *(numbered_words("short", n_shingles + 2) for n_shingles in (55, 70)),
        *("Tiny TEXT", "tiny\ttext", "tiny", "É", "é"),
    ]
    return [
        *zip(rng.sample(range(1_000), len(texts)), texts),
        *edge_case_rows(1_000),
        (None, short_text),
        (None, None),
    ]


@pytest.fixture(scope="module")
def sets(rows) -> list[frozenset]:
    return [
        brute_force.extract_shingles(text, TINY_BLOCK_SETTINGS.shingle_words)
        for _, text in rows
    ]


@pytest.fixture(scope="module")
def links(sets) -> list[tuple[int, int]]:
    return brute_force.similar_pairs(sets, TINY_BLOCK_SETTINGS.threshold)


@pytest.fixture(scope="module")
def join(tight_spark, rows) -> ShingleJoin:
    return ShingleJoin(create_documents_df(tight_spark, rows), TINY_BLOCK_SETTINGS)


def test_groups_match_brute_force(join, rows, sets, links):
    ids = [doc_id for doc_id, _ in rows]
    assert_same_rows(
        join.groups(),
        zip(ids, map(len, sets), brute_force.min_component_ids(ids, links)),
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(join, sets):
    distinct_sets = list(set(sets))
    expected_pairs = [
        (distinct_sets[i], distinct_sets[j])
        for i, j in brute_force.similar_pairs(
            distinct_sets, TINY_BLOCK_SETTINGS.threshold
        )
    ]
    set_sizes = dict(rows_of(join.membership().select("set_id", "n_shingles")))
    actual = [
        (*sorted([set_sizes[a], set_sizes[b]]), similarity)
        for a, b, similarity in rows_of(join.links())
    ]
    assert_same_rows(
        actual,
        [
            (*sorted([len(a), len(b)]), len(a & b) / len(a | b))
            for a, b in expected_pairs
        ],
    )
    assert (56, 70, 0.8) in actual


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    tight_spark, join, rows, links
):
    groups = {
        frozenset(group) for group in brute_force.connected_components(len(rows), links)
    }
    representatives = [rows_of(rows[node] for node in group)[0] for group in groups]
    assert_same_rows(
        join.one_of_each_group(), create_documents_df(tight_spark, representatives)
    )


def test_large_near_duplicate_cluster_is_grouped_without_verifying_all_pairs(
    spark, monkeypatch
):
    rng = Random(4)
    pair_counts = []
    original_verify = ShingleJoin._verify
    monkeypatch.setattr(
        ShingleJoin,
        "_verify",
        lambda join, pairs: pair_counts.append(pairs.n_rows)
        or original_verify(join, pairs),
    )
    base_text = generate_text(rng, 200)
    near_duplicates_df = create_documents_df(
        spark,
        [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(1_000)],
    )
    groups_df = ShingleJoin(
        near_duplicates_df, JoinSettings(cell_bits=16, block_rows=32)
    ).groups()
    assert rows_of(groups_df.groupBy("component_id").count()) == [(0, 1_000)]
    assert sum(pair_counts) < 20 * 1_000


def test_empty_input_returns_no_groups(spark):
    join = ShingleJoin(create_documents_df(spark, []), TINY_BLOCK_SETTINGS)
    assert (
        join.groups().count()
        == join.one_of_each_group().count()
        == join.links().count()
        == 0
    )


@settings(deadline=None)
@given(
    st.integers(1, 3_000),
    st.floats(0, 0.3),
    st.floats(0, 0.3),
    st.sampled_from([30, 80, 85, 100]),
)
def test_bitmap_and_prefix_filters_have_no_false_negatives(
    n_shared, unique_ratio_a, unique_ratio_b, threshold_pct
):
    threshold = Fraction(threshold_pct, 100)
    n_a = int(unique_ratio_a * n_shared)
    n_b = int(unique_ratio_b * n_shared)
    # Worst case for the prefix filter: unshared shingles sort first.
    a, b, shared = np.split(
        np.sort(mix64(np.arange(n_a + n_b + n_shared, dtype=np.uint64))),
        [n_a, n_a + n_b],
    )
    keys, offsets = distinct_per_row(
        np.concatenate([a, shared, b, shared]),
        lengths_to_offsets([n_a + n_shared, n_b + n_shared]),
    )
    signatures = compute_set_signatures(keys, offsets, threshold)
    similarity = Fraction(n_shared, n_a + n_b + n_shared)
    sizes = signatures["n_shingles"]
    probes = signatures["probes"].to_pylist()
    assert similarity_bounds(
        sizes, fold_bitmaps(signatures["bitmap"]), 0, np.array([1])
    )[0] >= float(similarity)
    for small, large in permutations(range(2)):
        if similarity >= threshold and sizes[small] <= sizes[large]:
            assert set(probes[small][: signatures["n_leading"][small]]) & set(
                probes[large]
            )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)
