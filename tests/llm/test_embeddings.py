"""Tests for binary quantisation error bounds, and for embedding deduplication against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from stardelta.llm.dedup.binary_codes import Quantiser, to_units
from stardelta.llm.dedup.code_bands import Banding, compute_band_buckets, choose_banding
from stardelta.llm.dedup.embeddings import SearchSettings, group_embeddings
from tests.llm import brute_force
from tests.llm.corpora import add_clashing_columns
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_pairs_with_cosine(
    cosine: float, n_pairs: int, n_dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    base, other = map(
        to_units, np.random.default_rng(1).standard_normal((2, n_pairs, n_dimensions))
    )
    orthogonal = to_units(other - base * (base * other).sum(axis=1, keepdims=True))
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    ("cosine", "n_dimensions"), [(0.0, 64), (0.93, 64), (0.93, 300)]
)
def test_cosine_estimates_are_unbiased_and_match_predicted_standard_errors(
    cosine, n_dimensions
):
    vectors, query_vectors = generate_pairs_with_cosine(cosine, 1_500, n_dimensions)
    quantiser = Quantiser(n_dimensions, seed=0)
    codes, factors = quantiser.encode(vectors)
    z_scores = (
        np.diag(quantiser.estimate(codes, factors, query_vectors)) - cosine
    ) / quantiser.standard_errors(factors, cosine)
    assert abs(z_scores.mean()) < 0.1
    assert 0.85 < z_scores.std() < 1.15
    assert z_scores.min() > -SearchSettings().confidence


@pytest.mark.parametrize("n_vectors", [10**5, 10**7, 10**9])
def test_banding_maintains_recall_across_dataset_sizes(n_vectors):
    banding = choose_banding(n_vectors, 2_048, 0.93, miss_rate=0.01)
    quantiser = Quantiser(64, seed=0)
    a, b = (
        compute_band_buckets(quantiser.encode(vectors)[0], banding, seed=0)
        for vectors in generate_pairs_with_cosine(0.93, 4_000, 64)
    )
    assert (a == b).any(axis=1).mean() > 0.98
    assert banding.n_bands * 2 < 2**banding.n_bits


def test_small_label_group_uses_single_bucket():
    assert choose_banding(5_000, 2_048, 0.93, 1e-4) == Banding(n_bands=1, n_bits=0)


@pytest.mark.parametrize("block_rows", [8, 200])
def test_groups_match_brute_force_with_and_without_banding(tight_spark, block_rows):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((150, 24))
    vectors = centres[np.minimum(rng.integers(0, 170, 600), 149)] + rng.normal(
        0, 0.25, (600, 24)
    )
    vectors = np.concatenate([vectors, vectors[:30], vectors[:10]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    adjacency = (to_units(vectors) @ to_units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = brute_force.min_component_ids(ids, edges)

    embeddings_df = tight_spark.createDataFrame(
        zip(ids, vectors.tolist(), labels.tolist()), SCHEMA
    )
    groups_df = group_embeddings(
        embeddings_df, SearchSettings(block_rows=block_rows, miss_rate=1e-6)
    )
    assert_same_rows(
        groups_df,
        [
            (vec_id, degrees[i], component_ids[i], vec_id == component_ids[i])
            for i, vec_id in enumerate(ids)
        ],
    )
    assert (choose_banding(512, block_rows, 0.93, 1e-6).n_bands > 1) == (
        block_rows == 8
    )


def test_invalid_vectors_have_no_matches_and_threshold_is_exact(spark):
    def make_unit_vector(cosine: float, sign: int = 1) -> list[float]:
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    input_by_expected_row = {
        **{
            (vec_id, 0, vec_id, True): (vector, 1)
            for vec_id, vector in enumerate(invalid_vectors)
        },
        (20, 0, 20, True): ([1.0, 0.0], None),
        (21, 0, 21, True): ([1.0, 0.0], None),
        (22, 1, 22, True): ([1e300, 0.0], 1),
        (23, 1, 22, False): (make_unit_vector(0.930_000_001), 1),
        (24, 0, 24, True): (make_unit_vector(0.929_999_999, sign=-1), 1),
        (25, 0, 25, True): ([1.0, 0.0, 0.0], 1),
        (None, 2, 26, False): ([1e-300, 0.0], 2),
        (26, 2, 26, True): ([1.0, 0.0], 2),
    }
    expected = [*input_by_expected_row, (26, 2, 26, True)]
    embeddings_df = spark.createDataFrame(
        [(row[0], *input_by_expected_row[row]) for row in expected], SCHEMA
    )
    assert_same_rows(group_embeddings(add_clashing_columns(embeddings_df)), expected)


def test_empty_input_returns_no_groups(spark):
    assert group_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
