"""Tests for text counts against a Python reference, quantile sketch accuracy, and per-group adaptive thresholds."""

from random import Random

import numpy as np
import pytest

from stardelta.llm.filters import quantiles
from stardelta.llm.filters.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, rows_of


def generate_text_with_symbols(rng: Random) -> str:
    return " ".join(
        word + "#" * (rng.random() < 0.5) for word in generate_text(rng, 150).split()
    )


def test_counts_and_base_rules_are_exact(spark):
    rng = Random(10)
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        generate_text(rng, 100_000),
        "x y z",
        "x y z x y z",
        "x x x x",
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    result_df = evaluate_quality_rules(create_documents_df(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *brute_force.text_counts(row[1])) for row in rows],
    )
    assert rows_of(result_df.where("NOT base_failed").select("doc_id")) == [
        (101,),
        (102,),
        (104,),
    ]
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_outlier_thresholds_adapt_to_language_and_source(tight_spark):
    rng = Random(11)
    symbol_text = generate_text_with_symbols(rng)
    inlier_rows = [
        *((doc_id, generate_text(rng, 150), "en", "news") for doc_id in range(500)),
        *(
            (doc_id, generate_text_with_symbols(rng), "en", None)
            for doc_id in range(500, 560)
        ),
        *(
            (doc_id, generate_text_with_symbols(rng), "de", "forum")
            for doc_id in range(600, 660)
        ),
        (1_001, symbol_text, "en", None),
        (1_002, symbol_text, "de", "a source so small that it follows its language"),
    ]
    outlier_rows = [
        (1_003, symbol_text, "en", "news"),
        (1_004, symbol_text, "en", "small"),
        (1_005, symbol_text, None, "en"),
    ]
    docs_df = create_documents_df(tight_spark, inlier_rows + outlier_rows)
    rejected_df = (
        evaluate_quality_rules(docs_df).where("NOT kept").select("doc_id", "outliers")
    )
    assert rows_of(rejected_df) == [(row[0], ["symbols"]) for row in outlier_rows]
    assert_same_rows(
        filter_by_quality_rules(docs_df), create_documents_df(tight_spark, inlier_rows)
    )


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2_700).tolist()
    df = spark.createDataFrame(
        [(i % 3, value) for i, value in enumerate([*values, None])],
        "part int, x double",
    )
    merged_df = quantiles.merge(quantiles.build_sketches(df, ["part"], "x"), [])
    assert_same_rows(merged_df, quantiles.build_sketches(df, [], "x"))
    probabilities = {"zero": 0.05, "low": 0.25, "high": 0.99}
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert quantiles.estimate_quantiles(
        merged_df, [], probabilities
    ).first() == pytest.approx((3_000, *exact_quantiles), quantiles.RELATIVE_ERROR)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_with_no_values_to_sketch(spark, rows):
    assert rows_of(
        evaluate_quality_rules(create_documents_df(spark, rows)).select(
            "doc_id", "kept"
        )
    ) == [(1, False)] * len(rows)
