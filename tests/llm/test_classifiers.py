"""Tests for the toxicity and quality classifiers on held-out documents. Toxic and low-quality samples are synthetic."""

from random import Random

import numpy as np
import pytest

from stardelta.llm.filters.ftrl import Ftrl, FtrlSettings
from stardelta.llm.filters.positive_unlabelled import estimate_prior, minimise_pu_risk
from stardelta.llm.filters.quality_classifier import QualityModel, QualitySettings
from stardelta.llm.filters.toxicity import ToxicityModel, ToxicitySettings
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows, rows_of

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labeled_comments(rng: Random, n_docs: int) -> list[tuple]:
    """Generate comments where every fourth has a toxic word or a toxic skip-gram of two individually harmless words."""

    def generate_phrase(doc_id: int) -> str:
        if doc_id % 4:
            return f"you {generate_text(rng, 12)} turnip"
        return rng.choice(
            ["Snollygoster!", "blatherskite", f"you w{rng.randrange(10**9)} turnip"]
        )

    return [
        (
            doc_id,
            f"{generate_text(rng, 30)} {generate_phrase(doc_id)} {generate_text(rng, 30)}",
        )
        for doc_id in range(n_docs)
    ]


def generate_web_pages(rng: Random, n_docs: int) -> list[tuple]:
    """Generate web pages, corrupting three in every ten in one of three ways to make them low quality."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(sorted(text.split() * 3)),
    ]
    texts = (generate_text(rng, rng.randint(40, 300)) for _ in range(n_docs))
    return [
        (doc_id, corruptions[doc_id % 10](text) if doc_id % 10 < 3 else text)
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def toxicity(spark) -> ToxicityModel:
    rows = generate_labeled_comments(Random(12), 1_600)
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows * 2),
        (None, 1),
        (5, None),
        (6, 7),
        (5_000, 0),
    ]
    docs_df = create_documents_df(spark, [*rows, *edge_case_rows(5_000)])
    settings = ToxicitySettings(shard_bytes=400_000)
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), settings
    )


@pytest.fixture(scope="module")
def quality(spark) -> QualityModel:
    trusted_df = add_clashing_columns(
        spark.range(900).toDF("doc_id").where("doc_id % 10 >= 3")
    )
    docs_df = create_documents_df(
        spark, [*generate_web_pages(Random(13), 3_000), *edge_case_rows(5_000)]
    )
    return QualityModel.fit(docs_df, trusted_df, QualitySettings(shard_rows=1_600))


def test_ftrl_matches_closed_form_and_zeroes_weights_below_l1_threshold():
    learner = Ftrl(
        np.array([-np.inf, -np.inf, -np.inf, 0]),
        FtrlSettings(alpha=1, beta=1, l1=0.75, l2=0.5),
    )
    learner.learn(np.arange(4), np.array([2.0, 1.0, -4.0, -4.0]), label=1)
    assert learner.weights().tolist() == pytest.approx([0.25 / 2.5, 0, -1.25 / 3.5, 0])


def test_drops_held_out_toxic_documents_by_unigrams_and_skip_grams(spark, toxicity):
    held_out = generate_labeled_comments(Random(14), 400)
    assert_same_rows(
        toxicity.drop_toxic(create_documents_df(spark, held_out)),
        create_documents_df(spark, [r for r in held_out if r[0] % 4]),
    )
    assert len(toxicity.weights) < 200


def test_toxicity_score_uses_full_text_and_handles_edge_cases(spark, toxicity):
    long_text = generate_text(Random(15), 100_000)
    docs_df = create_documents_df(
        spark,
        [*edge_case_rows(), (100, long_text), (101, long_text + " blatherskite" * 500)],
    )
    scores = rows_of(docs_df.select("doc_id", toxicity.score(spark)))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [101]


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (edge_case_rows(), [(0, 0), (3, 0)])]
)
def test_keeps_all_documents_when_training_data_is_insufficient(spark, rows, labels):
    docs_df = create_documents_df(spark, rows)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    assert ToxicityModel.fit(docs_df, labels).drop_toxic(docs_df).count() == len(rows)
    assert QualityModel.fit(docs_df, labels).keep_good(docs_df).count() == len(rows)


def test_detects_low_quality_documents_without_negative_labels(spark, quality):
    retained_ids = [
        row.doc_id
        for row in quality.keep_good(
            create_documents_df(spark, generate_web_pages(Random(16), 500))
        ).collect()
    ]
    assert all(doc_id % 10 >= 3 for doc_id in retained_ids) and len(retained_ids) >= 347
    assert quality.prior == pytest.approx(0.7, abs=0.04)


def test_quality_score_handles_edge_cases_and_depends_only_on_text(spark, quality):
    docs_df = create_documents_df(
        spark,
        [
            *edge_case_rows(),
            *edge_case_rows(100)[::-1],
            (99, generate_text(Random(17), 100_000)),
        ],
    )
    scores = rows_of(docs_df.fillna({"text": ""}).select("text", quality.score()))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(set(scores)) == len(dict(scores))


def test_prior_is_estimated_from_score_bins_without_negatives():
    positives = np.array([0, 0, 100, 4_900, 5_000])
    negatives = np.array([6_000, 3_000, 1_000, 0, 0])
    assert estimate_prior(positives, 3 * positives + 7 * negatives) == pytest.approx(
        0.3
    )


def test_negative_class_risk_stays_non_negative():
    positives, unlabelled = np.split(np.random.default_rng(0).random((220, 60)), [20])
    weights = minimise_pu_risk(positives, unlabelled, prior=0.6, l2=0, n_steps=400)
    losses = [
        np.logaddexp(0, features @ weights[:-1] + weights[-1]).mean()
        for features in (unlabelled, positives)
    ]
    assert losses[0] - 0.6 * losses[1] > -0.05
