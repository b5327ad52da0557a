"""Tests for licence detection. The notices around the licence names are synthetic."""

from random import Random

import pytest

from stardelta.llm.filters.licence_templates import TEMPLATES, Template
from stardelta.llm.filters.licences import scan_licences
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, rows_of

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def reference_phrase_matches(text: str | None) -> tuple:
    words = brute_force.extract_words(
        text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case=True
    )
    matches = {
        pos: label
        for label, phrase in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    }
    first_pos = min(matches, default=None)
    last_pos = max(matches, default=None)
    return (
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted(set(matches.values()))),
    )


def test_finds_all_base_phrase_matches_within_document_boundaries(spark):
    rng = Random(18)
    fragments = [
        "CC",
        "by",
        "cc_BY",
        "General Public",
        "license",
        "ALL RIGHTS",
        "reserved",
        "byé",
        "all",
    ]
    texts = [
        rng.choice(" \n-").join(rng.choices(fragments, k=rng.randint(1, 9)))
        for _ in range(400)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(
            [*texts, generate_text(rng, 100_000) + " All rights reserved."], 100
        ),
    ]
    result_df = scan_licences(create_documents_df(spark, rows))
    assert_same_rows(
        result_df.drop("labels", "score"),
        [(doc_id, *reference_phrase_matches(text)) for doc_id, text in rows],
    )
    assert result_df.where(
        "labels <> base_labels OR score <> IF(n_base > 0, 1, 0)"
    ).isEmpty()


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    mit_notice = (
        "Permission is hereby granted, free of charge, to any person {} obtaining a copy of this software and\n"
        "# associated documentation files (the 'Software'), to deal in the Software {}"
    )
    expected = {
        mit_notice.format("or company", "without restriction"): "mit",
        mit_notice.format("", "with this restriction"): "",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under the GNU Lesser General Public License (LGPL) version 2.1": "gpl,lgpl-2.1",
        "The GNU General Public License is discussed at some length in version 3 of our guide.": "gpl",
        "Licensed under CC BY-NC-SA 4.0. Released under the MIT License.": "cc-by,cc-by-nc-sa-4.0,mit",
        "Das Auto mit dem License plate": "",
    }
    result_df = scan_licences(create_documents_df(spark, enumerate(expected)))
    assert rows_of(result_df.select("doc_id", "labels")) == list(
        enumerate(expected.values())
    )


def test_every_template_matches_its_own_text(spark):
    result_df = scan_licences(
        create_documents_df(
            spark, enumerate(template.wording for template in TEMPLATES)
        )
    )
    for template, (_, labels, score) in zip(
        TEMPLATES, rows_of(result_df.select("doc_id", "labels", "score")), strict=True
    ):
        assert template.label in labels.split(",") and score == 1


def test_missing_rare_word_lowers_score_more_than_missing_common_word(spark):
    texts = ["common [house terms] gone", "gone [house terms] rare", *["common"] * 100]
    result_df = scan_licences(
        create_documents_df(spark, enumerate(texts)),
        [Template("own", "common [house terms] rare")],
        base=[],
    )
    (_, score_without_rare), (_, score_without_common) = rows_of(
        result_df.where("labels = 'own'").select("doc_id", "score")
    )
    assert score_without_rare < 0.7 and 0.9 < score_without_common < 1


def test_scan_handles_empty_input_and_rejects_template_without_key_phrases(spark):
    assert scan_licences(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(
            create_documents_df(spark, []), [Template("own", "nothing is marked")]
        )
