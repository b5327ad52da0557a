"""Detect licence notices in a corpus using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The resulting index is only
as large as the templates, so it is broadcast and the second pass needs no shuffle.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from stardelta.llm.filters.licence_index import (
    LicenceIndex,
    ScanSettings,
    parse_template_text,
    split_words,
    build_vocabulary,
)
from stardelta.llm.filters.licence_templates import BASE_TEMPLATES, TEMPLATES, Template
from stardelta.llm.support.arrays import HashIndex, distinct_per_row, to_list_array
from stardelta.llm.support.kernels import map_texts, cache_per_worker

REPORT_SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    base: Sequence[Template] = BASE_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Scan the full text of each ``doc_id, text`` row and return its id with a summary of licence matches.

    ``n_base`` counts matches of the ``base`` phrases. ``first_word`` and ``last_word`` are the zero-based
    word offsets where the first and last of those start, or null if there are none. ``base_labels``
    lists their labels, and ``labels`` adds those of matching ``templates``; both are distinct, sorted
    and comma-separated. ``score`` is the highest coverage of any match. A null or empty text has no
    words, no labels and a score of 0.
    """
    labels = [template.label for template in (*base, *templates)]
    template_texts = [template.wording for template in (*base, *templates)]
    for template_text in template_texts:
        parse_template_text(template_text)
    idf = compute_idf(docs, build_vocabulary(template_texts))
    get_index = cache_per_worker(
        docs.sparkSession, partial(LicenceIndex, settings=settings), template_texts, idf
    )
    n_base = len(base)
    report = map_texts(
        lambda texts: _scan_texts(texts, get_index(), labels, n_base),
        REPORT_SCHEMA,
        "text",
    )
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


def compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, float]:
    """Compute the corpus-wide IDF of each word hash, smoothed to be positive and finite."""
    get_index = cache_per_worker(docs.sparkSession, HashIndex, vocabulary)

    def extract_vocab_ids(texts: list[bytes]) -> pa.Array:
        words = split_words(texts)
        positions, vocab_ids = get_index().find(words.hashes)
        return to_list_array(
            *distinct_per_row(vocab_ids, np.searchsorted(positions, words.bounds))
        )

    doc_words = docs.select(
        explode(map_texts(extract_vocab_ids, "array<int>", "text")).alias("word")
    )
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = docs.count()
    return {
        word_hash: math.log1p((n_docs + 1) / (doc_freqs.get(i, 0) + 1))
        for i, word_hash in enumerate(vocabulary.tolist())
    }


def _scan_texts(
    texts: list[bytes], index: LicenceIndex, labels: Sequence[str], n_base: int
) -> dict:
    """Compute the ``REPORT_SCHEMA`` columns for a batch. The index's first ``n_base`` templates are base phrases."""
    words = split_words(texts)
    n_matches = np.zeros_like(words.counts)
    first_word = words.counts.copy()
    last_word = np.zeros_like(words.counts)
    scores = np.zeros(len(texts))
    matched_templates = [[] for _ in texts]
    for matches in index.search(words):
        np.maximum.at(scores, matches.owners, matches.coverage)
        for text_index in np.unique(matches.owners):
            matched_templates[text_index].append(matches.template)
        if matches.template < n_base:
            np.add.at(n_matches, matches.owners, 1)
            np.minimum.at(first_word, matches.owners, matches.starts)
            np.maximum.at(last_word, matches.owners, matches.starts)

    def format_labels(n_templates: int) -> list[str]:
        return [
            ",".join(sorted({labels[i] for i in template_ids if i < n_templates}))
            for template_ids in matched_templates
        ]

    return {
        "n_words": words.counts,
        "n_base": n_matches,
        "first_word": pa.array(first_word, mask=n_matches == 0),
        "last_word": pa.array(last_word, mask=n_matches == 0),
        "base_labels": format_labels(n_base),
        "labels": format_labels(len(labels)),
        "score": scores,
    }
