"""Tests for word hashing, hash lookups and connected components."""

from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stardelta.llm.dedup.components import find_connected_components
from stardelta.llm.support.arrays import HashIndex, mix64
from stardelta.llm.support.words import Words
from stardelta.operators.sized import SizedFrame
from tests.llm import brute_force
from tests.support.compare import rows_of


@given(st.lists(st.text("aA\x00é  \n", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts], fold_case=True)
    expected = [brute_force.extract_words(text, fold_case=True) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = [b"x" * offset + b"y" + b"x" * (99 - offset) for offset in range(100)]
    assert len(set(Words(variants).hashes)) == 100


def test_hash_index_finds_known_hashes_and_returns_no_matches_when_empty():
    hashes = mix64(np.arange(100_000, dtype=np.uint64))
    query_positions, index_positions = HashIndex(hashes[[70_000, 5, 99_999]]).find(
        hashes
    )
    assert (query_positions.tolist(), index_positions.tolist()) == (
        [5, 70_000, 99_999],
        [1, 0, 2],
    )
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])


def test_finds_chain_and_star_components_spanning_many_tiles(tight_spark):
    chain = Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(401, 700)),
        (700, 701),
    ]
    labels = dict(
        rows_of(
            find_connected_components(
                SizedFrame.store(tight_spark.createDataFrame(edges, "a long, b long"))
            ).rows
        )
    )
    components = [
        {other for other in labels if labels[other] == labels[node]}
        for node in range(702)
    ]
    assert components == brute_force.connected_components(702, edges)
