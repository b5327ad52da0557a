"""Tests for transducer-based token counting, using the tokenizers library as the reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stardelta.llm import models
from stardelta.llm.tokens.characters import settled_characters
from stardelta.llm.tokens.counting import count_tokens_per_text
from stardelta.llm.tokens.transducer import Transducer, count_emitted_tokens
from stardelta.llm.tokens.vocabularies import (
    read_word_end_vocabulary,
    resolve_tokenizer_path,
)
from stardelta.llm.tokens.word_end_machine import (
    N_SYMBOLS,
    WordEndMachine,
    character_kinds,
)
from tests.llm.corpora import (
    edge_case_text_strategy,
    create_documents_df,
    texts_covering_unicode,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def expected():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(models.WORD_BPE_FILE))
    )
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def compiled() -> tuple[WordEndMachine, Transducer]:
    vocabulary = read_word_end_vocabulary(resolve_tokenizer_path(models.WORD_BPE_FILE))
    machine = WordEndMachine(vocabulary, character_kinds(), settled_characters())
    return machine, Transducer(machine.start, machine.step, N_SYMBOLS)


def counts(compiled: tuple, texts: list[str]) -> list[int]:
    return count_tokens_per_text(*compiled, [text.encode() for text in texts]).tolist()


@settings(deadline=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=5))
def test_counts_match_reference_for_contractions_accents_and_special_tokens(
    compiled, expected, texts
):
    assert counts(compiled, texts) == list(map(expected, texts))


def test_counts_match_reference_for_concatenated_random_tokens(compiled, expected):
    rng = Random(6)
    vocabulary = read_word_end_vocabulary(resolve_tokenizer_path(models.WORD_BPE_FILE))
    tokens = [*vocabulary.inner, *vocabulary.final]
    texts = [
        b"".join(rng.choices(tokens, k=4)).decode(errors="ignore") for _ in range(1_500)
    ]
    assert counts(compiled, texts) == list(map(expected, texts))


def test_counts_match_reference_across_unicode_versions(compiled, expected):
    # The accent composes with the "e" only if the character between them is a known mark of a lower combining class.
    texts = texts_covering_unicode("e{}\u0301s ")
    assert counts(compiled, texts) == list(map(expected, texts))


def test_counts_are_unchanged_after_transition_table_reset(compiled, expected):
    texts = [generate_text(Random(7), 300), "xabc" + "abc" * 500, "=" * 999]
    counts_before_reset = counts(compiled, texts)
    compiled[1].trim(max_states=1)
    assert compiled[1].n_states == 1
    assert counts(compiled, texts) == counts_before_reset == list(map(expected, texts))


def test_state_maps_compose_for_non_synchronising_transducer():
    carry_transducer = Transducer(
        0,
        lambda state, digit: ((state + digit) % 7, (state + digit) // 7),
        n_symbols=10,
    )
    chunks = np.random.default_rng(0).integers(0, 10, (50, 32))
    offsets = np.array([0, 1, 38, 50])
    expected_totals = [
        chunks[start:end].sum() // 7 for start, end in zip(offsets, offsets[1:])
    ]
    assert (
        count_emitted_tokens(carry_transducer, chunks, offsets).tolist()
        == expected_totals
    )


def test_count_documents_is_independent_of_section_size_and_handles_empty_input(
    spark, expected
):
    counter = models.load_token_counter(spark)
    rows = [*edge_case_rows(), *[(100, generate_text(Random(8), 30_000))] * 2]
    expected_rows = [
        (doc_id, len((text or "").encode()), expected(text)) for doc_id, text in rows
    ]
    for section_bytes in (20, 10**6):
        assert_same_rows(
            counter.count_documents(create_documents_df(spark, rows), section_bytes),
            expected_rows,
        )
    assert counter.count_documents(create_documents_df(spark, [])).count() == 0


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        read_word_end_vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))
