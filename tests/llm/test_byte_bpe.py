"""Tests for chunked byte-level BPE encoding and decoding, using unchunked tiktoken output as the reference."""

from random import Random

import pytest
import tiktoken

from stardelta.llm import models
from stardelta.llm.tokens.byte_bpe import SPLIT_PATTERN, ByteBpe
from stardelta.llm.tokens.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    texts_covering_unicode,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, rows_of

BOUNDARY_FRAGMENTS = (
    "'ll",
    "'re",
    "'",
    "l",
    "e",
    " ",
    " ",
    "\n",
    "\n",
    "12",
    "!",
    "東",
    "😀",
)


@pytest.fixture(scope="module")
def tokenizer(spark) -> ByteBpe:
    return models.load_byte_tokenizer(spark)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    ranks = read_ranks(resolve_tokenizer_path(models.BYTE_BPE_FILE))
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 23, "overlap": 16}])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, tokenizer, library, sizes
):
    rng = Random(5)
    texts = ["".join(rng.choices(BOUNDARY_FRAGMENTS, k=70)) for _ in range(400)]
    texts += [generate_text(rng, 12_000), " " * 200 + "x"]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    encoded_df = tokenizer.encode(create_documents_df(spark, rows), **sizes)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids")), expected
    )


def test_encoding_matches_tiktoken_across_unicode_versions(spark, tokenizer, library):
    # The apostrophe begins a contraction only after a letter, a digit or a space.
    texts = texts_covering_unicode("a{}'s1 ")
    rows = list(enumerate([*texts, "".join(texts[::10])]))
    expected = {doc_id: library.encode_ordinary(text) for doc_id, text in rows}
    actual = dict(tokenizer.encode(create_documents_df(spark, rows)).collect())
    assert [
        doc_id for doc_id, token_ids in expected.items() if actual[doc_id] != token_ids
    ] == []


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, tokenizer, library):
    partial_emoji_ids = library.encode_ordinary("😀")[:1]
    token_ids_df = spark.createDataFrame(
        enumerate([partial_emoji_ids, [], None, [5, None], [-1], [10**6]]),
        "id int, ids array<int>",
    )
    decoded = [
        row[1]
        for row in rows_of(
            token_ids_df.coalesce(1).select("id", tokenizer.decode("ids"))
        )
    ]
    assert decoded == [b"\xf0\x9f\x98", b"", None, None, None, None]


def test_invalid_utf8_bytes_are_replaced(spark, tokenizer, library):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    assert rows_of(tokenizer.encode(invalid_utf8_df)) == [
        (1, library.encode_ordinary("a�b"))
    ]


def test_encode_handles_empty_input_and_rejects_oversized_overlap(spark, tokenizer):
    assert tokenizer.encode(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="overlap"):
        tokenizer.encode(create_documents_df(spark, []), chunk_chars=10, overlap=10)
