"""Count tokens exactly without materialising them, using a tokenizer compiled to a finite-state transducer."""

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, posexplode

from stardelta.llm.support.arrays import lengths_to_offsets
from stardelta.llm.support.kernels import (
    SUB_BATCH_BYTES,
    map_texts,
    cache_per_worker,
    encode_utf8,
)
from stardelta.llm.support.rows import split_by_size
from stardelta.llm.tokens.characters import settled_characters
from stardelta.llm.tokens.transducer import (
    CHUNK_SYMBOLS,
    Transducer,
    count_emitted_tokens,
)
from stardelta.llm.tokens.vocabularies import (
    WordEndVocabulary,
    read_word_end_vocabulary,
)
from stardelta.llm.tokens.word_end_machine import (
    N_SYMBOLS,
    WordEndMachine,
    character_kinds,
)
from stardelta.operators.relational import shuffle_partition_count


class TokenCounter:
    """Counts tokens according to a tokenizer JSON file, without adding BOS or EOS tokens.

    A special token in the text counts as one token. Null or empty text has zero tokens, and
    invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: Path | str):
        vocabulary = read_word_end_vocabulary(tokenizer_path)
        self._compiled = cache_per_worker(
            spark, _compile, character_kinds(), settled_characters(), *vocabulary
        )

    def count(self, text: Column | str = "text") -> Column:
        """Return a column of token counts. Each text is counted entirely in the task that reads it."""
        compiled = self._compiled
        return map_texts(
            lambda texts: count_tokens_per_text(*compiled(), texts), "long", text
        )

    def count_documents(
        self, docs: DataFrame, section_bytes: int = 65_536
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each ``doc_id, text`` row.

        Long texts are split into space-terminated sections and repartitioned across the cluster. A space
        resets the transducer to its start state, so the section counts can be summed.
        """
        short_docs, long_docs = split_by_size(docs, section_bytes)
        size_cols = octet_length(encode_utf8("text")).cast("long").alias(
            "n_bytes"
        ), self.count().alias("n_tokens")
        short_counts = short_docs.select("doc_id", *size_cols)
        if not long_docs.n_rows:
            return short_counts
        sections_col = map_texts(
            lambda texts: [_split_into_sections(text, section_bytes) for text in texts],
            "array<binary>",
            "text",
        )
        sections = long_docs.rows.select(
            "row", "doc_id", posexplode(sections_col).alias("section", "text")
        )
        sections = sections.repartition(
            shuffle_partition_count(docs.sparkSession), "row", "section"
        )
        sums = (F.sum(name).alias(name) for name in ("n_bytes", "n_tokens"))
        long_counts = (
            sections.select("row", "doc_id", *size_cols)
            .groupBy("row", "doc_id")
            .agg(*sums)
        )
        return short_counts.unionByName(long_counts.drop("row"))


def count_tokens_per_text(
    machine: WordEndMachine, transducer: Transducer, texts: list[bytes]
) -> np.ndarray:
    """Count the tokens in each text. Very large texts are processed in sections to bound memory and state count."""
    sections_by_text = [_split_into_sections(text, SUB_BATCH_BYTES) for text in texts]
    counts = _run(machine, transducer, [sections[0] for sections in sections_by_text])
    return counts + [
        sum(_run(machine, transducer, [section])[0] for section in sections[1:])
        for sections in sections_by_text
    ]


def _run(
    machine: WordEndMachine, transducer: Transducer, texts: list[bytes]
) -> np.ndarray:
    """Count tokens after padding each text with spaces to terminate its last word and fill its last chunk."""
    padded = [
        text + b" " * (CHUNK_SYMBOLS - len(text) % CHUNK_SYMBOLS)
        for text in map(machine.normalise, texts)
    ]
    chunks = machine.symbols(b"".join(padded)).reshape(-1, CHUNK_SYMBOLS)
    return count_emitted_tokens(
        transducer,
        chunks,
        lengths_to_offsets([len(text) // CHUNK_SYMBOLS for text in padded]),
    )


def _compile(
    kinds: np.ndarray, is_settled: np.ndarray, *vocabulary
) -> tuple[WordEndMachine, Transducer]:
    machine = WordEndMachine(WordEndVocabulary(*vocabulary), kinds, is_settled)
    return machine, Transducer(machine.start, machine.step, N_SYMBOLS)


def _split_into_sections(text: bytes, section_bytes: int) -> list[bytes]:
    sections, start = [], 0
    while end := text.find(b" ", start + section_bytes) + 1:
        sections.append(text[start:end])
        start = end
    return [*sections, text[start:]]
