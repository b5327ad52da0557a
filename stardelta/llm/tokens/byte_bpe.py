"""Byte-level BPE: encode text to token ids using overlapping chunks, and decode ids back to bytes.

Each text is split into overlapping chunks that are pre-tokenized independently across the cluster.
A chunk may start in the middle of a pre-token, but adjacent chunks split identically from their
first shared boundary onwards, so they are aligned there. The pre-tokens between two alignment
points are then BPE-encoded. A text that fits in one chunk needs no alignment and no shuffle.
"""

from array import array
from collections.abc import Iterable
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    lead,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stardelta.llm.support.arrays import lengths_to_offsets, to_list_array
from stardelta.llm.support.kernels import map_texts, cache_per_worker
from stardelta.llm.support.rows import split_by_size
from stardelta.llm.tokens.characters import (
    NONCHARACTER,
    assigned_in_tiktoken,
    from_code_points,
    to_code_points,
)
from stardelta.llm.tokens.vocabularies import read_ranks
from stardelta.operators.relational import shuffle_partition_count
from stardelta.sources.scratch import store, store_with_metrics

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A chunk's last boundaries can depend on the text that follows, e.g. "'" and "l" become "'ll" with another "l".
N_UNSTABLE_BOUNDARIES = 2
OVERLAP_GROWTH_FACTOR = 8
MAX_CACHED_PIECES, MAX_CACHED_CHARS = 200_000, 32


class ByteBpe:
    """Tokenizer loaded from a rank file. The pattern must match every character and must not use lookbehind."""

    def __init__(
        self, spark: SparkSession, ranks_path: Path | str, pattern: str = SPLIT_PATTERN
    ):
        ranks = read_ranks(ranks_path)
        self._splitter = cache_per_worker(
            spark, PreTokenizer, pattern, assigned_in_tiktoken()
        )
        self._encoder = cache_per_worker(spark, PreTokenEncoder, ranks)
        self._spellings = cache_per_worker(spark, _spellings, ranks)

    def encode(
        self, docs: DataFrame, chunk_chars: int = 32_768, overlap: int = 512
    ) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each ``doc_id, text`` row, matching unchunked tokenization.

        Chunk size and overlap affect only the query plan, not the ids. Special tokens are not recognised.
        Null or empty text yields no ids, and invalid UTF-8 is decoded as U+FFFD.
        """
        if not 0 < overlap < chunk_chars:
            raise ValueError(
                f"The overlap must be positive and shorter than a chunk, got {overlap} of {chunk_chars}"
            )
        splitter, encoder = self._splitter, self._encoder

        def encode_unchunked(texts: list[bytes]) -> pa.Array:
            return encoder().encode(map(splitter().split, texts))

        short_docs, long_docs = split_by_size(docs, chunk_chars + overlap)
        encoded = short_docs.select(
            "doc_id",
            map_texts(encode_unchunked, "array<int>", "text").alias("token_ids"),
        )
        return (
            encoded.unionByName(self._encode_long(long_docs.rows, chunk_chars, overlap))
            if long_docs.n_rows
            else encoded
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to raw bytes. A partial token sequence may end in the middle of a character.

        Returns null if the array is null, or contains a null or an out-of-vocabulary id.
        """
        token_bytes = self._spellings

        @arrow_udf("binary")
        def concatenate(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten()
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes()))),
                ids,
                None,
            )
            tokens = to_list_array(
                token_bytes().take(valid_ids),
                lengths_to_offsets(id_lists.value_lengths().fill_null(0)),
            )
            return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)

        return concatenate(token_ids)

    def _encode_long(
        self, docs: DataFrame, chunk_chars: int, overlap: int
    ) -> DataFrame:
        """Encode in chunks. If a pre-token spanning the overlap prevents alignment, retry with larger sizes."""
        chunks = store(
            self._pre_tokenise(_split_into_chunks(docs, chunk_chars, overlap))
        )
        alignments, metrics = store_with_metrics(
            _align_chunks(chunks, chunk_chars, overlap), n_torn=count_if("is_torn")
        )
        encoded = self._encode_pieces(
            chunks.join(alignments.where(~col("is_torn")), ["row", "chunk"])
        )
        if not metrics["n_torn"]:
            return encoded
        unaligned = docs.join(alignments.where("is_torn"), "row", "left_semi")
        return encoded.unionByName(
            self._encode_long(
                unaligned,
                chunk_chars * OVERLAP_GROWTH_FACTOR,
                overlap * OVERLAP_GROWTH_FACTOR,
            )
        )

    def _pre_tokenise(self, chunks: DataFrame) -> DataFrame:
        splitter = self._splitter

        def find_boundaries(texts: list[bytes]) -> list[list[int]]:
            return [
                list(accumulate(map(len, splitter().split(text)), initial=0))
                for text in texts
            ]

        return chunks.withColumn(
            "boundaries", map_texts(find_boundaries, "array<int>", "text")
        )

    def _encode_pieces(self, chunks: DataFrame) -> DataFrame:
        encoder = self._encoder

        def encode_spans(texts: list[bytes], boundaries: list[list[int]]) -> pa.Array:
            text_spans = zip(map(_decode_utf8, texts), map(pairwise, boundaries))
            return encoder().encode(
                [text[start:end] for start, end in spans] for text, spans in text_spans
            )

        aligned_boundaries = F.filter(
            "boundaries", lambda pos: pos.between(col("start"), coalesce("end", pos))
        )
        ids = map_texts(encode_spans, "array<int>", "text", aligned_boundaries)
        parts = chunks.select(
            "row", "doc_id", struct("chunk", ids.alias("ids")).alias("part")
        )
        ordered_ids = flatten(sort_array(collect_list("part"))["ids"])
        return (
            parts.groupBy("row", "doc_id")
            .agg(ordered_ids.alias("token_ids"))
            .drop("row")
        )


class PreTokenizer:
    """Splits text into pre-tokens. Unassigned code points are treated as neither letters nor digits."""

    def __init__(self, pattern: str, is_assigned: np.ndarray):
        self._pattern = regex.compile(pattern)
        self._is_assigned = is_assigned

    def split(self, utf8_text: bytes) -> list[str]:
        """Return the pre-tokens matched by the pattern."""
        text = _decode_utf8(utf8_text)
        code_points = to_code_points(text)
        if text.isascii() or self._is_assigned[code_points].all():
            return self._pattern.findall(text, concurrent=False)
        masked = from_code_points(
            np.where(self._is_assigned[code_points], code_points, NONCHARACTER)
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked, concurrent=False)
        ]


class PreTokenEncoder:
    """Applies BPE merges to pre-tokens, keeping the packed ids of short ones in a bounded cache."""

    def __init__(self, ranks: dict[bytes, int]):
        # A match-all pattern disables splitting, so tiktoken only applies BPE merges to the given pre-token.
        self._merger = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[list[str]]) -> pa.Array:
        """Return the token ids of each pre-tokenized text."""
        get_cached, merge = self._known.get, self._merge
        packed = (
            b"".join([get_cached(piece) or merge(piece) for piece in pieces])
            for pieces in texts
        )
        ids = [np.frombuffer(buffer, np.intc) for buffer in packed]
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
        )

    def _merge(self, piece: str) -> bytes:
        packed = array("i", self._merger.encode_ordinary(piece)).tobytes()
        if len(self._known) >= MAX_CACHED_PIECES:
            self._known.clear()
        if len(piece) <= MAX_CACHED_CHARS:
            self._known[piece] = packed
        return packed


def _split_into_chunks(docs: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split documents into numbered, overlapping chunks and repartition them across the cluster."""

    def split_text(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap, 1), chunk_chars)
        return [text[start : start + chunk_chars + overlap] for start in starts]

    chunks = map_texts(
        lambda batch: [split_text(_decode_utf8(text)) for text in batch],
        "array<string>",
        "text",
    )
    numbered = docs.select("row", "doc_id", posexplode(chunks).alias("chunk", "text"))
    return numbered.repartition(
        shuffle_partition_count(docs.sparkSession), "row", "chunk"
    )


def _align_chunks(chunks: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Find each chunk's aligned ``start`` and ``end`` (null for the last); ``is_torn`` flags unaligned documents."""
    stable_boundaries = F.slice(
        "boundaries", 1, size("boundaries") - N_UNSTABLE_BOUNDARIES
    )
    tail = transform(
        F.filter(stable_boundaries, lambda pos: pos >= chunk_chars),
        lambda pos: pos - chunk_chars,
    )
    head = F.filter("boundaries", lambda pos: pos <= overlap)
    overlaps = chunks.select("row", "chunk", head.alias("head"), tail.alias("tail"))

    doc_window = Window.partitionBy("row")
    first_shared = array_min(
        array_intersect("head", lag("tail").over(doc_window.orderBy("chunk")))
    )
    starts = overlaps.select(
        "row",
        "chunk",
        when(col("chunk") == 0, 0).otherwise(first_shared).alias("start"),
    )
    end = lead("start").over(doc_window.orderBy("chunk")) + chunk_chars
    return starts.withColumns(
        {"end": end, "is_torn": bool_or(col("start").isNull()).over(doc_window)}
    )


def _spellings(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
