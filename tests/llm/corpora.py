"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from itertools import batched
from random import Random

import regex
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stardelta.llm.tokens.characters import all_characters

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "ble",
    "tion",
    "ü",
    "é",
    "ly",
    "st",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "it's we'll they're I'D 'l 'r 've ''s !'t 'rx'",
    "東京の夜 ΟΔΟΣ İstanbul Straße é 😀👍🏽 no break wide　space \x1c\x85\x00 ½ ٣",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "1234567890 3.14 #*$%&|<> a_b-c",
    "same line\nsame line\n\n  \nsame line\r\nother\n\n\nend  ",
    "a" * 3_001,
    "ab " * 2_000,
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rank",
        "count",
        "counts",
        "tile",
        "scope",
        "document",
        "outline",
        "component",
        "digest",
    ),
    *(
        "score",
        "kept",
        "style",
        "toxic",
        "quality",
        "report",
        "n_words",
        "n_tokens",
        "total",
        "bucket",
        "text_hash",
    ),
)

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [*"aelrstv'' \n\n1.!É東Σ́", "'ll", "'re", "the", "  ", "<|endoftext|>"]
    ),
    max_size=60,
).map("".join)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate random pseudo-words separated by spaces, punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def texts_covering_unicode(template: str) -> list[str]:
    """Format ``template`` with every assigned, non-private-use character and batch the results into texts."""
    characters = regex.findall(r"[^\p{Cn}\p{Co}]", all_characters())
    return ["".join(map(template.format, batch)) for batch in batched(characters, 64)]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``doc_id, text, lang, source`` DataFrame plus ``CONFLICTING_COLUMNS``, padding short rows with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return add_clashing_columns(
        spark.createDataFrame(
            padded_rows, "doc_id long, text string, lang string, source string"
        )
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def edge_case_rows(first_id: int = 0) -> list[tuple]:
    """Return the edge-case texts plus rows with extreme, null and duplicate IDs, including exact duplicate rows."""
    duplicate_rows = [
        (first_id, "an id that is taken"),
        (None, "no id at all"),
        (first_id + 3, EDGE_CASE_TEXTS[3]),
    ] * 2
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (2**63 - 1, "largest id"),
        (-(2**63), "smallest id"),
        *duplicate_rows,
    ]
