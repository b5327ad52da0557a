"""Document quality rules with adaptive thresholds per language and source.

No fixed cutoff suits both German prose and a programming forum. Each signal therefore gets a quantile
sketch per language and source, and a document fails if it lies far outside its group's interquartile
range (IQR). Unlike a percentile cutoff, this rejects nothing in a group without outliers. Small groups
fall back to the merged sketches of their language, and then to those of the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stardelta.llm.filters.quantiles import merge, estimate_quantiles, build_sketches
from stardelta.llm.support.kernels import map_texts
from stardelta.llm.support.rows import broadcast_or_skew_join
from stardelta.llm.support.words import WHITESPACE, Words, count_lines
from stardelta.operators.sized import SizedFrame
from stardelta.sources.scratch import store

GROUP_KEYS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 3
# Base rules: shorter or more repetitive texts are rejected regardless of their group's thresholds.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


class Signal(NamedTuple):
    """A quality signal defined as a ratio of two counts. ``min_spread`` is a floor for the IQR, which can be near zero."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    can_be_too_low: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, can_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.08),
)


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds lie ``reach`` IQRs beyond the quartiles; a group needs ``min_docs`` documents to get its own."""

    reach: float = 5.0
    min_docs: int = 50


def evaluate_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Evaluate the quality rules for each ``doc_id, text, lang, source`` row.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers``, which lists the
    signals outside their thresholds. A null language or source forms its own group. A null or empty
    text has zero counts and fails the base rules. Rows are not deduplicated.
    """
    counts_df = store(
        docs.select(
            "doc_id", *GROUP_KEYS, compute_text_counts().alias("counts")
        ).select("doc_id", *GROUP_KEYS, "counts.*")
    )
    evaluated_df = apply_thresholds(
        counts_df, fit_thresholds(sketch_signals(counts_df), settings)
    )
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all columns. Texts are read twice, not materialised."""
    nested_df = docs.select(
        struct("*").alias("document"),
        *GROUP_KEYS,
        compute_text_counts().alias("counts"),
    )
    counts_df = nested_df.select("document", *GROUP_KEYS, "counts.*")
    evaluated_df = apply_thresholds(
        counts_df, fit_thresholds(sketch_signals(counts_df), settings)
    )
    return evaluated_df.where("kept").select("document.*")


def compute_text_counts(text: Column | str = "text") -> Column:
    """Compute a struct of ``COUNT_COLUMNS`` over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points. Blank lines are ignored, and a line is a duplicate if it equals an
    earlier one. A word is repeated if it is part of a word trigram that occurs more than once in the text.
    """
    return map_texts(
        _compute_batch_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS), text
    )


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Sketch each signal per group over documents that pass the base rules. Sketches from several runs can be unioned."""
    values = array(
        *(
            struct(
                lit(signal.name).alias("signal"), _signal_value(signal).alias("value")
            )
            for signal in SIGNALS
        )
    )
    return build_sketches(
        counts_df.select(*GROUP_KEYS, inline(when(~_fails_base_rules(), values))),
        [*GROUP_KEYS, "signal"],
        "value",
    )


def fit_thresholds(
    sketches: DataFrame, settings: RuleSettings = RuleSettings()
) -> SizedFrame:
    """Compute ``limits``, a map from signal to ``low`` and ``high`` thresholds, per sketched ``lang`` and ``source``."""
    sketches = store(sketches)
    rollup_levels = [
        GROUP_KEYS[:depth] for depth in reversed(range(len(GROUP_KEYS) + 1))
    ]
    scoped_sketches = sketches.withColumn(
        "scope", explode(array(*map(_group_join_key, rollup_levels)))
    )
    quartiles = estimate_quantiles(
        merge(scoped_sketches, ["scope", "signal"]),
        ["scope", "signal"],
        {"lower": 0.25, "upper": 0.75},
    )
    reliable_quartiles = quartiles.where(
        (col("n_values") >= settings.min_docs) | (col("scope") == _group_join_key(()))
    )

    min_spreads = create_map(
        *(lit(part) for signal in SIGNALS for part in (signal.name, signal.min_spread))
    )
    margin = settings.reach * greatest(
        col("upper") - col("lower"), min_spreads[col("signal")]
    )
    limit = struct(
        (col("lower") - margin).alias("low"), (col("upper") + margin).alias("high")
    )
    limits_by_signal = map_from_entries(collect_list(struct("signal", limit))).alias(
        "offered"
    )
    scope_limits = SizedFrame.store(
        reliable_quartiles.groupBy("scope").agg(limits_by_signal)
    )

    groups = sketches.select(*GROUP_KEYS).distinct().withColumn("limits", lit(None))
    for keys in rollup_levels:
        groups = broadcast_or_skew_join(
            groups.withColumn("scope", _group_join_key(keys)),
            scope_limits,
            "scope",
            "left",
        )
        groups = groups.select(
            *GROUP_KEYS, coalesce("limits", "offered").alias("limits")
        )
    return SizedFrame.store(groups)


def apply_thresholds(counts_df: DataFrame, thresholds: SizedFrame) -> DataFrame:
    """Add ``base_failed``, ``outliers`` and ``kept``. Only the base rules apply to groups without thresholds."""

    def name_if_outlier(signal: Signal) -> Column:
        limit = col("limits")[signal.name]
        value = _signal_value(signal)
        return when(
            (value > limit["high"]) | ((value < limit["low"]) & signal.can_be_too_low),
            signal.name,
        )

    join_key = _group_join_key(GROUP_KEYS).alias("scope")
    joined_df = broadcast_or_skew_join(
        counts_df.withColumn("scope", join_key),
        thresholds.select(join_key, "limits"),
        "scope",
        "left",
    )
    rule_columns = {
        "base_failed": _fails_base_rules(),
        "outliers": array_compact(array(*map(name_if_outlier, SIGNALS))),
    }
    passes_rules = ~col("base_failed") & (size("outliers") == 0)
    return (
        joined_df.withColumns(rule_columns)
        .withColumn("kept", passes_rules)
        .drop("scope", "limits")
    )


def _group_join_key(keys: Sequence[str]) -> Column:
    """Hash the grouping columns of any rollup level into a fixed-size, null-safe join key."""
    return xxhash64(
        lit(len(keys)),
        *(part for key in keys for part in (col(key).isNull(), col(key))),
    )


def _signal_value(signal: Signal) -> Column:
    return try_divide(signal.numerator, signal.denominator)


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _compute_batch_counts(texts: list[bytes]) -> dict:
    words = Words(texts)
    n_lines, n_dup_lines = zip(*map(count_lines, texts))
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITESPACE + UTF8_CONTINUATIONS)) for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": words.count_repeated(REPEAT_WINDOW),
        "n_lines": n_lines,
    }
