"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations


def extract_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", fold_case: bool = False
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if fold_case else text or ""
    )


def extract_shingles(text: str | None, size: int) -> frozenset[tuple]:
    words = extract_words(text, fold_case=True)
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def similar_pairs(sets: Sequence[frozenset], threshold: float) -> list[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= min_jaccard * len(a | b)
    ]


def connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in connected_components(len(ids), edges)
    ]


def text_counts(text: str | None) -> tuple[int, ...]:
    """Return the counts of words, characters in words, symbols, duplicate lines, repeated words and non-blank lines."""
    words = extract_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    n_symbols = len(extract_words(text, "[#*$%&|<>]"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )
