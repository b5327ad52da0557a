"""Positional index for matching licence templates against batches of texts.

For each of a template's rarest words, the index stores a posting: the template and the word's position
in it. An occurrence of that word in a text implies a start offset for the template. Candidates are
anchored on the rarest word of the first key phrase. If enough postings imply roughly the same start
offset as the anchor, the key phrases are verified word for word.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stardelta.llm.support.arrays import HashIndex
from stardelta.llm.support.words import PUNCTUATION_AND_SPACE, Words


@dataclass(frozen=True)
class ScanSettings:
    """Settings that control how closely a text must match a template.

    Attributes:
        n_rare_words: number of postings per template.
        slack: maximum shift of a posting or key phrase, in words, e.g. to allow for an inserted name.
        min_coverage: minimum IDF-weighted fraction of postings that must match near their expected positions.
    """

    n_rare_words: int = 12
    slack: int = 3
    min_coverage: float = 0.4


class Matches(NamedTuple):
    """Matches for one template: text indices (``owners``), word offsets of the first key phrase, and coverage."""

    template: int
    owners: np.ndarray
    starts: np.ndarray
    coverage: np.ndarray


class _IndexedTemplate(NamedTuple):
    """A template's word ids and IDF weights, with the positions of its anchor, postings and key phrases."""

    words: np.ndarray
    idf: np.ndarray
    anchor: int
    postings: np.ndarray
    key_phrases: list[np.ndarray]


def split_words(texts: Sequence[bytes]) -> Words:
    """Tokenise texts into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return Words(texts, PUNCTUATION_AND_SPACE, fold_case=True)


def build_vocabulary(template_texts: Sequence[str]) -> np.ndarray:
    """Return the distinct hashes of all template words in ascending order."""
    return np.unique(split_words([text.encode() for text in template_texts]).hashes)


def parse_template_text(template_text: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a template's word hashes and the word positions of each key phrase."""
    parts = split_words(re.split(rb"\[(.*?)\]", template_text.encode()))
    key_phrases = [
        np.arange(start, end)
        for start, end in zip(parts.bounds[1::2], parts.bounds[2::2])
    ]
    if not key_phrases or not all(map(len, key_phrases)):
        raise ValueError(
            f"A template needs key phrases in square brackets, got {template_text!r}"
        )
    return parts.hashes, key_phrases


class LicenceIndex:
    """Positional index of licence templates, built from their texts and a mapping of word hash to IDF."""

    def __init__(
        self,
        template_texts: Sequence[str],
        idf: Mapping[int, float],
        settings: ScanSettings,
    ):
        self._settings = settings
        self._vocabulary = HashIndex(build_vocabulary(template_texts))
        self._entries = [self._enter(text, idf) for text in template_texts]

    def search(self, words: Words) -> Iterator[Matches]:
        """Yield all matches in the tokenised texts, grouped by template."""
        positions, vocab_ids = self._vocabulary.find(words.hashes)
        word_ids = np.full(len(words.hashes), -1, np.int32)
        word_ids[positions] = vocab_ids
        for template_id, entry in enumerate(self._entries):
            anchors = positions[vocab_ids == entry.words[entry.anchor]]
            if len(anchors):
                yield Matches(
                    template_id, *self._examine(entry, anchors, word_ids, words.bounds)
                )

    def _enter(
        self, template_text: str, idf_by_hash: Mapping[int, float]
    ) -> _IndexedTemplate:
        """Index one template. The anchor comes from a key phrase, so looking it up cannot miss a valid match."""
        hashes, key_phrases = parse_template_text(template_text)
        idf = np.array([idf_by_hash[word_hash] for word_hash in hashes.tolist()])
        anchor = key_phrases[0][np.argmax(idf[key_phrases[0]])]
        postings = np.argsort(-idf, kind="stable")[: self._settings.n_rare_words]
        return _IndexedTemplate(
            self._vocabulary.find(hashes)[1], idf, anchor, postings, key_phrases
        )

    def _examine(
        self,
        entry: _IndexedTemplate,
        anchors: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple:
        text_indices = np.searchsorted(offsets, anchors, side="right") - 1
        template_starts = anchors - entry.anchor
        text_starts = offsets[text_indices]
        text_ends = offsets[text_indices + 1]

        def match_phrase(phrase: Sequence[int], slack: int) -> np.ndarray:
            """Return, for each anchor, whether the phrase occurs within ``slack`` words of its expected position."""
            found = np.zeros(len(anchors), bool)
            for shift in range(-slack, slack + 1):
                is_match = (template_starts + shift + phrase[0] >= text_starts) & (
                    template_starts + shift + phrase[-1] < text_ends
                )
                for position in phrase:
                    is_match &= (
                        word_ids.take(template_starts + shift + position, mode="clip")
                        == entry.words[position]
                    )
                found |= is_match
            return found

        slack = self._settings.slack
        weights = entry.idf[entry.postings]
        matched_idf = sum(
            weight * match_phrase([position], slack)
            for position, weight in zip(entry.postings, weights)
        )
        coverage = np.round(matched_idf / weights.sum(), 9)
        first_phrase, *other_phrases = entry.key_phrases
        verified = (coverage >= self._settings.min_coverage) & match_phrase(
            first_phrase, 0
        )
        for phrase in other_phrases:
            verified &= match_phrase(phrase, slack)
        return (
            text_indices[verified],
            (template_starts + first_phrase[0] - text_starts)[verified],
            coverage[verified],
        )
