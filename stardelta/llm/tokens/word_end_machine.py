"""A BPE tokenizer with an end-of-word suffix, expressed as a deterministic token-counting transducer.

Two state machines run in lockstep. The pre-tokenizer follows the tokenizer's pattern: contractions, runs
of letters, single digits and runs of other symbols. The merger does not need to buffer a whole word,
because a token sequence is a valid BPE encoding if and only if every adjacent pair is one.
It keeps one hypothesis for each possible start of the current token. No hypothesis is longer than
the longest token, so the number of states is finite.
"""

from functools import cache

import numpy as np
import regex

from stardelta.llm.tokens.characters import (
    N_CODE_POINTS,
    char_class_mask,
    normalise_and_lowercase,
    to_code_points,
)
from stardelta.llm.tokens.merges import TokenPairValidator
from stardelta.llm.tokens.vocabularies import WordEndVocabulary

# An input symbol is encoded as kind * 256 + byte. A character's leading byte carries the character's kind.
OTHER, LETTER, NUMBER, SPACE, CONTINUATION, SPECIAL = range(6)
KIND_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
N_SYMBOLS = 256 * (SPECIAL + 1)
# This byte never occurs in UTF-8, so it is a safe placeholder for a special token.
SPECIAL_BYTE = b"\xff"
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# (prefix of the current token, previous token id, number of completed tokens not yet counted)
Hypothesis = tuple[bytes, int | None, int]
# (kind of the current word, its hypotheses ordered longest first, bytes buffered as a possible contraction)
State = tuple[int, tuple[Hypothesis, ...], bytes]


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character kind."""
    kinds = np.full(N_CODE_POINTS, OTHER, np.uint8)
    for kind, character_class in KIND_CLASSES.items():
        kinds[char_class_mask(character_class)] = kind
    return kinds


class WordEndMachine:
    """The transition function for a vocabulary. A space resets any state to the start state."""

    start: State = SPACE, (), b""

    def __init__(
        self, vocabulary: WordEndVocabulary, kinds: np.ndarray, is_stable: np.ndarray
    ):
        self._inner = vocabulary.inner
        self._final = vocabulary.final
        self._prefixes = {
            token[:end]
            for token in (*self._inner, *self._final)
            for end in range(1, len(token) + 1)
        }
        self._neighbours = TokenPairValidator(vocabulary.ranks, vocabulary.products)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._kinds, self._is_settled = kinds, is_stable
        byte_kinds = np.concatenate(
            [kinds[:0x80], np.full(0x7F, CONTINUATION), [SPECIAL]]
        )
        self._byte_symbols = (byte_kinds * 256 + np.arange(256)).astype(np.int16)

    def normalise(self, text: bytes) -> bytes:
        """Apply NFC and per-character lowercasing, replacing each special token with ``SPECIAL_BYTE``."""
        parts = self._specials.split(text.decode(errors="replace"))
        return SPECIAL_BYTE.join(
            normalise_and_lowercase(part, self._is_settled).encode() for part in parts
        )

    def symbols(self, normalised: bytes) -> np.ndarray:
        """Map each byte to its input symbol."""
        data = np.frombuffer(normalised, np.uint8)
        symbols = self._byte_symbols[data]
        code_points = to_code_points(normalised.decode(errors="ignore"))
        lead_indices = np.flatnonzero((data >= 0xC0) & (data != SPECIAL_BYTE[0]))
        symbols[lead_indices] = (
            self._kinds[code_points[code_points >= 0x80]].astype(np.int16) * 256
            + data[lead_indices]
        )
        return symbols

    def step(self, state: State, symbol: int) -> tuple[State, int]:
        """Consume a symbol and return the next state and the number of newly confirmed tokens."""
        (word_kind, hypotheses, buffered), kind, byte = (
            state,
            symbol // 256,
            bytes([symbol % 256]),
        )
        if buffered:
            return self._step_held(buffered, symbol)
        if kind == CONTINUATION or (kind == word_kind and kind in (LETTER, OTHER)):
            return (
                self._extend(word_kind, hypotheses, byte) if hypotheses else (state, 0)
            )
        n_tokens = self._last_token(hypotheses, self._final)[1] if hypotheses else 0
        if kind in (SPACE, SPECIAL):
            return self.start, n_tokens + (kind == SPECIAL)
        return (
            (OTHER, (), byte) if byte == b"'" else self._begin(kind, byte)
        ), n_tokens

    def _step_held(self, buffered: bytes, symbol: int) -> tuple[State, int]:
        candidate = buffered + bytes([symbol % 256])
        if candidate in CONTRACTIONS:
            replay = [
                *(CONTINUATION * 256 + byte for byte in candidate[1:]),
                SPACE * 256,
            ]
        elif any(contraction.startswith(candidate) for contraction in CONTRACTIONS):
            return (OTHER, (), candidate), 0
        else:
            replay = [*(LETTER * 256 + byte for byte in buffered[1:]), symbol]
        state, total = self._begin(OTHER, b"'"), 0
        for replay_symbol in replay:
            state, n_tokens = self.step(state, replay_symbol)
            total += n_tokens
        return state, total

    @staticmethod
    def _begin(kind: int, byte: bytes) -> State:
        return kind, ((byte, None, 0),), b""

    def _extend(
        self, kind: int, prev_hypotheses: tuple[Hypothesis, ...], byte: bytes
    ) -> tuple[State, int]:
        """Extend hypotheses by a byte, prune invalid prefixes, start a new one, and emit the count common to all."""
        hypotheses = [
            (prefix + byte, prev_id, n)
            for prefix, prev_id, n in prev_hypotheses
            if prefix + byte in self._prefixes
        ]
        hypotheses.append((byte, *self._last_token(prev_hypotheses, self._inner)))
        n_confirmed = min(n for _, _, n in hypotheses)
        next_hypotheses = tuple(
            (prefix, prev_id if i else None, n - n_confirmed)
            for i, (prefix, prev_id, n) in enumerate(hypotheses)
        )
        return (kind, next_hypotheses, b""), n_confirmed

    def _last_token(
        self, hypotheses: tuple[Hypothesis, ...], token_ids: dict[bytes, int]
    ) -> tuple[int, int]:
        """Return the last token id and the number of uncounted tokens, assuming a token ends here.

        Exactly one hypothesis is valid, so the longest needs no check and no previous token, which merges many states.
        """
        for prefix, prev_id, n_tokens in hypotheses[1:]:
            if prefix in token_ids and self._neighbours.stay_apart(
                prev_id, token_ids[prefix]
            ):
                return token_ids[prefix], n_tokens + 1
        prefix, _, n_tokens = hypotheses[0]
        return token_ids[prefix], n_tokens + 1
