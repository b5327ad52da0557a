"""How a text is written, whatever it says and in whatever language: a few measures between 0 and 1."""

import string

import numpy as np

from stardelta.llm.support.arrays import row_sums, run_starts
from stardelta.llm.support.words import Words, count_lines

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"\"'()-/@+",
    b"#*$%&^~=_",
    b"|<>[]{}\\",
    b"\n",
)
N_STYLE_FEATURES = len(BYTE_CLASSES) + 6
SHORT_WORD_BYTES = 3
# The mean word length and log2 word count at which those two features saturate at 1.
LONG_WORD_BYTES, LOG_MANY_WORDS = 16, 16
N_RAMPS = 10


def extract_style_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``N_STYLE_FEATURES`` values per full text, all zeros for an empty text.

    Ratios are square-root transformed to spread out small values.
    """
    words = Words(texts)
    n_words = np.maximum(words.counts, 1)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_lines, n_dup_lines = np.array([count_lines(text) for text in texts]).T
    ratios = [
        *(
            byte_counts[:, list(byte_class)].sum(axis=1)
            / np.maximum(byte_counts.sum(axis=1), 1)
            for byte_class in BYTE_CLASSES
        ),
        row_sums(words.lengths <= SHORT_WORD_BYTES, words.bounds) / n_words,
        row_sums(~run_starts(words.hashes, words.owners()), words.bounds) / n_words,
        words.count_repeated(3) / n_words,
        n_dup_lines / np.maximum(n_lines, 1),
    ]
    length_features = [
        row_sums(words.lengths, words.bounds) / n_words / LONG_WORD_BYTES,
        np.log2(n_words) / LOG_MANY_WORDS,
    ]
    return np.column_stack([*np.sqrt(ratios), *np.minimum(length_features, 1)]).astype(
        np.float32
    )


def encode_piecewise_linear(features: np.ndarray) -> np.ndarray:
    """Expand each feature into consecutive ramp basis functions, so a linear model can fit a piecewise linear curve."""
    ramps = features[:, :, None] * N_RAMPS - np.arange(N_RAMPS, dtype=np.float32)
    return ramps.clip(0, 1, out=ramps).reshape(
        len(features), N_STYLE_FEATURES * N_RAMPS
    )
