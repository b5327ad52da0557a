"""Unicode lookup tables that match the behaviour of the tokenizer libraries.

Python, the regex package and each tokenizer library bundle their own Unicode version, and they
disagree on recently added characters. A model's tokens are defined by its library, so these tables,
which have one entry per code point, are built by running every character through that library.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Regex, normalizers

N_CODE_POINTS = sys.maxunicode + 1
SURROGATES = slice(0xD800, 0xE000)
# This code point is guaranteed to stay unassigned in every Unicode version.
NONCHARACTER = 0xFFFF


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of code points to a string."""
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def all_characters() -> str:
    """Return every character that UTF-8 can encode, in code point order."""
    return from_code_points(np.delete(np.arange(N_CODE_POINTS), SURROGATES))


@cache
def assigned_in_tiktoken() -> np.ndarray:
    """Return a mask of the code points that tiktoken's split patterns treat as assigned."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "assigned", pat_str=r"\P{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return _build_lookup_table(
        bytes(encoding.encode_ordinary(all_characters())).decode()
    )


def char_class_mask(character_class: str) -> np.ndarray:
    r"""Return a mask of the code points that match a class such as ``\p{L}`` in tokenizer JSON patterns."""
    return _build_lookup_table(
        normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
            all_characters()
        )
    )


@cache
def settled_characters() -> np.ndarray:
    """Return a mask of code points with version-independent NFC and lowercasing: Unicode 3.2 plus later pictographs."""
    legacy_category = unicodedata.ucd_3_2_0.category
    current_category = unicodedata.category
    return _build_lookup_table(
        "".join(
            char
            for char in all_characters()
            if legacy_category(char) != "Cn" or current_category(char) == "So"
        )
    )


def normalise_and_lowercase(text: str, is_stable: np.ndarray) -> str:
    """Apply NFC and per-character lowercasing, using Python's much faster implementation where it is safe."""
    if text.isascii() or is_stable[to_code_points(text)].all():
        # Replace capital sigma first, since str.lower() would turn it into final sigma at the end of a word.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str(text)


def _build_lookup_table(chars: str) -> np.ndarray:
    table = np.zeros(N_CODE_POINTS, bool)
    table[to_code_points(chars)] = True
    return table
