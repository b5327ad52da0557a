"""Readers for tokenizer files. Files are read once on the driver and then broadcast."""

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Normalizers and pre-tokenizers expected in the JSON file of a tokenizer with an end-of-word suffix.
WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class WordEndVocabulary(NamedTuple):
    """Word-internal and word-final token ids keyed by bytes, plus the BPE merges and special tokens."""

    inner: dict[bytes, int]
    final: dict[bytes, int]
    ranks: dict[tuple[int, int], int]
    products: list[int]
    specials: list[str]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its id per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def read_word_end_vocabulary(path: Path | str) -> WordEndVocabulary:
    """Read the JSON file of a lowercasing, byte-level BPE tokenizer with an end-of-word suffix.

    Raises:
        ValueError: if the file describes any other kind of tokenizer.
    """
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    special_tokens = config["added_tokens"]
    suffix = model.get("end_of_word_suffix")
    if (
        not suffix
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or (config["normalizer"] or {}).get("normalizers") != WORD_END_NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers")
        != WORD_END_PRE_TOKENIZERS
        or any(
            token["normalized"] or token["single_word"] or " " in token["content"]
            for token in special_tokens
        )
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-level BPE tokenizer with word ends"
        )

    ids = model["vocab"]
    byte_decoder = _build_byte_decoder()
    inner, final = {}, {}
    for token_text, token_id in ids.items():
        (final if token_text.endswith(suffix) else inner)[
            bytes(map(byte_decoder.get, token_text.removesuffix(suffix)))
        ] = token_id
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)}
    merged_ids = [ids[left + right] for left, right in pairs]
    return WordEndVocabulary(
        inner, final, ranks, merged_ids, [token["content"] for token in special_tokens]
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes are stored as is, the rest as code points from 256."""
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
