"""Encode text as token ids using the vocabulary files of public tokenizers."""

import base64
import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenization regex, and the settings of a pre-tokenizer that applies only this split.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_LEVEL_SETTINGS = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path``, falling back to ``default_name`` in ``TOKENIZER_DIR``. The file is only read on the driver."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def read_pieces(path: Path) -> list[bytes]:
    """Read the tokens from a rank file, which has one base64-encoded token per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in path.read_bytes().splitlines()
        if line
    ]


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Return an encoder that matches ``tokenizers`` for this JSON definition, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids four times as fast.
    """

    @lru_cache(maxsize=1)
    def get_tokenizer() -> Tokenizer:
        return Tokenizer.from_str(definition)

    def encode(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        if any(token in text for token in added_tokens):
            return encode(text)
        try:
            return tiktoken_encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return encode(
                text
            )  # tiktoken's regex engine fails on a run of a million spaces.

    config = json.loads(definition)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    tiktoken_encoding = _to_tiktoken_encoding(config)
    return encode if tiktoken_encoding is None else encode_with_tiktoken


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE tokenizer whose ids increase in merge order. Return None for any other tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or not BYTE_LEVEL_SETTINGS.items() <= pre_tokenizer.items()
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if not np.all(np.diff([model["vocab"][token] for token in merged_tokens]) > 0):
        return None
    # The vocabulary maps printable, non-space Latin-1 bytes to themselves, and the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "byte_level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
