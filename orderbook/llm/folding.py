"""Normalise text that uses homoglyphs, leetspeak or invisible characters to evade word filters."""

import re
import sys
import unicodedata
from functools import cache

import numpy as np

# Lower-case Cyrillic, Greek and phonetic letters that resemble a Latin letter in lower or upper case.
# "1" may stand for "i" or "l", so those two letters are folded together.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіӏιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak digits and symbols, mapped to the letters they represent.
SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")
SUBSTITUTES = re.compile("[0-9@$!]+")

SPACE, DROPPED = ord(" "), 0


def fold(text: str) -> str:
    """Normalise text to plain lower-case words, each with a single space before and after it.

    Invisible characters and leftover combining marks are removed. Accents are preserved because they
    distinguish words in most languages.
    """
    decoded = SUBSTITUTES.sub(
        _decode_leetspeak, f" {unicodedata.normalize('NFKC', text)} "
    )
    code_points = _build_folding_table()[
        np.frombuffer(decoded.encode("utf-32-le"), "<u4")
    ]
    code_points = code_points[code_points != DROPPED]
    is_repeated_space = np.concatenate(
        [[False], (code_points[1:] == SPACE) & (code_points[:-1] == SPACE)]
    )
    return code_points[~is_repeated_space].tobytes().decode("utf-32-le")


def _decode_leetspeak(run: re.Match) -> str:
    """Convert digits and symbols to letters only within a word, leaving numbers and punctuation unchanged."""
    symbols = run[0]
    follows_letter = run.string[run.start() - 1].isalpha()
    precedes_letter = run.string[run.end()].isalpha()
    if "!" in symbols:
        in_word = follows_letter and precedes_letter and symbols.count("!") == 1
    else:
        in_word = precedes_letter or (
            follows_letter and symbols.isdigit() and len(symbols) <= 3
        )
    return symbols.translate(SUBSTITUTIONS) if in_word else symbols


@cache
def _build_folding_table() -> np.ndarray:
    to_latin = {
        homoglyph: letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }

    def fold_code_point(code_point: int) -> int:
        category = unicodedata.category(chr(code_point))
        if category == "Cf" or 0x300 <= code_point < 0x370:
            return DROPPED
        if category[0] not in "LMN":
            return SPACE
        lower = chr(code_point).lower()[0]
        return ord(to_latin.get(lower, lower))

    return np.fromiter(map(fold_code_point, range(sys.maxunicode + 1)), "<u4")
