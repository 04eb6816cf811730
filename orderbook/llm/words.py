"""Vectorised word tokenisation and hashing for batches of text, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TRANSLATION = _build_translation_table(b"\t\n\v\f\r")
ASCII_PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        buffers = [
            None,
            pa.py_buffer(sizes_to_bounds(self.lengths)),
            pa.py_buffer(self.data[self.data != SPACE]),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its eight-byte chunk hashes, each salted by position."""
        n_chunks = (self.lengths + 7) // 8
        chunk_offsets = 8 * positions_within_runs(n_chunks)
        remaining = (np.repeat(self.lengths, n_chunks) - chunk_offsets).view(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[np.repeat(self.starts, n_chunks) + chunk_offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        prefix_sums = np.cumsum(mix64(chunks + remaining * ODD_MULTIPLIER))
        return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))


def split_words(texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Words:
    """Split non-null texts on the bytes that ``translation`` maps to a space."""
    data, text_bounds = string_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(translation) + b" " * 8, np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = word_boundaries[::2].copy()
    return Words(
        data,
        starts,
        word_boundaries[1::2] - starts,
        np.searchsorted(starts, text_bounds),
    )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the string offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based positions within each run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixer for unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
