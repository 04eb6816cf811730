"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Two sets that meet the similarity threshold differ in at most ``k`` shingles, where ``k`` depends on
their sizes. The shingle domain is hashed into partitions, and each partition into three parts. Every
subset of two parts gives a signature: a hash of the set's shingles in those parts. One differing
shingle changes two signatures of its partition, and it takes two to change all three. With more than
``k / 2`` partitions, similar sets therefore always share a signature.

Sets in the same size band use the same partitions. A set near the upper bound of its band also gets
signatures for the higher bands that may contain larger matching sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderbook.llm.words import (
    ODD_MULTIPLIER,
    Words,
    sizes_to_bounds,
    mix64,
    positions_within_runs,
    split_words,
)

PARTS = 3
# These band widths minimise the number of signatures at a similarity of 0.8. They do not affect results.
FIRST_BAND_MAX_SIZE = 16
BAND_GROWTH = 1.6
N_BANDS = 64
# Extra partitions above the minimum, as a multiplier and a constant. They let a set skip its most frequent signatures.
SPARE_FACTOR = 1.15
SPARE_PARTITIONS = 3


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A-Z are lower-cased and words are split on ASCII whitespace. A text of fewer than ``shingle_words``
    words is one shingle. A text without words has an empty set and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. The bands cover any text that fits in a row."""
        return (FIRST_BAND_MAX_SIZE * BAND_GROWTH ** np.arange(N_BANDS)).astype(
            np.int64
        )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of the given size."""
        return size * 100 // self.percent

    def max_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two matching sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def gather_shingle_words(
    words: Words, values: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's number of sliding windows, and one array of ``values`` per word position in the window.

    A short text has a single window, padded with zeros.
    """
    values = np.pad(values, (0, shingle_words))
    n_windows = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    window_starts = np.repeat(words.bounds[:-1], n_windows) + positions_within_runs(
        n_windows
    )
    word_counts = np.repeat(words.counts, n_windows)
    return n_windows, (
        values[offset:][window_starts] * (word_counts > offset)
        for offset in range(shingle_words)
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles as a flat array, and the count per text."""
    words = split_words(texts)
    n_windows, word_columns = gather_shingle_words(words, words.hashes(), shingle_words)
    shingles = reduce(lambda acc, word: acc * ODD_MULTIPLIER + word, word_columns)
    position = positions_within_runs(n_windows)
    bounds = sizes_to_bounds(n_windows)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[start:end].sort()
    is_first_occurrence = (position == 0) | (shingles != np.roll(shingles, 1))
    return mix64(shingles[is_first_occurrence]), np.diff(
        sizes_to_bounds(is_first_occurrence)[bounds]
    )


class SignatureBatch(NamedTuple):
    """Signatures for a batch of texts, each in one band. All fields except ``signatures`` have one value per text."""

    text: np.ndarray
    band: np.ndarray
    n_partitions: np.ndarray
    # The number of differences needed to change every signature, minus the number that a match allows.
    surplus: np.ndarray
    # Flat array of ``PARTS * n_partitions`` signatures per text. A signature modulo ``n_partitions`` is its partition.
    signatures: np.ndarray


def compute_signatures(
    texts: pa.Array, similarity: Similarity, bands: range = range(N_BANDS)
) -> Iterator[SignatureBatch]:
    """Yield each text's signatures for its own band, then for higher bands it can match, restricted to ``bands``."""
    shingles, sizes = shingle_sets(texts, similarity.shingle_words)
    max_match_sizes = similarity.largest_partner(sizes)
    first_band, last_band = np.searchsorted(
        similarity.band_tops, [sizes, max_match_sizes]
    )
    for band_offset in range((last_band - first_band).max() + 1):
        band = first_band + band_offset
        mask = (sizes > 0) & (band <= last_band) & np.isin(band, bands)
        band_max = similarity.band_tops[band[mask]]
        n_partitions = (
            (similarity.max_differences(band_max, band_max) * SPARE_FACTOR / 2).astype(
                np.int64
            )
            + 1
            + SPARE_PARTITIONS
        )
        max_diffs = similarity.max_differences(
            sizes[mask], np.minimum(max_match_sizes[mask], band_max)
        )
        signatures = _subset_hashes(
            shingles[np.repeat(mask, sizes)], sizes[mask], n_partitions
        )
        yield SignatureBatch(
            np.flatnonzero(mask),
            band[mask],
            n_partitions,
            2 * n_partitions - max_diffs,
            signatures,
        )


def _subset_hashes(
    shingles: np.ndarray, sizes: np.ndarray, n_partitions: np.ndarray
) -> np.ndarray:
    """For each set and partition, hash every subset that leaves out one part."""
    part_bounds = sizes_to_bounds(PARTS * n_partitions)
    part_index = (shingles >> 1).view(np.int64) % np.repeat(PARTS * n_partitions, sizes)
    part_sums = np.zeros(part_bounds[-1], np.uint64)
    np.add.at(part_sums, np.repeat(part_bounds[:-1], sizes) + part_index, shingles)
    subset_sums = (
        np.repeat(sum(part_sums[part::PARTS] for part in range(PARTS)), PARTS)
        - part_sums
    )

    subset_index = positions_within_runs(PARTS * n_partitions)
    modulus = np.repeat(n_partitions, PARTS * n_partitions)
    hashed = (
        mix64(subset_sums + ((modulus << 32) + subset_index).view(np.uint64)) >> 2
    ).view(np.int64)
    return hashed - hashed % modulus + subset_index // PARTS
