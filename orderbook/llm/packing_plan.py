"""Plan which piece lengths to pack into each sequence, using only the length histogram.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021).
Time is quadratic and memory is linear in the sequence capacity. Neither depends on the
size of the corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np

PATTERN_SEARCHES = 30
GRADIENT_STEPS = 100
# A pattern is only worth adding if it reduces the residual of its lengths by more than this.
MIN_GAIN = 0.01


class Recipe(NamedTuple):
    """A packing pattern used for ``repeats`` sequences. ``lengths`` maps piece length to count per sequence."""

    repeats: int
    lengths: Counter


def plan_packing(histogram: np.ndarray) -> list[Recipe]:
    """Return recipes that pack exactly ``histogram[length]`` pieces of each length, from 1 to the capacity."""
    remaining = histogram.copy()
    patterns, fitted = fit_repeats(histogram)
    recipes = []
    for index in np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted >= 0.5)]:
        lengths = Counter(length for length in patterns[index].tolist() if length)
        # The fit may require more pieces than are available.
        repeats = int(
            min(
                fitted[index] + 0.5,
                *(remaining[length] // count for length, count in lengths.items()),
            )
        )
        if repeats:
            recipes.append(Recipe(repeats, lengths))
            remaining[list(lengths)] -= repeats * np.array(list(lengths.values()))
    return recipes + best_fit_decreasing(remaining)


def find_candidate_patterns(residual: np.ndarray) -> np.ndarray:
    """For each length, return the pattern containing it with the largest total ``residual``, if above ``MIN_GAIN``.

    A pattern fills a sequence exactly with up to three pieces, and is stored as their zero-padded lengths
    in ascending order. The search is exhaustive, vectorised over patterns with the same shortest piece.
    """
    capacity = len(residual) - 1
    best_gain = np.full(capacity + 1, MIN_GAIN)
    partner = np.full(capacity + 1, -1)
    for shortest in range(capacity // 3 + 1):
        other_lengths = slice(shortest, capacity - 2 * shortest + 1)
        gains = (
            residual[other_lengths] + residual[other_lengths][::-1] + residual[shortest]
        )
        partner[other_lengths][gains > best_gain[other_lengths]] = shortest
        best_gain[other_lengths] = np.maximum(best_gain[other_lengths], gains)
        if gains[best_index := gains.argmax()] > best_gain[shortest]:
            partner[shortest] = shortest + best_index
    length = np.flatnonzero(partner >= 0)
    return np.sort(
        np.column_stack([length, partner[length], capacity - length - partner[length]])
    )


def fit_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their repeat counts, fitted to the histogram by non-negative least squares.

    A dense solution over all patterns rounds badly, so the fit is restricted to a working set.
    Each search adds the best candidate pattern for each length to that set.
    """
    patterns = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    for _ in range(PATTERN_SEARCHES):
        candidates = find_candidate_patterns(
            _compute_residual(patterns, repeats, histogram)
        )
        if not len(candidates):
            break
        patterns, inverse = np.unique(
            np.concatenate([candidates, patterns[repeats > 0]]),
            axis=0,
            return_inverse=True,
        )
        repeats = _run_projected_descent(
            patterns,
            np.bincount(
                inverse[len(candidates) :], repeats[repeats > 0], len(patterns)
            ),
            histogram,
        )
    return patterns, repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[Recipe]:
    """Put each piece, longest first, into the fullest sequence it fits. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    get_space = itemgetter(0)
    bins = [(capacity, Recipe(int(histogram.sum()), Counter()))]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            space = get_space(bins[bisect_left(bins, length, key=get_space)])
            _, (repeats, lengths) = bins.pop(
                bisect_right(bins, space, key=get_space) - 1
            )
            per_bin = min(space // length, remaining)
            n_bins = min(repeats, remaining // per_bin)
            insort(
                bins,
                (
                    space - per_bin * length,
                    Recipe(n_bins, lengths + Counter({length: per_bin})),
                ),
                key=get_space,
            )
            if n_bins < repeats:
                insort(bins, (space, Recipe(repeats - n_bins, lengths)), key=get_space)
            remaining -= n_bins * per_bin
    return [recipe for space, recipe in bins if space < capacity]


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
    )
    residual[0] = 0
    return residual


def _run_projected_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum. A pattern's step shrinks as more patterns share its lengths."""
    step = -1 / _compute_residual(
        patterns, np.ones(len(patterns)), np.zeros(len(histogram))
    )[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(GRADIENT_STEPS):
        updated = np.maximum(
            lookahead
            + step
            * _compute_residual(patterns, lookahead, histogram)[patterns.T].sum(axis=0),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats
