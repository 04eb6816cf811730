"""Build a suffix array over one shard's words and search it for suffixes of benchmark items."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderbook.llm.batches import weighted_slices
from orderbook.llm.words import positions_within_runs

# After this many additional matches, deduplicate to the longest match per (text, item) pair.
MATCH_BATCH_SIZE = 2**18


class ConcatenatedTexts(NamedTuple):
    """The concatenated symbols of several texts, with the index of the text each symbol belongs to."""

    symbols: np.ndarray
    owner: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. Symbols must be below 2**31, and the last unique.

    Uses prefix doubling: each pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    rank = symbols.astype(np.int64)
    suffix_array = np.arange(len(rank))
    tied = np.arange(len(rank))
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 2
    return suffix_array


def search(
    shard: ConcatenatedTexts,
    items: ConcatenatedTexts,
    starts: np.ndarray,
    min_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find matches in the shard for the suffixes of ``items`` at ``starts``, each with its own minimum length.

    Returns a mask of the shard symbols covered by any match, and the longest match per (text, item)
    pair as rows of (shard offset, items offset, length), ordered by text. Ties are broken by the
    earliest position in the text, then in the item.

    All suffixes are searched together. Each symbol narrows a query's range in the suffix array, and
    entries that leave the range match exactly up to that depth. Queries with a common prefix share a
    range that is scanned once, so the cost of repetitive text is not multiplied by the number of
    matching items. Every text and item must end in a sentinel that does not occur on the other side.
    """
    suffix_array = build_suffix_array(shard.symbols)
    match_ends = np.zeros(len(shard.symbols), np.int64)
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffix_array))
    depth = 0
    matches = [np.empty((0, 3), np.int64)]
    n_buffered = 0
    while len(starts):
        _, match_starts = _expand_suffix_ranges(
            suffix_array, low[depth == min_lengths], high[depth == min_lengths]
        )
        match_ends[match_starts] = match_starts + depth

        query_symbols = items.symbols[starts + depth]
        next_low = _batch_lower_bound(
            query_symbols, shard.symbols[depth:], suffix_array, low, high
        )
        next_high = _batch_lower_bound(
            query_symbols + 1, shard.symbols[depth:], suffix_array, next_low, high
        )
        if (
            should_emit := (depth >= min_lengths) & (next_high - next_low < high - low)
        ).any():
            shard_matches = _first_start_per_text(
                *_expand_suffix_ranges(
                    suffix_array, low[should_emit], high[should_emit]
                ),
                shard.owner,
            )
            for pairs in _join_on_range(
                *shard_matches,
                *_first_start_per_text(
                    low[should_emit], starts[should_emit], items.owner
                ),
            ):
                matches.append(np.pad(pairs, [(0, 0), (0, 1)], constant_values=depth))
                n_buffered += len(pairs)
                if n_buffered > MATCH_BATCH_SIZE + len(matches[0]):
                    matches = [
                        _keep_longest_matches(np.concatenate(matches), shard, items)
                    ]
                    n_buffered = 0

        is_active = next_low < next_high
        starts, min_lengths, low, high = (
            column[is_active] for column in (starts, min_lengths, next_low, next_high)
        )
        depth += 1
    return np.maximum.accumulate(match_ends) > np.arange(
        len(suffix_array)
    ), _keep_longest_matches(np.concatenate(matches), shard, items)


def _expand_suffix_ranges(
    suffix_array: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into (lower bound, suffix offset) arrays. Ranges at the same depth are identical or disjoint."""
    low, first_index = np.unique(low, return_index=True)
    sizes = high[first_index] - low
    ranges = np.repeat(low, sizes)
    return ranges, suffix_array[ranges + positions_within_runs(sizes)]


def _first_start_per_text(
    ranges: np.ndarray, starts: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the earliest start offset per (range, text) pair, ordered by range."""
    ranges, starts = np.divmod(np.sort(ranges << 32 | starts), 2**32)
    is_first = np.diff(ranges << 32 | text_ids[starts], prepend=-1) != 0
    return ranges[is_first], starts[is_first]


def _join_on_range(
    shard_ranges: np.ndarray,
    shard_starts: np.ndarray,
    item_ranges: np.ndarray,
    item_starts: np.ndarray,
) -> Iterator[np.ndarray]:
    first_index = np.searchsorted(shard_ranges, item_ranges)
    counts = np.searchsorted(shard_ranges, item_ranges, "right") - first_index
    for batch in weighted_slices(counts, MATCH_BATCH_SIZE):
        match_indices = np.repeat(
            first_index[batch], counts[batch]
        ) + positions_within_runs(counts[batch])
        yield np.column_stack(
            [shard_starts[match_indices], np.repeat(item_starts[batch], counts[batch])]
        )


def _keep_longest_matches(
    matches: np.ndarray, shard: ConcatenatedTexts, items: ConcatenatedTexts
) -> np.ndarray:
    shard_starts, item_starts, lengths = matches.T
    pair_keys = shard.owner[shard_starts] << 32 | items.owner[item_starts]
    sort_order = np.lexsort([item_starts, shard_starts, -lengths, pair_keys])
    return matches[sort_order[np.diff(pair_keys[sort_order], prepend=-1) != 0]]


def _batch_lower_bound(
    targets: np.ndarray,
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find each target's lower bound within its own range of ``symbols[suffix_array]`` by vectorised binary search."""
    low, high = low.copy(), high.copy()
    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        below_target = symbols[suffix_array[middle]] < targets[pending]
        low[pending[below_target]] = middle[below_target] + 1
        high[pending[~below_target]] = middle[~below_target]
        pending = pending[low[pending] < high[pending]]
    return low
