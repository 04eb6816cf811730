"""Subword segmentation lattices for computing word likelihoods and expected piece counts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from orderbook.llm.batches import weighted_slices
from orderbook.llm.words import sizes_to_bounds, positions_within_runs

# Longer words are split into chunks of this size and processed in batches. The value does not affect results.
STRETCH_BYTES = 256


class Vocabulary:
    """A trie of byte-string pieces. Includes every single byte so that any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = {
            piece[:length]
            for piece in self.pieces
            for length in range(1, len(piece) + 1)
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        # This node order keeps the (parent, last byte) transitions sorted. The root is -1.
        self.steps = np.array(
            [node_ids.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in node_ids]
        )
        self.piece_at = np.full(len(node_ids), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.longest = max(map(len, self.pieces))

    def occurrences(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, sorted indices into ``starts``, piece ids) for the pieces matching within ``max_lengths``."""
        active_idx = np.arange(len(starts))
        state = data[starts].astype(np.int64)
        length = 1
        while len(active_idx):
            piece_ids = self.piece_at[state]
            yield length, active_idx[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = max_lengths[active_idx] > length
            active_idx = active_idx[can_extend]
            transition = state[can_extend] * 256 + data[starts[active_idx] + length]
            state = np.searchsorted(self.steps, transition)
            exists = self.steps.take(state, mode="clip") == transition
            active_idx = active_idx[exists]
            state = state[exists]
            length = length + 1


class Lattice:
    """A lattice over a batch of byte rows, with a node at each byte boundary and an edge for each matching piece.

    Edges are grouped by their offset in the row and their length. No two edges in a group share a node,
    so each group is processed in one vectorised operation.

    A row is a word, or a chunk of a word with ``trailing_bytes`` remaining after it. A piece may extend into
    those bytes, so each row has ``width`` entry nodes from its start and ``width`` exit nodes from its end.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        lengths: np.ndarray,
        trailing_bytes: np.ndarray | int = 0,
        width: int = 1,
    ) -> None:
        """Build the lattice from ``data``, the concatenated bytes of all rows. Rows must be non-empty."""
        first_nodes = sizes_to_bounds(lengths + width)[:-1]
        self._entries = first_nodes[:, None] + np.arange(width)
        self._exits = self._entries + lengths[:, None]
        self._row_of_node = np.repeat(np.arange(len(lengths)), lengths + width)
        offsets = positions_within_runs(lengths)
        starts = np.argsort(offsets, kind="stable")
        nodes = np.repeat(first_nodes, lengths) + offsets
        max_lengths = np.repeat(lengths + trailing_bytes, lengths) - offsets

        groups = []
        for length, match_idx, piece_ids in vocabulary.occurrences(
            data, starts, max_lengths[starts]
        ):
            edge_offsets, sources = offsets[starts[match_idx]], nodes[starts[match_idx]]
            bounds = np.flatnonzero(
                np.diff(edge_offsets, prepend=-1, append=-1)
            ).tolist()
            groups += [
                (edge_offsets[low], length, sources[low:high], piece_ids[low:high])
                for low, high in pairwise(bounds)
            ]
        self._groups = [
            group[1:] for group in sorted(groups, key=lambda group: group[:2])
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations, for each column of ``log_probabilities``."""
        return self._forward(log_probabilities, self._entries[:, 0])[self._exits[:, 0]]

    def transfers(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each row's transfer matrix of log-likelihoods from every entry node to every exit node."""
        return np.stack(
            [
                self._forward(log_probabilities, entry)[self._exits]
                for entry in self._entries.T
            ],
            axis=1,
        )

    def expected_counts(
        self,
        log_probabilities: np.ndarray,
        frequencies: np.ndarray,
        entry_alpha: np.ndarray | float = 0.0,
        exit_beta: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting rows by ``frequencies``.

        For chunks, pass the word's forward log probabilities at the entry nodes as ``entry_alpha`` and its
        backward log probabilities at the exit nodes as ``exit_beta``.
        """
        alpha = self._forward(log_probabilities, self._entries, entry_alpha)
        log_likelihoods = np.logaddexp.reduce(alpha[self._exits] + exit_beta, axis=1)
        scaled_alpha = (
            alpha + (np.log(frequencies) - log_likelihoods)[self._row_of_node]
        )
        beta = np.full_like(alpha, -np.inf)
        beta[self._exits] = exit_beta
        counts = np.zeros(len(log_probabilities))
        for length, sources, piece_ids in reversed(self._groups):
            edge_beta = log_probabilities[piece_ids] + beta[sources + length]
            beta[sources] = np.logaddexp(beta[sources], edge_beta)
            np.add.at(counts, piece_ids, np.exp(scaled_alpha[sources] + edge_beta))
        return counts

    def _forward(
        self,
        log_probabilities: np.ndarray,
        start_nodes: np.ndarray,
        start_alpha: np.ndarray | float = 0,
    ) -> np.ndarray:
        alpha = np.full(
            (len(self._row_of_node), *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        alpha[start_nodes] = start_alpha
        for length, sources, piece_ids in self._groups:
            edge_alpha = alpha.take(sources, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            alpha[sources + length] = np.logaddexp(
                alpha.take(sources + length, axis=0), edge_alpha
            )
        return alpha


class ChunkedLattice:
    """A ``Lattice`` equivalent for words of any length that processes chunks in batches of about ``max_bytes``.

    Forward values are propagated from each chunk's exit nodes to the next chunk's entry nodes, so
    segmentations that cross a chunk boundary are fully counted.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        sizes: np.ndarray,
        max_bytes: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._data = data
        self._max_bytes = max_bytes
        self._n_stretches = -(-sizes // STRETCH_BYTES)
        remaining = np.repeat(
            sizes, self._n_stretches
        ) - STRETCH_BYTES * positions_within_runs(self._n_stretches)
        self._lengths = np.minimum(remaining, STRETCH_BYTES)
        self._following, self._starts = remaining - self._lengths, sizes_to_bounds(
            self._lengths
        )

        boundaries = self._starts[1:][self._following > 0]
        trailing_bytes = self._following[self._following > 0]
        overlaps = (
            length - lookback
            for lookback in range(1, min(vocabulary.longest, STRETCH_BYTES + 1))
            for length, match_idx, _ in vocabulary.occurrences(
                data, boundaries - lookback, trailing_bytes + lookback
            )
            if len(match_idx)
        )
        self._width = 1 + max(overlaps, default=0)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations, for each column of ``log_probabilities``."""
        return _propagate_across_chunks(
            self._transfers(log_probabilities), self._n_stretches
        )[1]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts, weighting words by ``frequencies``."""
        log_probs_f64, frequencies = log_probabilities.astype(float), np.repeat(
            frequencies, self._n_stretches
        )
        transfers = self._transfers(log_probs_f64)
        entry_alpha = _propagate_across_chunks(transfers, self._n_stretches)[0]
        exit_beta = _propagate_across_chunks(
            transfers[::-1].swapaxes(1, 2), self._n_stretches[::-1]
        )[0][::-1]
        return sum(
            lattice.expected_counts(
                log_probs_f64, frequencies[batch], entry_alpha[batch], exit_beta[batch]
            )
            for batch, lattice in self._lattices()
        )

    def _transfers(self, log_probabilities: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [lattice.transfers(log_probabilities) for _, lattice in self._lattices()]
        )

    def _lattices(self) -> Iterator[tuple[slice, Lattice]]:
        for batch in weighted_slices(self._lengths, self._max_bytes):
            data = self._data[self._starts[batch.start] :]
            yield batch, Lattice(
                self._vocabulary,
                data,
                self._lengths[batch],
                self._following[batch],
                self._width,
            )


def _propagate_across_chunks(
    transfers: np.ndarray, n_chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward pass over each word's chunks, returning the values at each chunk's entries and each word's end."""
    first_chunks = sizes_to_bounds(n_chunks)[:-1]
    entry_alpha = np.full(transfers[:, 0].shape, -np.inf)
    alpha = entry_alpha[first_chunks]
    alpha[:, 0] = 0
    for step in range(n_chunks.max()):
        word_idx = np.flatnonzero(n_chunks > step)
        entry_alpha[first_chunks[word_idx] + step] = alpha[word_idx]
        alpha[word_idx] = np.logaddexp.reduce(
            alpha[word_idx][:, :, None] + transfers[first_chunks[word_idx] + step],
            axis=1,
        )
    return entry_alpha, alpha[:, 0]
