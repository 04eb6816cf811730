"""A hidden Markov model that assigns a speaker role to each line of a transcript.

A line's hidden state combines the speaker's role with the line's part in the turn: opening line,
continuation or pause (blank line). The observations are the speaker marker, if any, and the line's
length and final punctuation. Markers that name a role determine it directly. Other markers, and lines
that only resemble markers, are disambiguated by the order of turns.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PARTS = PAUSES, OPENS, CONTINUES = range(3)

_NAME = r"([^\W\d_]\w{0,23}(?: \w{1,24})?)"
MARKER_FORMS = (
    rf"#{{1,4}} ?{_NAME}(?::|$)",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"\[{_NAME}\]:?",
    rf"<\|?{_NAME}\|?>",
    rf"{_NAME} ?:(?= |$)",
)
MARKER = re.compile(
    rf"\s*+(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:{'|'.join(MARKER_FORMS)}) ?"
)
ENDINGS = ".?!:,"
# Cardinality of each feature: marker form, speaker name hash, length bucket and final punctuation.
FEATURE_SIZES = (len(MARKER_FORMS) + 2, 1021, 12, len(ENDINGS) + 1)
BLANK, UNMARKED = 0, 1
UNOBSERVED = -1


def line_features(line: str) -> tuple[int, int, int, int]:
    """Extract the observed features of a line."""
    if not line.strip():
        return BLANK, UNOBSERVED, UNOBSERVED, UNOBSERVED
    marker_form, name_hash = UNMARKED, UNOBSERVED
    if marker := MARKER.match(line):
        marker_form = UNMARKED + marker.lastindex
        name_hash = (
            zlib.crc32(marker[marker.lastindex].lower().encode()) % FEATURE_SIZES[1]
        )
    body = strip_speaker_marker(line).rstrip()
    return (
        marker_form,
        name_hash,
        min(len(body).bit_length(), FEATURE_SIZES[2] - 1),
        ENDINGS.find(body[-1:] or " ") + 1,
    )


def strip_speaker_marker(line: str) -> str:
    """Remove the leading speaker marker from a line, if present."""
    marker = MARKER.match(line)
    return line[marker.end() :] if marker else line


@dataclass(frozen=True)
class SpeakerModel:
    """HMM log probabilities. States are indexed by ``3 * role + part``; the last is the pause before the first turn."""

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: Sequence[
        np.ndarray
    ]  # One table per feature: a row per value, plus a final zero row for UNOBSERVED.

    @classmethod
    def from_counts(
        cls,
        roles: Sequence[str],
        transitions: np.ndarray,
        emissions: Sequence[np.ndarray],
    ) -> "SpeakerModel":
        """Build a model from smoothed counts. Any transition is allowed except changing role without opening a turn."""
        from_state, to_state = np.indices(transitions.shape)
        is_allowed = (to_state % len(PARTS) == OPENS) | (
            to_state // len(PARTS) == from_state // len(PARTS)
        )
        totals = ((transitions + 0.1) * is_allowed).sum(axis=1, keepdims=True)
        log_transitions = np.where(
            is_allowed, np.log((transitions + 0.1) / totals), -np.inf
        )

        def compute_log_emissions(counts: np.ndarray) -> np.ndarray:
            log_probs = np.log((counts + 1 / len(counts)) / (counts.sum(axis=0) + 1))
            # Unseen values, such as a new speaker name, do not favour any state.
            return np.vstack(
                [
                    log_probs * counts.any(axis=1, keepdims=True),
                    np.zeros(counts.shape[1]),
                ]
            )

        return cls(
            tuple(roles), log_transitions, list(map(compute_log_emissions, emissions))
        )

    @property
    def start(self) -> int:
        """The initial state, before a transcript's first turn."""
        return len(self.transitions) - 1

    def viterbi(
        self, lines: Sequence[str], entry_states: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best score and path for each pair of entry state (before the first line) and final state."""
        features = np.array(list(map(line_features, lines)))
        emission_scores = sum(
            table[values]
            for table, values in zip(self.emissions, features.T, strict=True)
        )
        # A line is in a pause state if and only if it is blank.
        emission_scores[
            (features[:, :1] == BLANK)
            != (np.arange(len(self.transitions)) % len(PARTS) == PAUSES)
        ] = -np.inf
        scores = self.transitions[entry_states] + emission_scores[0]
        backpointers = np.zeros((len(lines), *scores.shape), np.int16)
        for step in range(1, len(lines)):
            candidates = scores[:, :, None] + self.transitions
            backpointers[step], scores = (
                candidates.argmax(axis=1),
                candidates.max(axis=1) + emission_scores[step],
            )

        entry_index, state = np.indices(scores.shape)
        paths = np.zeros((*scores.shape, len(lines)), np.int16)
        for step in reversed(range(len(lines))):
            paths[:, :, step], state = state, backpointers[step][entry_index, state]
        return scores, paths
