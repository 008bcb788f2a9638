"""A hidden Markov model that assigns a speaker role to each line of a transcript.

A line's hidden state is its role and whether it starts or continues a turn. The observed features
are the speaker marker style, speaker name, line length and last character. Names and role
transitions are learned, so a line such as ``Note: ...`` does not start a turn, and the role of a
personal name is inferred from its position in the conversation.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.runtime import Batches, Columns, map_batches

ROLES = ("system", "user", "assistant")

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24}){0,2})"
_MARKER_PATTERNS = (
    rf"{_SPEAKER_NAME_PATTERN}:(?= |$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}:\*\*",
    rf"#{{1,6}} {_SPEAKER_NAME_PATTERN}(?::|$)",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?",
    rf"<\|?{_SPEAKER_NAME_PATTERN}\|?>",
)
_MARKER_REGEX = re.compile(
    rf"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:{'|'.join(_MARKER_PATTERNS)}) ?"
)

_NAME_BUCKETS = 4096
_LENGTH_CLASSES = 12
_ENDINGS = ".?!:,"
# Offsets of the style, name, length and ending features in a shared index space.
_FEATURE_OFFSETS = np.cumsum(
    [
        0,
        1 + len(_MARKER_PATTERNS),
        1 + _NAME_BUCKETS,
        _LENGTH_CLASSES,
        1 + len(_ENDINGS),
    ]
)
# Smoothing: the probability mass that each state reserves for unseen events.
_UNSEEN_PROB = 1e-3
_NEW_SPEAKER_PROB = 0.1
# Lengths and endings vary between sources, so they are smoothed much more than markers.
_LINE_FEATURE_NOISE = 0.3


@dataclass(frozen=True)
class ParsedLines:
    """A text's raw lines, the lines with speaker markers stripped, and per-line features."""

    whole: list[str]
    unmarked: list[str]
    features: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> ParsedLines:
        """Parse a text, splitting on ``\\n`` or ``\\r\\n``. A null or empty text has no lines."""
        raw_lines = re.split(r"\r?\n", text) if text else []
        stripped_lines = []
        features = []
        for line in raw_lines:
            style = name_bucket = 0
            if marker := _MARKER_REGEX.match(line):
                style = marker.lastindex
                line = line[marker.end() :]
                name_bucket = (
                    1 + zlib.crc32(marker[style].lower().encode()) % _NAME_BUCKETS
                )
            length_bucket = min(len(line).bit_length(), _LENGTH_CLASSES - 1)
            features.append(
                (
                    style,
                    name_bucket,
                    length_bucket,
                    1 + _ENDINGS.find(line[-1:] or "\n"),
                )
            )
            stripped_lines.append(line)
        offsets = _FEATURE_OFFSETS[:-1]
        return cls(
            raw_lines,
            stripped_lines,
            np.array(features, int).reshape(-1, len(offsets)) + offsets,
        )


@dataclass(frozen=True)
class RoleModel:
    """HMM log probabilities. State ``2 * r`` starts role ``r``'s turn; ``2 * r + 1`` continues it.

    Attributes:
        transitions: ``[from, to]``. The last row, ``start``, is for a conversation's first line.
        emissions: ``[feature value, state]``.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray

    @property
    def start(self) -> int:
        """The initial state, before the first line."""
        return 2 * len(self.roles)

    def viterbi(
        self, lines: ParsedLines, prev_state: int, end_state: int | None = None
    ) -> list[int]:
        """Return the most likely states after ``prev_state``, ending in ``end_state`` if given."""
        emission_scores = self.emissions[lines.features].sum(axis=1)
        scores = self.transitions[prev_state] + emission_scores[0]
        backpointers = []
        for emission in emission_scores[1:]:
            path_scores = scores[:, None] + self.transitions[:-1]
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + emission
        return trace_back(
            backpointers, scores.argmax() if end_state is None else end_state
        )

    def transfer(self, lines: ParsedLines) -> np.ndarray:
        """Return the best path score for every ``(prev_state, end_state)`` pair."""
        emission_scores = self.emissions[lines.features].sum(axis=1)
        scores = self.transitions + emission_scores[0]
        for emission in emission_scores[1:]:
            scores = (scores[:, :, None] + self.transitions[:-1]).max(axis=1) + emission
        return scores


def trace_back(backpointers: Sequence[np.ndarray], end_state: int) -> list[int]:
    """Reconstruct the path to ``end_state`` from each step's best predecessor per state."""
    states = [int(end_state)]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def train_role_model(training_df: DataFrame, roles: Sequence[str] = ROLES) -> RoleModel:
    """Fit the model by counting transitions and emissions in ``(text, labels, is_first)`` rows.

    ``labels`` has one entry per line: ``B-<role>`` if it starts a turn, ``I-<role>`` if it
    continues one. Lines with a missing or unknown label are skipped. ``is_first`` marks a text that
    starts its conversation. Only the aggregated counts are collected to the driver. Without any
    labels, all roles are equally likely.
    """
    label_to_state = {
        f"{tag}-{role}": state for state, (role, tag) in enumerate(product(roles, "BI"))
    }
    num_states = len(label_to_state)

    def count_events(batches: Batches) -> Iterator[Columns]:
        event_counts = Counter()
        for batch in batches:
            for text, labels, is_first in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                prev_state = num_states if is_first else None
                # Rows 0 through ``num_states`` count transitions; the rest count emissions.
                emission_rows = ParsedLines.of(text).features + num_states + 1
                for feature_rows, label in zip(emission_rows.tolist(), labels or ()):
                    if (state := label_to_state.get(label)) is not None:
                        event_counts.update(
                            (row, state)
                            for row in (prev_state, *feature_rows)
                            if row is not None
                        )
                    prev_state = state
        if event_counts:
            yield dict(
                zip(("row", "state"), zip(*event_counts)), n=list(event_counts.values())
            )

    partial_counts = map_batches(
        training_df.select("text", "labels", "is_first"),
        count_events,
        "row int, state int, n long",
    )
    counts = np.zeros((num_states + 1 + _FEATURE_OFFSETS[-1], num_states))
    for row, state, total in (
        partial_counts.groupBy("row", "state").agg(F.sum("n")).collect()
    ):
        counts[row, state] = total

    transition_counts = counts[: num_states + 1]
    emission_counts = counts[num_states + 1 :]
    prev_state, next_state = np.indices(transition_counts.shape)
    # A continuation line must have the same role as the previous line.
    is_allowed = (next_state % 2 == 0) | (prev_state // 2 == next_state // 2)
    transitions = np.where(
        is_allowed, _smoothed_log_probs(transition_counts.T).T, -np.inf
    )
    style_counts, name_counts, *line_feature_counts = np.split(
        emission_counts, _FEATURE_OFFSETS[1:-1]
    )
    # Most markers start a turn, so assume that a marker with an unseen name does too.
    unseen_name_probs = np.tile([_NEW_SPEAKER_PROB, _UNSEEN_PROB], len(roles))
    emissions = [
        _smoothed_log_probs(style_counts),
        _smoothed_log_probs(name_counts, unseen_name_probs),
    ]
    emissions += [
        _smoothed_log_probs(feature, _LINE_FEATURE_NOISE)
        for feature in line_feature_counts
    ]
    return RoleModel(tuple(roles), transitions, np.concatenate(emissions))


def _smoothed_log_probs(
    counts: np.ndarray, unseen_prob: np.ndarray | float = _UNSEEN_PROB
) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - unseen_prob) * probs + unseen_prob / len(counts))
