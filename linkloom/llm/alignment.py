"""Chain seed matches between two word sequences and align the words along each chain.

M. Abouelhoda and E. Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison", 2005, with the
greedy alignment of Z. Zhang et al., "A Greedy Algorithm for Aligning DNA Sequences", 2000.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

# Edit penalty when extending past the outermost anchors: this many matching words offset one edit.
PAYING_RUN = 4
_MAX_SCORE_DROP = 12
_NO_EXTENSION = (0, 0, 0)
# Lookahead window: an extension ends within this many words unless ``PAYING_RUN`` of them match.
GLANCE = 10
_REMEMBERED_WORDS = (GLANCE, 100, 400)
_ROUNDING = 1e-6

Anchor = tuple[int, int]
Words = Sequence[int]
# Whether the text and its source, respectively, continue beyond the given excerpts.
HasMoreWords = tuple[bool, bool]


class ExcerptExhaustedError(Exception):
    """Raised when an alignment reaches an excerpt boundary but the full text continues."""


class Alignment(NamedTuple):
    """A match of words ``start:end`` to ``source_start:source_end`` with ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        """One minus the edit count normalized by the length of the longer span."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over ``(value, item)`` entries."""

    NONE = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NONE] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Record ``entry`` at the zero-based ``position``."""
        nodes, node = self._nodes, position + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_below(self, position: int) -> tuple[float, int]:
        """Return the largest entry strictly before ``position``, or ``NONE``."""
        nodes, best = self._nodes, self.NONE
        while position:
            if nodes[position] > best:
                best = nodes[position]
            position &= position - 1
        return best


def collinear_chains(anchors: Sequence[Anchor], gap_cost: float) -> list[list[Anchor]]:
    """Split anchors into chains that ascend in both texts, highest-scoring chain first.

    ``anchors`` are ``(position, source position)`` with strictly ascending positions. A chain
    scores 1 per anchor, minus ``gap_cost`` per word it advances in either text. The cost separates
    into one term for each of the two anchors, so the best predecessor is a prefix maximum.
    """
    ranks = {pos: rank for rank, pos in enumerate(sorted({pos for _, pos in anchors}))}
    tree = PrefixMaxTree(len(ranks))
    scores = []
    predecessors = []
    for index, (pos, source_pos) in enumerate(anchors):
        position_cost = gap_cost * (pos + source_pos)
        value, best_index = tree.best_below(ranks[source_pos])
        scores.append(1 + max(value - position_cost, 0))
        predecessors.append(best_index if value > position_cost else -1)
        tree.offer(ranks[source_pos], (scores[-1] + position_cost, index))

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: memoryview,
    source: memoryview,
    chain: list[Anchor],
    min_words: int,
    min_similarity: float,
    more_before: HasMoreWords = (False, False),
    more_after: HasMoreWords = (False, False),
) -> Iterator[Alignment]:
    """Yield the longest spans of a chain that meet ``min_similarity`` overall, regardless of gaps.

    Raises :class:`ExcerptExhaustedError` if the result depends on words outside the excerpts.
    """
    runs = _find_exact_runs(words, source, chain)
    # No passage in these excerpts can have this many edits and still meet min_similarity.
    edit_cap = int((1 - min_similarity) * max(len(words), len(source))) + 2
    cumulative_edits = [0]
    for run, next_run in pairwise(runs):
        gap = (
            words[run.end : next_run.start],
            source[run.source_end : next_run.source_start],
        )
        gap_edits = edit_distance(*gap, edit_cap)
        cumulative_edits.append(
            cumulative_edits[-1] + (edit_cap if gap_edits is None else gap_edits)
        )

    # Cached per run, last run first: its right extension, and the maximum slack (unused edit
    # budget) of a span from the start of either text that ends at that run or later.
    right_extensions = []
    slack = []
    source_slack = []
    max_edit_rate = 1 - min_similarity

    def extend_right(last: int) -> tuple[int, int, int]:
        if len(runs) - last > len(right_extensions):
            run = runs[last]
            right = _extend_alignment(
                words[run.end :], source[run.source_end :], more_after
            )
            right_extensions.append(right)
            for max_slack, end, added_words in zip(
                (slack, source_slack), (run.end, run.source_end), right
            ):
                run_slack = (
                    max_edit_rate * end
                    - cumulative_edits[last]
                    + max(max_edit_rate * added_words - right[2], 0)
                )
                max_slack.append(max([run_slack, *max_slack[-1:]]))
        return right_extensions[len(runs) - 1 - last]

    def count_prunable_runs(first: int, left: tuple[int, int, int]) -> int:
        """Count the trailing runs known to exceed the edit budget when starting at run ``first``."""
        starts = (runs[first].start, runs[first].source_start)
        prior_edits = cumulative_edits[first] + _ROUNDING
        return min(
            bisect_left(
                max_slack,
                max_edit_rate * start
                - prior_edits
                - max(max_edit_rate * added_words - left[2], 0),
            )
            for max_slack, start, added_words in zip(
                (slack, source_slack), starts, left
            )
        )

    def iter_candidates(first: int, covered_end: int) -> Iterator[Alignment]:
        first_run = runs[first]
        left_extension = _NO_EXTENSION
        if first_run.end > covered_end:
            reversed_prefixes = (
                words[: first_run.start][::-1],
                source[: first_run.source_start][::-1],
            )
            left_extension = _extend_alignment(*reversed_prefixes, more_before)
        for last in reversed(
            range(first, len(runs) - count_prunable_runs(first, left_extension))
        ):
            if (last_run := runs[last]).end <= covered_end:
                return
            for left, right in product(
                (left_extension, _NO_EXTENSION), (extend_right(last), _NO_EXTENSION)
            ):
                yield Alignment(
                    first_run.start - left[0],
                    last_run.end + right[0],
                    first_run.source_start - left[1],
                    last_run.source_end + right[1],
                    cumulative_edits[last]
                    - cumulative_edits[first]
                    + left[2]
                    + right[2],
                )

    covered_end = 0
    for first in range(len(runs)):
        if covered_end >= runs[-1].end:
            return
        for candidate in iter_candidates(first, covered_end):
            if (
                candidate.end - candidate.start >= min_words
                and candidate.similarity >= min_similarity
            ):
                yield candidate
                covered_end = candidate.end
                break


def min_shared_bigrams(min_words: int, min_similarity: float, flank: int) -> float:
    """Return the minimum number of bigrams a text must share with its source to be worth aligning.

    Each edit breaks up to two bigrams. Below this bound, no passage qualifies and no extension
    reaches ``flank`` words.
    """
    passage_bound = (2 * min_similarity - 1) * min_words
    extension_bound = flank - 2 * (flank + _MAX_SCORE_DROP + PAYING_RUN) / PAYING_RUN
    return min(passage_bound, extension_bound) - 2


def could_extend(words: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Check whether the ``GLANCE`` words past each run share a subsequence of ``PAYING_RUN`` words.

    If not, the extension's score never improves and hits the X-drop cutoff within the window.
    """
    words, source = words.T.copy(), source.T.copy()
    lcs_lengths = np.zeros((GLANCE + 1, words.shape[1]), np.uint8)
    for word in words:
        np.maximum(
            lcs_lengths[1:], lcs_lengths[:-1] + (source == word), out=lcs_lengths[1:]
        )
        for pos in range(1, GLANCE):
            np.maximum(lcs_lengths[pos], lcs_lengths[pos + 1], out=lcs_lengths[pos + 1])
    return lcs_lengths[-1] >= PAYING_RUN


def edit_distance(first: Words, second: Words, max_edits: int) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds ``max_edits``.

    Each column of the DP matrix is stored as bit vectors of its +1 and -1 deltas (G. Myers, 1999).
    """
    if abs(len(first) - len(second)) > max_edits:
        return None
    word_masks = {}
    for pos, word in enumerate(first):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(first)) - 1
    vert_plus, vert_minus = full_mask, 0
    for word in second:
        match_mask = word_masks.get(word, 0) | vert_minus
        diag_zero = ((match_mask & vert_plus) + vert_plus ^ vert_plus) | match_mask
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | 1
        horiz_minus = (vert_plus & diag_zero) << 1
        vert_plus = (horiz_minus | ~(diag_zero | horiz_plus)) & full_mask
        vert_minus = horiz_plus & diag_zero & full_mask
    edits = len(second) + vert_plus.bit_count() - vert_minus.bit_count()
    return edits if edits <= max_edits else None


def _find_exact_runs(
    words: Words, source: Words, chain: list[Anchor]
) -> list[Alignment]:
    """Expand the anchors into exact-match runs that do not overlap in either text."""
    runs, prev_end, prev_source_end = [], 0, 0
    for pos, source_pos in chain:
        offset = source_pos - pos
        if pos < prev_end and offset == prev_source_end - prev_end:
            continue
        min_start = max(prev_end, prev_source_end - offset)
        max_end = min(len(words), len(source) - offset)
        start = end = max(pos, min_start)
        while end + GLANCE <= max_end and _windows_match(words, source, end, offset):
            end += GLANCE
        while end < max_end and words[end] == source[end + offset]:
            end += 1
        if end > start:
            while start - GLANCE >= min_start and _windows_match(
                words, source, start - GLANCE, offset
            ):
                start -= GLANCE
            while start > min_start and words[start - 1] == source[start - 1 + offset]:
                start -= 1
            runs.append(Alignment(start, end, start + offset, end + offset, 0))
            prev_end, prev_source_end = end, end + offset
    return runs


def _windows_match(words: Words, source: Words, place: int, offset: int) -> bool:
    return (
        words[place : place + GLANCE]
        == source[place + offset : place + offset + GLANCE]
    )


def _extend_alignment(
    first: memoryview, second: memoryview, more: HasMoreWords
) -> tuple[int, int, int]:
    """Run :func:`_align_prefixes`, caching on the leading words when they determine the result.

    Repetitive text produces many runs that are all followed by the same words.
    """
    for size in _REMEMBERED_WORDS:
        has_more = more[0] or len(first) > size, more[1] or len(second) > size
        prefixes = first[:size].tobytes(), second[:size].tobytes()
        if extension := _try_short_extension(*prefixes, first.format, has_more):
            return extension
        if size >= max(len(first), len(second)):
            raise ExcerptExhaustedError
    return _align_prefixes(first, second, more)


@lru_cache(maxsize=4096)
def _try_short_extension(
    first: bytes, second: bytes, kind: str, more: HasMoreWords
) -> tuple[int, int, int] | None:
    try:
        return _align_prefixes(
            *(list(memoryview(s).cast(kind)) for s in (first, second)), more
        )
    except ExcerptExhaustedError:
        return None


def _align_prefixes(
    first: Words, second: Words, more: HasMoreWords
) -> tuple[int, int, int]:
    """Return the lengths of the best-aligning pair of prefixes and their edit count.

    ``frontier`` maps each diagonal to its furthest position in ``first``, until it is pruned by
    X-drop. On diagonal ``d``, position ``p`` of ``first`` aligns with ``p + d`` of ``second``.
    """
    best_score = 0
    best_extension = _NO_EXTENSION
    edits = 0
    frontier = {0: 0}
    first_length = len(first)
    second_length = len(second)
    while frontier:
        # Diagonals are visited in descending order, so only the latest additions to next_frontier
        # can collide with this diagonal's candidates.
        next_frontier = {}
        min_diagonal = second_length + 2
        for diagonal, pos in frontier.items():
            max_pos = second_length - diagonal
            if max_pos > first_length:
                max_pos = first_length
            while pos < max_pos and first[pos] == second[pos + diagonal]:
                pos += 1
            if pos >= max_pos:
                if pos > max_pos:
                    continue
                if (more[0] and pos == first_length) or (
                    more[1] and pos + diagonal == second_length
                ):
                    raise ExcerptExhaustedError
            score = (pos if diagonal > 0 else pos + diagonal) - PAYING_RUN * edits
            if score > best_score:
                best_score = score
                best_extension = (pos, pos + diagonal, edits)
            if score >= best_score - _MAX_SCORE_DROP:
                if min_diagonal > diagonal + 1 or pos > next_frontier[diagonal + 1]:
                    next_frontier[diagonal + 1] = pos
                if min_diagonal > diagonal or pos >= next_frontier[diagonal]:
                    next_frontier[diagonal] = pos + 1
                min_diagonal = diagonal - 1
                next_frontier[min_diagonal] = pos + 1
        frontier, edits = next_frontier, edits + 1
    return best_extension
