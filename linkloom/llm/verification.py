"""Verify a batch of anchor chains by comparing their surrounding words with the source documents.

Most chains are a single exact match, in boilerplate or repetitive text. Those are resolved with
vectorized operations. Only chains that could contain a passage with edits are aligned individually.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from linkloom.llm.alignment import (
    GLANCE,
    PAYING_RUN,
    ExcerptExhaustedError,
    align_chain,
    could_extend,
    min_shared_bigrams,
)
from linkloom.llm.anchors import (
    ANCHOR,
    EXTENT,
    PAIR,
    serialize_lists,
    explode_lists,
    with_lists,
)
from linkloom.llm.arrays import GOLDEN_RATIO, RaggedArray, lengths_to_offsets
from linkloom.llm.runtime import Columns, iter_run_ranges
from linkloom.llm.seeding import CODE_TYPE, PassageRules
from linkloom.plans.packed import ranges, mix_bits, take

_PREFILTER_BITS = 21
_PREFILTER_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 20
_LEAST_STRIDE, _MOST_STRIDE = 8, 512


class _PairSide:
    """The concatenated excerpts (``words``) of one side, target or source, of all bundles.

    Attributes:
        rows: Row index of each chain's bundle.
        origins: Offset in ``words`` that corresponds to the start of each chain's document.
        starts, ends: Bounds in ``words`` of the excerpt of each chain's bundle.
        anchors: Positions in ``words`` of each chain's anchors.
        more: Whether each chain's document may continue before and after its excerpt.
    """

    def __init__(
        self, batch: pa.RecordBatch, words: str, place: str, flank: int
    ) -> None:
        excerpts = RaggedArray.of_bytes(batch[words], CODE_TYPE)
        positions, sizes = batch[place], batch["sizes"]
        doc_anchors = RaggedArray.of_lengths(
            positions.flatten().to_numpy(), positions.value_lengths().to_numpy()
        )
        skipped = np.maximum(batch[f"first_{place}"].to_numpy() - flank, 0)
        origins = excerpts.offsets[:-1] - skipped
        last_anchors = origins + batch[f"last_{place}"].to_numpy()
        self.words = excerpts.values
        self.rows = np.repeat(range(len(sizes)), sizes.value_lengths())
        self.origins = origins[self.rows]
        self.starts, self.ends = (
            excerpts.offsets[self.rows],
            excerpts.offsets[self.rows + 1],
        )
        self.anchors = RaggedArray.of_lengths(
            np.repeat(origins, doc_anchors.lengths) + doc_anchors.values,
            sizes.flatten().to_numpy(),
        )
        self.more = np.column_stack(
            [skipped > 0, excerpts.offsets[1:] - last_anchors >= flank]
        )[self.rows]
        self._behind, self._ahead = (
            sliding_window_view(np.pad(words, (0, _MOST_STRIDE)), _MOST_STRIDE)
            for words in (self.words[::-1], self.words)
        )

    def beside(self, positions: np.ndarray, width: int, forward: bool) -> np.ndarray:
        """Read ``width`` words forward or backward from each position, ignoring bundle bounds."""
        return (
            self._ahead[positions, :width]
            if forward
            else self._behind[len(self.words) - positions, :width]
        )

    def room(
        self, chains: np.ndarray, positions: np.ndarray, forward: bool
    ) -> np.ndarray:
        """Count the words left in each chain's excerpt, forward or backward from its position."""
        return (
            self.ends[chains] - positions
            if forward
            else positions - self.starts[chains]
        )

    def around(self, chains: np.ndarray, flank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and word count of each chain, including its flanks."""
        positions = self.anchors.values
        offsets = self.anchors.offsets
        starts = np.maximum(positions[offsets[chains]] - flank, self.starts[chains])
        return (
            starts,
            np.minimum(positions[offsets[chains + 1] - 1] + flank, self.ends[chains])
            - starts,
        )

    def runs(self, chains: np.ndarray, flank: int, ngram_size: int) -> RaggedArray:
        """Hash every n-gram of ``ngram_size`` words in the given chains and their flanks."""
        starts, lengths = self.around(chains, flank)
        words = self.words[ranges(starts, lengths)]
        hashes = np.repeat(mix_bits(chains.astype(np.uint64)), lengths)
        for offset in range(min(ngram_size, len(hashes))):
            hashes[: len(hashes) - offset] += words[offset:]
            hashes *= GOLDEN_RATIO
        return RaggedArray.of_lengths(hashes, lengths)

    def of_chain(self, chain: int) -> tuple[memoryview, list[int]]:
        """Return the excerpt of a chain's bundle and the chain's anchor positions within it."""
        start = self.starts[chain]
        return (
            self.words[start : self.ends[chain]].data,
            (self.anchors[chain] - start).tolist(),
        )


def verify_chains(rules: PassageRules, flank: int, batch: pa.RecordBatch) -> Columns:
    """Return each bundle's ``passages`` and the full-length windows that do not match its source.

    Each unmatched window has a hash (``seed``), a position (``place``) and an ``is_open`` flag that
    is true unless a passage of its chain covers it. A chain within a single document yields only
    windows. A chain whose alignment runs past its excerpt yields neither passages nor windows and
    is returned in ``unfinished``.
    """
    window_size, batch = rules.min_words, with_lists(batch)
    target = _PairSide(batch, "words", "place", flank)
    source = _PairSide(batch, "source", "source_place", flank)
    is_cross_doc = np.asarray(batch["is_other"])[target.rows]
    aligned, finished = _find_chain_passages(
        rules, target, source, np.flatnonzero(is_cross_doc), flank
    )

    window_anchors = np.flatnonzero(batch["windows"].flatten())
    lead, windows, crowded = (
        np.asarray(batch[name].flatten())[window_anchors]
        for name in ("lead", "windows", "crowded")
    )
    target_pos = target.anchors.values[window_anchors]
    source_pos = source.anchors.values[window_anchors]
    chains = target.anchors.offsets.searchsorted(window_anchors, "right") - 1
    behind, ahead = (
        _count_matching_words(
            target, source, chains, target_pos, source_pos, window_size, forward
        )
        for forward in (False, True)
    )
    first_covered_keys = np.sort((aligned[:, 0] << 32) + aligned[:, 1])
    last_covered_keys = np.sort((aligned[:, 0] << 32) + aligned[:, 2] - window_size)

    def is_uncovered(window_chains: np.ndarray, starts: np.ndarray) -> np.ndarray:
        keys = (window_chains << 32) + starts
        return first_covered_keys.searchsorted(
            keys, "right"
        ) == last_covered_keys.searchsorted(keys)

    # A window can match exactly even if the alignment as a whole is rejected.
    first = target_pos - np.minimum(lead, behind)
    last = target_pos + np.minimum(windows - 1 - lead, ahead - window_size)
    exact = np.flatnonzero((first <= last) & (is_cross_doc & finished)[chains])
    exact = exact[
        is_uncovered(chains[exact], first[exact])
        | is_uncovered(chains[exact], last[exact])
    ]
    exact_alignments = _build_exact_alignments(
        chains[exact],
        first[exact],
        last[exact] + window_size,
        (source_pos - target_pos)[exact],
    )
    alignments = np.concatenate([aligned, exact_alignments])

    counts = np.where(
        crowded & finished[chains] & (last - first + 1 < windows), windows, 0
    )
    anchor_indices = np.repeat(np.arange(len(target_pos)), counts)
    starts = (target_pos - lead - lengths_to_offsets(counts)[:-1])[
        anchor_indices
    ] + np.arange(len(anchor_indices))
    is_unmatched = (starts < first[anchor_indices]) | (starts > last[anchor_indices])
    starts, window_chains = starts[is_unmatched], chains[anchor_indices[is_unmatched]]
    rows = target.rows[window_chains]
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "passages": _build_passage_lists(
            alignments, target, source, batch["source_id"]
        ),
        "seed": _lists(
            _hash_windows(target.words, starts, window_size), rows, len(batch)
        ),
        "place": _lists(starts - target.origins[window_chains], rows, len(batch)),
        "is_open": _lists(is_uncovered(window_chains, starts), rows, len(batch)),
        "unfinished": _filter_bundles(batch, target, np.flatnonzero(~finished)),
    }


def _find_chain_passages(
    rules: PassageRules,
    target: _PairSide,
    source: _PairSide,
    chains: np.ndarray,
    flank: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's chain and alignment, and a mask of the chains with enough context.

    Alignment positions are offsets into the concatenated excerpts.
    """
    offsets = target.anchors.offsets
    shifts = source.anchors.values - target.anchors.values
    target_pos = target.anchors.values[offsets[chains]]
    shift = shifts[offsets[chains]]
    start = target_pos - _count_matching_words(
        target, source, chains, target_pos, target_pos + shift, len(target.words), False
    )
    end = target_pos + _count_matching_words(
        target, source, chains, target_pos, target_pos + shift, len(target.words), True
    )
    same_diagonal = np.minimum.reduceat(shifts, offsets[:-1]) == np.maximum.reduceat(
        shifts, offsets[:-1]
    )
    is_exact = same_diagonal[chains] & (
        target.anchors.values[offsets[chains + 1] - 1] < end
    )
    is_short = end - start < rules.min_words

    may_extend = ~is_exact
    is_truncated = np.zeros(len(chains), bool)
    for forward, boundary in enumerate((start, end)):
        sides = (target, boundary), (source, boundary + shift)
        target_remaining, source_remaining = (
            side.room(chains, pos, forward) for side, pos in sides
        )
        lookahead = (side.beside(pos, GLANCE, forward) for side, pos in sides)
        may_extend |= could_extend(*lookahead) & (
            np.minimum(target_remaining, source_remaining) >= PAYING_RUN
        )
        is_truncated |= (
            is_exact & target.more[chains, forward] & (target_remaining < GLANCE)
        )
        is_truncated |= (
            is_exact & source.more[chains, forward] & (source_remaining < GLANCE)
        )
    accepted = ~(may_extend | is_truncated | is_short)
    needs_alignment = may_extend & ~is_truncated

    candidates = chains[needs_alignment]
    # Chains refetched with a larger flank have already passed the prefilter.
    if flank <= rules.flank:
        short_match_lengths = np.where(is_exact & is_short, end - start, 0)[
            needs_alignment
        ]
        candidates = candidates[
            _prefilter_chains(rules, target, source, candidates, short_match_lengths)
        ]
    aligned, finished = _align_chains(rules, target, source, candidates)
    finished[chains[is_truncated]] = False
    exact_alignments = _build_exact_alignments(
        chains[accepted], start[accepted], end[accepted], shift[accepted]
    )
    return (
        np.concatenate(
            [
                np.array(aligned, np.int64).reshape(-1, exact_alignments.shape[1]),
                exact_alignments,
            ]
        ),
        finished,
    )


def _build_exact_alignments(
    chains: np.ndarray, start: np.ndarray, end: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Build ``(chain, start, end, source_start, source_end, edits)`` rows with zero edits."""
    return np.column_stack(
        [chains, start, end, start + shift, end + shift, np.zeros_like(chains)]
    )


def _count_matching_words(
    target: _PairSide,
    source: _PairSide,
    chains: np.ndarray,
    target_pos: np.ndarray,
    source_pos: np.ndarray,
    limit: int,
    forward: bool,
) -> np.ndarray:
    """Count up to ``limit`` consecutive matching words, forward or backward from each position pair."""
    max_lengths = np.minimum(
        target.room(chains, target_pos, forward),
        source.room(chains, source_pos, forward),
    )
    max_lengths = np.minimum(max_lengths, limit)
    match_lengths = np.zeros(len(target_pos), np.int64)
    active = np.flatnonzero(max_lengths)
    width = _LEAST_STRIDE
    while len(active):
        offsets = match_lengths[active] if forward else -match_lengths[active]
        words = target.beside(target_pos[active] + offsets, width, forward)
        mismatches = words != source.beside(
            source_pos[active] + offsets, width, forward
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        match_lengths[active] += np.where(has_mismatch, first_mismatch, width)
        active = active[~has_mismatch & (match_lengths[active] < max_lengths[active])]
        width_budget = max(_COMPARISON_BATCH_SIZE // max(len(active), 1), _LEAST_STRIDE)
        width = min(4 * width, width_budget, _MOST_STRIDE)
    return np.minimum(match_lengths, max_lengths)


def _prefilter_chains(
    rules: PassageRules,
    target: _PairSide,
    source: _PairSide,
    chains: np.ndarray,
    short_match_lengths: np.ndarray,
) -> np.ndarray:
    """Return a mask that is false for chains sharing too few n-grams with their source.

    ``short_match_lengths`` holds the match length for chains within one short exact match, else 0.
    """
    flank = rules.flank
    is_candidate = np.ones(len(chains), bool)
    min_bigrams = min_shared_bigrams(rules.min_words, rules.min_similarity, flank)
    for start, end in iter_run_ranges(
        np.cumsum(target.around(chains, flank)[1]) // _PREFILTER_BATCH_SIZE
    ):
        target_bigrams, source_bigrams = (
            side.runs(chains[start:end], flank, 2) for side in (target, source)
        )
        is_candidate[start:end] = (
            target_bigrams.sums(
                _approximate_isin(target_bigrams.values, source_bigrams.values)
            )
            >= min_bigrams
        )

        # A short match needs a second match long enough to offset the cost of extending it.
        short_indices = start + np.flatnonzero(
            is_candidate[start:end] & (short_match_lengths[start:end] > 0)
        )
        target_ngrams, source_ngrams = (
            side.runs(chains[short_indices], flank, PAYING_RUN)
            for side in (target, source)
        )
        is_shared = _approximate_isin(source_ngrams.values, target_ngrams.values)
        hashes = source_ngrams.values[is_shared]
        is_shared[is_shared.copy()] = np.isin(
            hashes,
            target_ngrams.values[_approximate_isin(target_ngrams.values, hashes)],
        )
        is_candidate[short_indices] = (
            source_ngrams.sums(is_shared)
            > short_match_lengths[short_indices] - PAYING_RUN + 1
        )
    return is_candidate


def _approximate_isin(hashes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test which ``hashes`` are in ``members``, allowing false positives but no false negatives."""
    bitmap = np.zeros(1 << _PREFILTER_BITS, bool)
    bitmap[(members >> (64 - _PREFILTER_BITS)).view(np.int64)] = True
    return bitmap.take((hashes >> (64 - _PREFILTER_BITS)).view(np.int64))


def _align_chains(
    rules: PassageRules, target: _PairSide, source: _PairSide, chains: np.ndarray
) -> tuple[list[tuple], np.ndarray]:
    """Align chains individually, returning rows and a mask as in :func:`_find_chain_passages`."""
    alignments = []
    finished = np.ones(len(target.anchors), bool)
    excerpt_offsets = target.starts[chains].tolist(), source.starts[chains].tolist()
    thresholds = rules.min_words, rules.min_similarity
    for chain, target_offset, source_offset in zip(chains.tolist(), *excerpt_offsets):
        (target_words, target_anchors), (source_words, source_anchors) = (
            target.of_chain(chain),
            source.of_chain(chain),
        )
        has_more = zip(target.more[chain].tolist(), source.more[chain].tolist())
        try:
            passages = list(
                align_chain(
                    target_words,
                    source_words,
                    [*zip(target_anchors, source_anchors)],
                    *thresholds,
                    *has_more,
                )
            )
        except ExcerptExhaustedError:
            finished[chain] = False
            continue
        for start, end, source_start, source_end, edits in passages:
            alignments.append(
                (
                    chain,
                    start + target_offset,
                    end + target_offset,
                    source_start + source_offset,
                    source_end + source_offset,
                    edits,
                )
            )
    return alignments, finished


def _filter_bundles(
    batch: pa.RecordBatch, target: _PairSide, chains: np.ndarray
) -> pa.Array:
    """Return a list per row holding its bundle filtered to ``chains``, or empty if it has none."""
    rows, first_indices = np.unique(target.rows[chains], return_index=True)
    sizes = target.anchors.lengths[chains]
    chain_offsets = np.append(first_indices, len(chains))
    anchors = take(
        explode_lists(batch, [], ANCHOR), ranges(target.anchors.offsets[chains], sizes)
    )
    fields = {
        **{name: batch[name].take(rows) for name in PAIR},
        **{
            name: serialize_lists(
                name, anchors[name], lengths_to_offsets(sizes)[chain_offsets]
            )
            for name in ANCHOR
        },
        "sizes": serialize_lists("sizes", sizes, chain_offsets),
        **{name: batch[name].take(rows) for name in EXTENT},
    }
    return _lists(pa.record_batch(fields).to_struct_array(), rows, len(batch))


def _hash_windows(
    words: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    weights = mix_bits(np.arange(1, window_size + 1, dtype=np.uint64))
    windows = sliding_window_view(np.pad(words, (0, window_size)), window_size)[starts]
    return mix_bits(np.einsum("ij,j->i", windows, weights)).view(np.int64)


def _build_passage_lists(
    alignments: np.ndarray, target: _PairSide, source: _PairSide, source_ids: pa.Array
) -> pa.Array:
    chains, start, end, source_start, source_end, edits = alignments[
        np.argsort(alignments[:, 0])
    ].T
    fields = {
        "start": start - target.origins[chains],
        "end": end - target.origins[chains],
        "source_id": source_ids.take(target.rows[chains]),
        "source_start": source_start - source.origins[chains],
        "source_end": source_end - source.origins[chains],
        "edits": edits,
    }
    return _lists(
        pa.record_batch(fields).to_struct_array(), target.rows[chains], len(source_ids)
    )


def _lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(num_rows + 1)), values
    )
