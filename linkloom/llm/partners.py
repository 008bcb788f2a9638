"""Find alternative sources (partners) for seeds whose first occurrence produced no passage.

A fuzzy passage contains at least two exact runs of ``PAYING_RUN`` words. Seed occurrences are
therefore indexed by their surrounding runs, so those sharing only one common line are never
compared. If those runs are also frequent, an occurrence is looked up by its rarest bigrams or words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from linkloom.llm.alignment import PAYING_RUN, Alignment, align_chain, collinear_chains
from linkloom.llm.anchors import DOCUMENT, explode_lists
from linkloom.llm.arrays import GOLDEN_RATIO, RaggedArray, factorize_pairs
from linkloom.llm.runtime import (
    Batches,
    Columns,
    split_batches_by_bytes,
    iter_run_ranges,
)
from linkloom.llm.seeding import CODE_TYPE, PassageRules
from linkloom.plans.packed import (
    argsort_hashes,
    mark_run_starts,
    ranges,
    mix_bits,
    take,
)

OCCURRENCES = ["seed", "place", "is_open"]
CONTEXT_INPUT = [*DOCUMENT, *OCCURRENCES, "codes"]
CONTEXT_SCHEMA = (
    "seed long, doc_id long, digest long, place int, is_open boolean, words binary"
)
PARTNER_SCHEMA = "doc_id long, digest long, place int, source_id long, source_digest long, source_place int"
_CONTEXTS_AT_ONCE = 8192
_ROWS_AT_ONCE = 2048
_PAIRS_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 1 << 18
_SIEVE_BITS = 11
_SLOT_BITS = 10
# Indexing the words of a row takes about as long as testing this many candidates.
_INDEX_COST = 12
_MIXER = np.uint32(0x9E3779B1)
_ROUNDING = 1e-3


def extract_document_contexts(
    rules: PassageRules, doc_id, digest, seeds, places, is_open, codes
) -> Iterator[tuple]:
    """Yield the rows of :func:`extract_seed_contexts` for a single document."""
    document = doc_id, digest, list(seeds), list(places), list(is_open), codes
    batch = pa.record_batch([[value] for value in document], names=CONTEXT_INPUT)
    for columns in extract_seed_contexts(rules, [batch]):
        yield from zip(*(values.tolist() for values in columns.values()))


def extract_seed_contexts(
    rules: PassageRules, batches: Batches, number: int = 0, num_passes: int = 1
) -> Iterator[Columns]:
    """Yield the seed occurrences assigned to pass ``number``, with their context windows.

    In repetitive text, a seed can overlap itself. Two such spans can always be aligned at their
    starts or ends, so only the first and last occurrence of each span are kept.
    """
    for batch in split_batches_by_bytes(batches, column="codes"):
        codes, occurrences = RaggedArray.of_bytes(
            batch["codes"], CODE_TYPE
        ), explode_lists(batch, [], OCCURRENCES)
        rows = np.repeat(np.arange(len(batch)), batch["place"].value_lengths())
        occurrences = take(
            {**occurrences, "row": rows}, occurrences["seed"] % num_passes == number
        )
        order = np.lexsort([occurrences[name] for name in ("place", "seed", "row")])
        seeds, places, is_open, rows = take(occurrences, order).values()
        is_start = mark_run_starts(rows, seeds) | (
            np.diff(places, prepend=0) >= rules.seed_words
        )
        is_open = np.logical_or.reduceat(is_open, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
        endpoints = np.flatnonzero(is_start | np.roll(is_start, -1))
        windows = sliding_window_view(
            np.pad(codes.values, (0, 2 * rules.flank)), 2 * rules.flank
        )
        for start in range(0, len(endpoints), _CONTEXTS_AT_ONCE):
            chunk = endpoints[start : start + _CONTEXTS_AT_ONCE]
            doc_rows, window_starts = rows[chunk], np.maximum(
                places[chunk] - rules.flank, 0
            )
            lengths = (
                np.minimum(places[chunk] + rules.flank, codes.lengths[doc_rows])
                - window_starts
            )
            words = windows[codes.offsets[doc_rows] + window_starts][
                _prefix_mask(lengths, 2 * rules.flank)
            ]
            yield {
                "seed": seeds[chunk],
                **{name: batch[name].take(doc_rows) for name in DOCUMENT},
                "place": places[chunk],
                "is_open": is_open[chunk],
                "words": RaggedArray.of_lengths(words, lengths).to_binary(),
            }


def find_partners(rules: PassageRules, batches: Batches) -> Iterator[Columns]:
    """Pair each open occurrence with the earlier occurrences that could share a passage with it.

    ``batches`` must contain contexts sorted by seed, document and place. Earlier occurrences are
    emitted in order, stopping at the first that is guaranteed to produce a passage.
    """
    for batch in _coalesce_batches(
        _filter_candidate_contexts(rules, batch) for batch in _rebatch_by_seed(batches)
    ):
        if pairs := list(_SeedContexts(rules, batch).pairs()):
            query, source = (batch.take(list(rows)) for rows in zip(*pairs))
            yield {
                **{name: query[name] for name in ("doc_id", "digest", "place")},
                "source_id": source["doc_id"],
                "source_digest": source["digest"],
                "source_place": source["place"],
            }


def align_partners(
    rules: PassageRules,
    doc_id,
    digest,
    source_id,
    places,
    source_places,
    codes,
    source_codes,
) -> Iterator[tuple]:
    """Align two full documents and yield the passages covering the seeds at the given anchors."""
    words, source = (np.frombuffer(side, CODE_TYPE) for side in (codes, source_codes))
    pending, passages = list(zip(places, source_places)), []
    while pending:
        # A chain allows one anchor per position, so defer the rest to a later iteration.
        anchors = dict(reversed(pending))
        pending = [
            (place, source_place)
            for place, source_place in pending
            if anchors[place] != source_place
        ]
        for start, end, *rest in _find_covering_passages(rules, words, source, anchors):
            passages.append((start, end, source_id, *rest))
            pending = [
                anchor
                for anchor in pending
                if not start <= anchor[0] <= end - rules.seed_words
            ]
    if passages:
        yield doc_id, digest, passages


def _find_covering_passages(
    rules: PassageRules,
    codes: np.ndarray,
    source_codes: np.ndarray,
    target_anchors: dict[int, int],
) -> Iterator[Alignment]:
    """Chain all seeds shared by the texts and yield passages covering any of ``target_anchors``."""
    seed_length, words, source = rules.seed_words, codes.tolist(), source_codes.tolist()
    kmers, source_kmers = (
        zip(*(side[offset:] for offset in range(seed_length)))
        for side in (words, source)
    )
    kmer_index, anchors = defaultdict(list), []
    for place, kmer in enumerate(source_kmers):
        kmer_index[kmer].append(place)
    shift = target_anchors[min(target_anchors)] - min(target_anchors)
    for place, kmer in enumerate(kmers):
        if place in target_anchors:
            shift = target_anchors[place] - place
        if source_places := kmer_index.get(kmer):
            # If the source repeats a seed, use the occurrence closest to the target anchor's diagonal.
            index = bisect_left(source_places, place + shift)
            nearest = source_places[max(index - 1, 0) : index + 1]
            anchors.append(
                (
                    place,
                    min(
                        nearest,
                        key=lambda source_place: abs(source_place - place - shift),
                    ),
                )
            )
    words, source = codes.data, source_codes.data
    for chain in collinear_chains(anchors, rules.gap_cost):
        if target_places := [place for place, _ in chain if place in target_anchors]:
            for passage in align_chain(
                words, source, chain, rules.min_words, rules.min_similarity
            ):
                if any(
                    passage.start <= place <= passage.end - seed_length
                    for place in target_places
                ):
                    yield passage


def _rebatch_by_seed(batches: Batches) -> Batches:
    """Regroup rows into small batches, keeping all occurrences of a seed together."""
    buffer = []
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        for start, end in iter_run_ranges(seeds.searchsorted(seeds) // _ROWS_AT_ONCE):
            if buffer and buffer[-1]["seed"][-1].as_py() != seeds[start]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches to amortise the per-batch search overhead."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with ``width`` columns where the first ``counts[i]`` of row ``i`` are true."""
    return np.tri(width + 1, width, -1, bool)[counts]


def _count_preceding_duplicates(sorted_values: np.ndarray) -> np.ndarray:
    """Count the equal values preceding each element of a sorted array."""
    indices = np.arange(len(sorted_values), dtype=np.int32)
    return indices - np.maximum.accumulate(indices * mark_run_starts(sorted_values))


def _build_inverted_index(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build posting lists of the rows containing each repeated 32-bit hash.

    Also returns, for each cell, the number of earlier rows with the same hash and its offset in
    the postings. The offset is only set for the first occurrence of a hash within a row.
    """
    entries = np.column_stack([np.arange(hashes.size, dtype="<u4"), hashes.ravel()])
    entries.view("<u8").sort(axis=0)
    is_start = mark_run_starts(entries[:, 1])
    is_repeated = ~(is_start & np.append(is_start[1:], True))
    cells = entries[:, 0][is_repeated]
    sorted_hashes = entries[:, 1][is_repeated]
    is_new = mark_run_starts(sorted_hashes, cells // hashes.shape[1])
    prior_counts, offsets = np.zeros((2, *hashes.shape), np.int32)
    prior_counts.ravel()[cells] = _count_preceding_duplicates(sorted_hashes[is_new])[
        is_new.cumsum(dtype=np.int32) - 1
    ]
    offsets.ravel()[cells[is_new]] = np.arange(is_new.sum(), dtype=np.int32)
    return cells[is_new] // hashes.shape[1], prior_counts, offsets


def _prefix_filter_lookups(
    hashes: np.ndarray, rows: np.ndarray, meets_threshold: Callable
) -> tuple[np.ndarray, ...]:
    """Look up ``rows`` by enough of their rarest hashes that the rest fail ``meets_threshold``."""
    postings, prior_counts, offsets = _build_inverted_index(hashes)
    prior_counts = prior_counts[rows]
    offsets = offsets[rows]
    cutoffs = np.zeros((len(rows), 1), np.int32)
    active = np.arange(len(rows))
    while len(
        active := active[meets_threshold(prior_counts[active] > cutoffs[active])]
    ):
        cutoffs[active] = 2 * cutoffs[active] + 1
    is_rare = (offsets > 0) & (prior_counts > 0) & (prior_counts <= cutoffs)
    return (
        postings,
        rows[is_rare.nonzero()[0]],
        (offsets - prior_counts)[is_rare],
        prior_counts[is_rare],
    )


def _run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    """Return, for each element of a sorted array, the number of times its value occurs."""
    lengths = np.diff(
        np.flatnonzero(mark_run_starts(sorted_values)), append=len(sorted_values)
    )
    return np.repeat(lengths, lengths)


def _filter_pairs(
    predicate: Callable, rows: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that satisfy ``predicate``, evaluating it in chunks."""
    mask = np.zeros(len(rows), bool)
    for start in range(0, len(rows), _PAIRS_AT_ONCE):
        chunk = slice(start, start + _PAIRS_AT_ONCE)
        mask[chunk] = predicate(rows[chunk], candidates[chunk])
    return rows[mask], candidates[mask]


def _deduplicate_pairs(
    rows: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row pairs in sorted order."""
    pairs = np.sort(rows << 32 | candidates)
    return np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)


def _build_context_matrix(rules: PassageRules, batch: pa.RecordBatch) -> np.ndarray:
    """Build one row of words per context, aligned on the seed and padded with unique sentinels."""
    words = RaggedArray.of_bytes(batch["words"], CODE_TYPE)
    width = 2 * rules.flank + 1
    left_padding = 1 + np.maximum(rules.flank - np.asarray(batch["place"]), 0)
    cells = ~np.arange(len(batch) * width, dtype=np.uint32).reshape(-1, width)
    cells[
        _prefix_mask(left_padding + words.lengths, width)
        ^ _prefix_mask(left_padding, width)
    ] = words.values
    return cells


def _hash_pairs_32(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs to 32 bits, for filters that tolerate false positives from collisions."""
    hashes = first * _MIXER
    hashes ^= second
    hashes *= _MIXER
    return hashes


def _has_enough_shared_bigrams(rules: PassageRules, held: np.ndarray) -> np.ndarray:
    """Check whether each row has a window with enough shared bigrams, as flagged in ``held``."""
    window = rules.min_words - 1
    min_shared = window - 2 * round((1 - rules.min_similarity) * rules.min_words)
    has_enough = (
        np.bitwise_count(np.packbits(held, axis=1)).sum(axis=1, dtype=np.int32)
        >= min_shared
    )
    prefix_sums = np.zeros((has_enough.sum(), held.shape[1] + 1), np.int32)
    held[has_enough].cumsum(axis=1, dtype=np.int32, out=prefix_sums[:, 1:])
    has_enough[has_enough.copy()] = (
        prefix_sums[:, window:] - prefix_sums[:, :-window]
    ).max(axis=1) >= min_shared
    return has_enough


def _split_flanks(cells: np.ndarray) -> np.ndarray:
    """Split rows at the seed into columns: all reversed left flanks, then all right flanks."""
    flank = cells.shape[1] // 2
    return np.hstack([cells.T[flank:0:-1], cells.T[flank + 1 :]]).copy()


def _is_within_edit_budget(
    rules: PassageRules, match_budget: np.ndarray, edge_budget: np.ndarray
) -> np.ndarray:
    """Check whether each row's two flanks reach the minimum length within the edit budget."""
    flank = rules.flank
    max_edit_rate = 1 - rules.min_similarity
    # Every passage contains one under twice the minimum length, which may extend past the context.
    overhang_budget = np.float32(max_edit_rate * max(2 * rules.min_words - flank, 0))
    budget = np.zeros((flank + 1, 2, match_budget.shape[1] // 2), np.float32)
    budget[1:] = np.maximum(match_budget, edge_budget + overhang_budget).reshape(
        flank, 2, -1
    )
    right_suffix_max = np.maximum.accumulate(budget[::-1, 1])[::-1]
    min_right_lengths = np.maximum(rules.min_words - np.arange(flank + 1), 0)
    return (budget[:, 0] + right_suffix_max[min_right_lengths]).max(axis=0) > -_ROUNDING


def _has_enough_matches(rules: PassageRules, held: np.ndarray) -> np.ndarray:
    """Check whether each row would fit the edit budget if all words flagged in ``held`` matched."""
    held = _split_flanks(held)
    min_similarity = np.float32(rules.min_similarity)
    matches = held.cumsum(axis=0, dtype=np.float32)
    required = min_similarity * np.arange(1, rules.flank + 1, dtype=np.float32)[:, None]
    return _is_within_edit_budget(
        rules, np.where(held, matches - required, -np.inf), matches - required[-1]
    )


def _filter_candidate_contexts(
    rules: PassageRules, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Flag query rows in an ``asks`` column and drop the seeds that have none.

    An open context is a query only if the earlier documents together contain enough of its bigrams.
    """
    seeds, doc_ids, digests, _, is_open = map(np.asarray, batch.columns[:5])
    indices = np.arange(len(batch), dtype=np.min_scalar_type(len(batch)))
    document_starts = np.maximum.accumulate(
        indices * mark_run_starts(seeds, doc_ids, digests)
    )
    is_query = is_open & (
        RaggedArray.of_bytes(batch["words"], CODE_TYPE).lengths >= rules.min_words
    )

    # Each seed has its own range of hash slots, which store the first row containing each bigram.
    first_rows = np.full(len(batch) << _SLOT_BITS, len(batch), indices.dtype)
    slot_offsets = seeds.searchsorted(seeds)[:, None] << _SLOT_BITS
    bits = np.minimum(np.log2(_run_lengths(seeds)).astype(np.uint32) + _SLOT_BITS, 32)[
        :, None
    ]
    for start in range(0, len(batch), _PAIRS_AT_ONCE):
        chunk = slice(start, start + _PAIRS_AT_ONCE)
        cells = _build_context_matrix(rules, batch[chunk])
        slots = slot_offsets[chunk] + (
            _hash_pairs_32(cells[:, :-1], cells[:, 1:]) >> 32 - bits[chunk]
        )
        np.minimum.at(
            first_rows, slots.ravel(), np.repeat(indices[chunk], slots.shape[1])
        )
        rows = np.flatnonzero(is_query[chunk])
        is_shared = first_rows.take(slots[rows]) < document_starts[start + rows, None]
        is_shared &= cells[rows, 1:] <= np.iinfo(CODE_TYPE).max
        is_query[start + rows] = _has_enough_shared_bigrams(rules, is_shared)
    return batch.append_column("asks", pa.array(is_query)).filter(
        np.isin(seeds, seeds[is_query])
    )


@lru_cache(maxsize=4096)
def _contexts_share_passage(
    rules: PassageRules,
    codes: bytes,
    place: int,
    source_codes: bytes,
    source_place: int,
) -> bool:
    """Check whether two contexts share a passage covering their seeds.

    Cached because repetitive text produces many identical calls.
    """
    words, source = (np.frombuffer(side, CODE_TYPE) for side in (codes, source_codes))
    return any(_find_covering_passages(rules, words, source, {place: source_place}))


def _remaining_edit_budget(
    own: np.ndarray, source: np.ndarray, max_edit_rate: float, roughly: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column prefix's maximum remaining edit budget, ending at a match and at an edge.

    Cells on an antidiagonal of the edit distance matrix are independent, so they are computed in
    one vectorised step. ``roughly`` gives small-integer upper bounds and is several times faster.
    """
    size, lengths = len(own), np.arange(len(own) + 1)
    prev2, prev, current = np.zeros(
        (3, size + 1, own.shape[1]), np.min_scalar_type(-size - 2)
    )
    max_edits, source, prev[:2] = (
        max_edit_rate * np.maximum.outer(lengths, lengths),
        source[::-1].copy(),
        1,
    )
    max_edits = (
        np.ceil(max_edits).astype(current.dtype)
        if roughly
        else max_edits.astype(np.float32)
    )
    match_budget, edge_budget = np.full((2, *own.shape), -size, max_edits.dtype)
    for diagonal in range(2, 2 * size + 1):
        start = max(diagonal - size, 1)
        end = min(diagonal, size + 1)
        rows = slice(start, end)
        rows_above = slice(start - 1, end - 1)
        is_mismatch = (
            own[rows_above] != source[size - diagonal + start : size - diagonal + end]
        )
        indel_cost = np.minimum(prev[rows_above], prev[rows]) + 1
        np.minimum(
            indel_cost, prev2[rows_above] + is_mismatch.view(np.int8), out=current[rows]
        )
        remaining = (
            max_edits.ravel()[diagonal + size * start :: size][: end - start, None]
            - current[rows]
        )
        if diagonal <= size:
            current[0] = current[diagonal] = diagonal
        else:
            edge_budget[-1] = np.maximum(edge_budget[-1], remaining[-1])
            edge_budget[start - 1] = np.maximum(edge_budget[start - 1], remaining[0])
        remaining = remaining if roughly else np.where(is_mismatch, -np.inf, remaining)
        np.maximum(match_budget[rows_above], remaining, out=match_budget[rows_above])
        prev2, prev, current = prev, current, prev2
    return match_budget, edge_budget


class _SeedContexts:
    """Search index over a batch of contexts, with one row per occurrence, centred on the seed."""

    def __init__(self, rules: PassageRules, batch: pa.RecordBatch) -> None:
        self.rules = rules
        self.words = RaggedArray.of_bytes(batch["words"], CODE_TYPE)
        seeds, doc_ids, digests, places = map(np.asarray, batch.columns[:4])
        self.places = np.minimum(places, rules.flank)
        is_start = mark_run_starts(seeds, doc_ids, digests)
        self.document_starts = np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
        context_ids = factorize_pairs(self.words.distinct()[1], self.places)
        self.first_equal = np.unique(context_ids, return_index=True)[1][context_ids]

        self.cells = _build_context_matrix(rules, batch)
        salts = mix_bits(seeds.astype(np.uint64))
        self.marks = _hash_pairs_32(self.cells[:, :-1], self.cells[:, 1:])
        self.marks += salts.astype(np.uint32)[:, None]
        self._index_runs(salts, np.asarray(batch["asks"]))
        self._choose_lookups(salts.astype(np.uint32))
        self.sieves = np.zeros((len(seeds), 1 << _SIEVE_BITS), bool)
        self.marks = (self.marks >> 32 - _SIEVE_BITS).astype(np.int16)
        np.put_along_axis(self.sieves, self.marks, True, axis=1)

    def _sought_runs(self, is_query: np.ndarray) -> np.ndarray:
        """Return the cell index before each run found in a query row, with some false positives."""
        width = self.cells.shape[1] - PAYING_RUN
        bits = min(int(16 * width * is_query.sum()).bit_length(), 24)
        hashes = _hash_pairs_32(self.marks[:, 1 : width + 1], self.marks[:, -width:])
        hashes >>= 32 - bits
        is_query_hash = np.zeros(1 << bits, bool)
        is_candidate = np.zeros(self.cells.shape, bool)
        is_query_hash[hashes[is_query]] = True
        is_word = self.cells <= np.iinfo(CODE_TYPE).max
        is_candidate[:, :width] = (
            is_query_hash[hashes] & is_word[:, 1 : width + 1] & is_word[:, -width:]
        )
        return np.flatnonzero(is_candidate)

    def _index_runs(self, salts: np.ndarray, is_query: np.ndarray) -> None:
        """Index the runs that repeat around a seed and select the probe runs for each query row."""
        cell_indices = self._sought_runs(is_query)
        width = self.cells.shape[1]
        run_hashes = salts[cell_indices // width]
        for offset in range(1, PAYING_RUN + 1):
            run_hashes += self.cells.ravel()[offset:].take(cell_indices)
            run_hashes *= GOLDEN_RATIO
        run_order = argsort_hashes(run_hashes)
        is_start = mark_run_starts(run_hashes[run_order])
        run_order = run_order[~(is_start & np.append(is_start[1:], True))]
        cell_indices = cell_indices[run_order]
        run_hashes = run_hashes[run_order]
        self.rows, prior_counts = cell_indices // width, _count_preceding_duplicates(
            run_hashes
        )
        self.before = self.cells.take(cell_indices)

        # A shared run starts where the words match but the preceding words differ.
        extended_hashes = (run_hashes + self.before) * GOLDEN_RATIO
        extended_order = argsort_hashes(extended_hashes)
        start_counts = prior_counts.copy()
        start_counts[extended_order] -= _count_preceding_duplicates(
            extended_hashes[extended_order]
        )
        is_majority = np.empty(len(run_hashes), bool)
        is_majority[extended_order] = (
            2 * _run_lengths(extended_hashes[extended_order])
            > _run_lengths(run_hashes)[extended_order]
        )
        self._list_earlier(prior_counts, is_majority)
        probes = np.flatnonzero((start_counts > 0) & is_query[self.rows])
        probes = probes[
            np.lexsort([cell_indices[probes], -start_counts[probes], self.rows[probes]])
        ]
        # A partner shares at least two runs, so each row's most frequent probe can be dropped.
        self.probes = probes[~mark_run_starts(self.rows[probes])]

    def _list_earlier(self, prior_counts: np.ndarray, is_majority: np.ndarray) -> None:
        """Store each run's earlier matches as ``counts`` entries of ``listed``, starting at ``firsts``.

        Within a common line, nearly all equal runs follow the same word. A shared run cannot start
        at a pair of these majority occurrences, so they are only paired with minority ones.
        """
        run_indices = np.arange(len(prior_counts))
        minority_counts = np.cumsum(~is_majority)
        self.run_starts = starts = run_indices - prior_counts
        minority_offsets = minority_counts[starts] - ~is_majority[starts]
        self.listed = np.concatenate([run_indices, run_indices[~is_majority]])
        self.firsts = np.where(is_majority, len(run_indices) + minority_offsets, starts)
        self.counts = np.where(
            is_majority, minority_counts - minority_offsets, prior_counts
        )

    def _choose_lookups(self, salts: np.ndarray) -> None:
        """Choose the lookup strategy that produces the fewest candidates for each query row.

        A partner contains one of the row's probes, one of its rare bigrams, and one of its rare
        words on the same side of the seed, so any of these can be the lookup key. Each entry of
        ``askers`` gets ``counts`` candidate rows in ``listed``, starting at ``firsts``.
        """
        self.listed, self.askers = self.rows[self.listed], self.rows[self.probes]
        self.firsts, self.counts = self.firsts[self.probes], self.counts[self.probes]
        if self.counts.sum() > _INDEX_COST * len(salts):
            self._prefer_rare(self.marks, _has_enough_shared_bigrams)
        if self.counts.sum() > _INDEX_COST * len(salts):
            is_right_flank = np.arange(self.cells.shape[1]) > self.rules.flank
            self._prefer_rare(
                _hash_pairs_32(salts[:, None] + is_right_flank, self.cells),
                _has_enough_matches,
            )

    def _prefer_rare(self, hashes: np.ndarray, meets_threshold: Callable) -> None:
        """Switch rows to lookups by their rarest ``hashes`` where that produces fewer candidates."""
        costs = np.bincount(self.askers, self.counts, len(hashes))
        rows = np.flatnonzero(costs)
        meets_threshold = partial(meets_threshold, self.rules)
        # With very permissive rules, a partner need not share any hash.
        if meets_threshold(np.zeros(hashes[:1].shape, bool))[0]:
            return
        postings, query_rows, offsets, counts = _prefix_filter_lookups(
            hashes, rows, meets_threshold
        )
        is_cheaper = np.bincount(query_rows, counts, len(costs)) < costs
        keep_mask = ~is_cheaper[self.askers]
        add_mask = is_cheaper[query_rows]
        query_rows = np.append(self.askers[keep_mask], query_rows[add_mask])
        order = query_rows.argsort()
        self.firsts = np.append(
            self.firsts[keep_mask], len(self.listed) + offsets[add_mask]
        )[order]
        self.counts = np.append(self.counts[keep_mask], counts[add_mask])[order]
        self.listed, self.askers = np.append(self.listed, postings), query_rows[order]

    def pairs(self) -> Iterator[tuple[int, int]]:
        """Yield the ``(query row, source row)`` pairs to align."""
        query_offsets = (np.cumsum(self.counts) - self.counts) * mark_run_starts(
            self.askers
        )
        for start, end in iter_run_ranges(
            np.maximum.accumulate(query_offsets) // _CANDIDATES_AT_ONCE
        ):
            yield from self._first_alike(*self._candidates(slice(start, end)))

    def _candidates(self, lookups: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct pairs of a query row and a candidate from an earlier document."""
        rows = np.repeat(self.askers[lookups], self.counts[lookups])
        candidates = self.listed[ranges(self.firsts[lookups], self.counts[lookups])]
        is_earlier = candidates < self.document_starts[rows]
        return _deduplicate_pairs(rows[is_earlier], candidates[is_earlier])

    def _first_alike(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the pairs that could align, stopping at each row's first confirmed match."""
        is_resolved = np.zeros(len(self.places), bool)
        limit = _PAIRS_AT_ONCE // 16
        while len(rows):
            in_batch = _count_preceding_duplicates(rows) < limit
            pairs = self._aligning(
                *_filter_pairs(self._pass_sieves, rows[in_batch], candidates[in_batch])
            )
            for row, candidate in zip(
                *(side.tolist() for side in _filter_pairs(self._share_probe, *pairs))
            ):
                if not is_resolved[row]:
                    yield row, candidate
                    is_resolved[row] = self._is_certain(row, candidate)
            is_pending = ~in_batch & ~is_resolved[rows]
            rows = rows[is_pending]
            candidates = candidates[is_pending]
            limit = 8 * limit

    def _aligning(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that could align, testing duplicate context pairs only once."""
        canonical_pairs = self.first_equal[rows], self.first_equal[candidates]
        query_rows, source_rows = _deduplicate_pairs(*canonical_pairs)
        for predicate in (
            partial(self._could_align, roughly=True),
            self._are_alike,
            self._could_align,
        ):
            query_rows, source_rows = _filter_pairs(predicate, query_rows, source_rows)
        mask = np.isin(
            canonical_pairs[0] << 32 | canonical_pairs[1],
            query_rows << 32 | source_rows,
        )
        return rows[mask], candidates[mask]

    @cached_property
    def _run_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The probe rows, packed ``(run, row)`` keys, and cumulative count of changes in ``before``."""
        keys = self.run_starts << 32 | self.rows
        return self.rows[self.probes], keys, np.cumsum(mark_run_starts(self.before))

    def _share_probe(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Check whether each pair has a shared run starting at one of the query row's probes."""
        query_rows, keys, change_counts = self._run_keys
        starts, ends = (
            query_rows.searchsorted(rows, side) for side in ("left", "right")
        )
        probes = RaggedArray.of_lengths(
            self.probes[ranges(starts, ends - starts)], ends - starts
        )
        lookup_keys = self.run_starts[probes.values] << 32 | candidates[probes.owners()]
        first = keys.searchsorted(lookup_keys)
        last = keys.searchsorted(lookup_keys, "right") - 1
        preceding_differs = self.before[last] != self.before[probes.values]
        preceding_differs |= (
            change_counts[last] > change_counts[np.minimum(first, last)]
        )
        return probes.sums((first <= last) & preceding_differs) > 0

    def _word_pairs(self, rows: np.ndarray | slice) -> np.ndarray:
        return (
            self.cells[rows, :-1] * GOLDEN_RATIO + self.cells[rows, 1:]
        ) * GOLDEN_RATIO

    def _pass_sieves(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Approximate :meth:`_are_alike` with a cheap prefilter that allows false positives."""
        slots = self.marks[rows] + (candidates << _SIEVE_BITS)[:, None]
        return _has_enough_shared_bigrams(self.rules, self.sieves.take(slots))

    def _are_alike(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Check whether each candidate contains enough bigrams from one window of its query row."""
        bigrams = np.hstack([self._word_pairs(candidates), self._word_pairs(rows)])
        width = bigrams.shape[1]
        # Store the column index in the low bits so that the candidate's bigrams sort first on ties.
        column_mask = np.uint64((1 << width.bit_length()) - 1)
        keys = np.sort(
            bigrams & ~column_mask | np.arange(width, dtype=np.uint64), axis=1
        )
        columns = (keys & column_mask).view(np.int64)
        is_start = mark_run_starts((keys & ~column_mask).ravel())
        is_start[::width] = True
        is_shared_sorted = (columns.ravel()[is_start] < width // 2)[
            np.cumsum(is_start) - 1
        ]
        is_shared = np.empty(bigrams.shape, bool)
        np.put_along_axis(
            is_shared, columns, is_shared_sorted.reshape(bigrams.shape), axis=1
        )
        return _has_enough_shared_bigrams(self.rules, is_shared[:, width // 2 :])

    def _could_align(
        self, rows: np.ndarray, candidates: np.ndarray, roughly=False
    ) -> np.ndarray:
        """Check whether an alignment through the seed can meet the minimum length and edit budget."""
        dtype = CODE_TYPE if roughly else self.cells.dtype
        query, source = (
            _split_flanks(self.cells[side].astype(dtype)) for side in (rows, candidates)
        )
        budgets = _remaining_edit_budget(
            query, source, 1 - self.rules.min_similarity, roughly
        )
        return _is_within_edit_budget(self.rules, *budgets)

    def _is_certain(self, row: int, other: int) -> bool:
        """Check whether the context windows alone contain a shared passage covering the seed."""
        query, source = (
            (self.words[i].tobytes(), int(self.places[i])) for i in (row, other)
        )
        return _contexts_share_passage(self.rules, *query, *source)
