"""Order-preserving packing of documents into training sequences with minimum-cost cuts."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import ID_TYPE, RaggedArray, lengths_to_offsets
from linkloom.llm.runtime import Batches, Columns, map_batches
from linkloom.llm.shards import (
    SHARD_BYTES,
    TokenRun,
    partition_into_shards,
    encode_token_runs,
)
from linkloom.llm.vocabulary import load_vocabulary

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

# A task holds one run of this many tokens in memory at a time. Cuts are optimal within each run.
_RUN_TOKENS = 8_000_000
_TOKENS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class CutCosts:
    """Penalties for cutting inside a document, in padding tokens. Document boundaries have none.

    Attributes:
        sentence: Penalty for a cut at a sentence or line boundary.
        truncation: Penalty for a mid-sentence cut.
        truncation_step: Number of tokens between candidate mid-sentence cuts.
    """

    sentence: int = 16
    truncation: int = 64
    truncation_step: int = 64


def pack_documents(
    documents_df: DataFrame,
    tokenizer: str,
    eos_id: int,
    window: int = 2048,
    costs: CutCosts = CutCosts(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into sequences of at most ``window`` tokens.

    Returns ``(sequence_id, n_tokens, ids, pieces)``. ``ids`` holds little-endian unsigned 32-bit
    integers without padding. Each piece covers ``length`` tokens from position ``start`` of a
    document with ``doc_tokens`` tokens, and begins at ``offset`` in the sequence. Sequence ids
    increase in ``doc_id`` order but are not consecutive.

    ``eos_id`` is appended to every document, so a null or empty text produces only that token. No
    rows are dropped: null ids sort first, and rows with the same id are ordered by text. Long
    documents span as many sequences as needed.
    """
    if window < 1:
        raise ValueError(f"A window must hold at least one token, not {window}.")

    def pack_shard(shard: Batches) -> Iterator[Columns]:
        num_sequences = 0
        for run in encode_token_runs(
            shard, load_vocabulary(tokenizer), eos_id, _RUN_TOKENS
        ):
            sentence_ends = _find_sentence_ends(run.ids.values, tokenizer)
            cuts = find_optimal_cuts(
                *find_cut_candidates(run.ids.offsets, sentence_ends, window, costs),
                window,
            )
            batch_size = max(1, _TOKENS_PER_BATCH // window)
            for start in range(0, len(cuts) - 1, batch_size):
                yield _build_sequences(
                    run, cuts[start : start + batch_size + 1], num_sequences + start
                )
            num_sequences += len(cuts) - 1

    return map_batches(
        partition_into_shards(documents_df, shard_bytes), pack_shard, SEQUENCE_SCHEMA
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output to one row per piece, with ``sequence_id`` and its ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = F.expr(
        f"substring(ids, int(1 + {bytes_per_id} * offset), int({bytes_per_id} * length))"
    )
    return sequences_df.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def find_cut_candidates(
    document_ends: np.ndarray, sentence_ends: np.ndarray, window: int, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cut positions, starting at 0, and their penalties."""
    boundaries = _merged(document_ends, sentence_ends)
    step = min(costs.truncation_step, window)
    counts = (np.diff(boundaries) - 1) // step
    offsets = lengths_to_offsets(counts)
    base_positions = np.repeat(boundaries[:-1] - step * offsets[:-1], counts)
    mid_sentence_cuts = base_positions + step * np.arange(1, len(base_positions) + 1)
    positions = _merged(boundaries, mid_sentence_cuts)
    penalties = np.full(len(positions), costs.sentence)
    penalties[np.searchsorted(positions, mid_sentence_cuts)] = costs.truncation
    penalties[np.searchsorted(positions, document_ends)] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the cut positions, including both endpoints, that minimise padding plus penalties.

    Total padding is ``window`` per sequence minus a constant, so the cost of a cut is the sum of
    ``window``, its penalty and the minimum cost over the preceding window. A monotonic queue keeps
    that sliding-window minimum at its head. Ties go to the later position.
    """
    queue = deque([(0, int(positions[0]), 0)])
    backpointers = [0]
    candidates = zip(positions[1:].tolist(), (window + penalties[1:]).tolist())
    for index, (position, cost) in enumerate(candidates, start=1):
        while queue[0][1] < position - window:
            queue.popleft()
        min_cost, _, best_index = queue[0]
        cost += min_cost
        backpointers.append(best_index)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(backpointers[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union of two sorted arrays. A stable sort merges them in linear time."""
    combined = np.sort(np.concatenate([left, right]), kind="stable")
    return combined[np.diff(combined, prepend=-1) > 0]


@lru_cache(maxsize=4)
def _classify_tokens(tokenizer: str) -> tuple[np.ndarray, ...]:
    """Return masks of tokens that end a sentence, end one before whitespace, or start with whitespace."""
    patterns = (r"[\n。！？]$", r"""[.!?…]["')\]”]*$""", r"^\s")
    token_strings = load_vocabulary(tokenizer).spellings
    return tuple(
        np.asarray(pc.match_substring_regex(token_strings, pattern))
        for pattern in patterns
    )


def _find_sentence_ends(ids: np.ndarray, tokenizer: str) -> np.ndarray:
    ends_sentence, may_end_sentence, has_leading_space = _classify_tokens(tokenizer)
    candidates = np.flatnonzero((ends_sentence | may_end_sentence)[ids[:-1]])
    return (
        1
        + candidates[
            ends_sentence[ids[candidates]] | has_leading_space[ids[candidates + 1]]
        ]
    )


def _build_sequences(run: TokenRun, cuts: np.ndarray, start_index: int) -> Columns:
    """Build the sequences between consecutive ``cuts``, along with their document pieces."""
    doc_offsets = run.ids.offsets
    piece_bounds = _merged(
        cuts, doc_offsets[slice(*np.searchsorted(doc_offsets, cuts[[0, -1]]))]
    )
    doc_indices = np.searchsorted(doc_offsets, piece_bounds[:-1], "right") - 1
    sequence_indices = np.searchsorted(cuts, piece_bounds[:-1], "right") - 1
    pieces = {
        "doc_id": run.doc_ids.take(doc_indices),
        "start": piece_bounds[:-1] - doc_offsets[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": run.ids.lengths[doc_indices],
        "offset": piece_bounds[:-1] - cuts[sequence_indices],
    }
    ids = RaggedArray(
        run.ids.values[cuts[0] : cuts[-1]].astype(ID_TYPE), cuts - cuts[0]
    )
    return {
        "sequence_id": (run.shard << 32) + start_index + np.arange(len(ids)),
        "n_tokens": ids.lengths,
        "ids": ids.to_binary(),
        "pieces": pa.ListArray.from_arrays(
            np.searchsorted(piece_bounds, cuts),
            pa.record_batch(pieces).to_struct_array(),
        ),
    }
