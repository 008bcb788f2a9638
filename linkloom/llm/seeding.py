"""Encode texts as word codes and extract k-mer seeds for duplicate passage detection.

S. Schleimer, D. Wilkerson and A. Aiken, "Winnowing", 2003.

Texts are ASCII-lowercased and split on ASCII whitespace, and words are compared by 16-bit hash
codes. Two distinct words collide with probability 1/65,536, which fuzzy matching tolerates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from linkloom.llm.arrays import GOLDEN_RATIO, RaggedArray, as_list, split_words
from linkloom.llm.runtime import Columns
from linkloom.plans.packed import mix_bits

CODE_TYPE = np.dtype("<u2")
# Intermediate arrays are many times larger than the codes and should fit in the CPU cache.
CODE_BATCH_BYTES = 128 << 10

_POSITION_MASK = np.uint64((1 << 32) - 1)
_SPARE_WORDS = 20


@dataclass(frozen=True)
class PassageRules:
    """Matching thresholds and seeding parameters for duplicate passage detection.

    Attributes:
        min_words: Minimum passage length in words.
        min_similarity: Minimum fraction of a passage's words that must align without an edit.
        seed_words: Length of a k-mer in words. Every k-mer is used as a seed.
        gap_cost: Chain score penalty per word between two anchors. Each anchor scores 1.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 0.005

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("The shortest passage must hold a whole seed.")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The least similarity must lie above 0 and at most at 1.")

    @property
    def flank(self) -> int:
        """The number of context words initially fetched on each side of a chain."""
        return self.min_words + _SPARE_WORDS


def word_codes(batch: pa.RecordBatch) -> Columns:
    """Replace the ``text`` column of a document batch with per-word hash ``codes``."""
    unique_words, word_indices = split_words(pc.ascii_lower(batch["text"]))
    hashes = map(xxh64_intdigest, as_list(unique_words.cast(pa.large_binary())))
    codes = RaggedArray(
        np.fromiter(hashes, np.uint64).astype(CODE_TYPE)[word_indices.values],
        word_indices.offsets,
    )
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "codes": codes.to_binary(),
    }


def extract_seeds(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    """Extract every k-mer in a document batch, since a near-duplicate may preserve only one.

    Each full-length window is assigned to its minimizer (its smallest k-mer). ``windows`` counts
    the windows assigned to a seed, and the first of them starts ``lead`` words before the seed.
    """
    codes = RaggedArray.of_bytes(batch["codes"], CODE_TYPE)
    row_indices = codes.owners()
    kmers = np.zeros(len(row_indices), np.uint64)
    for offset in range(min(rules.seed_words, len(kmers))):
        kmers[: len(kmers) - offset] += codes.values[offset:]
        kmers *= GOLDEN_RATIO
    mix_bits(kmers)
    remaining_kmers = (
        codes.offsets[row_indices + 1]
        - np.arange(len(row_indices))
        - rules.seed_words
        + 1
    )

    # Pack the position into the low bits of each key so that hash ties go to the earliest k-mer.
    keys = kmers & ~_POSITION_MASK | np.arange(len(kmers), dtype=np.uint64)
    positions = np.flatnonzero(remaining_kmers > 0)
    window_size = rules.min_words - rules.seed_words + 1
    _extend_sliding_minimum(keys, 1, window_size)
    window_starts = np.flatnonzero(remaining_kmers >= window_size)
    minimizers = (keys[window_starts] & _POSITION_MASK).view(np.int64)
    window_starts = np.append(window_starts, 0)
    window_counts = np.bincount(minimizers, minlength=len(kmers))[positions]
    first_window, row_indices = (
        np.cumsum(window_counts) - window_counts,
        row_indices[positions],
    )
    return {
        "seed": kmers[positions].view(np.int64),
        **{name: np.asarray(batch[name])[row_indices] for name in ("doc_id", "digest")},
        "place": (positions - codes.offsets[row_indices]).astype(np.int32),
        "lead": np.where(
            window_counts > 0, positions - window_starts[first_window], 0
        ).astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _extend_sliding_minimum(
    keys: np.ndarray, current_width: int, target_width: int
) -> None:
    """Extend forward sliding-window minima from ``current_width`` to ``target_width`` in place."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        keys[:-step] = np.minimum(keys[:-step], keys[step:])
        current_width += step
