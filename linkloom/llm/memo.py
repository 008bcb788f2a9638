"""A fixed-size cache of token ids for short segments, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from linkloom.llm.arrays import GOLDEN_RATIO, RaggedArray
from linkloom.plans.packed import mix_bits

_KEY_WORDS = 3
_MAX_PROBES = 4
# Keys are padded with 0xFF, which never occurs in UTF-8. Masks are indexed by bytes used (0 to 8).
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * num_bytes) for num_bytes in range(9)], np.uint64
)


class SegmentCache:
    """An open-addressing hash table keyed by segment bytes, so collisions never cause false hits.

    Uses at most about 50 bytes per slot. The cache is cleared when its id storage is full.
    """

    def __init__(self, dtype: np.dtype, slot_bits: int = 21) -> None:
        self._shift = 64 - slot_bits
        # Each slot holds a key and its entry index. Entry 0 is the sentinel for an empty slot.
        self._slots = np.zeros(
            ((1 << slot_bits) + _MAX_PROBES, _KEY_WORDS + 1), np.uint64
        )
        self._ids = np.zeros(4 << slot_bits, dtype)
        self._byte_offsets = np.zeros(1 << slot_bits, np.int64)
        self._count = 1

    def recall(
        self, segments: RaggedArray, encode: Callable[[RaggedArray], RaggedArray]
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return token ids for distinct ``segments`` and each segment's row index in the result.

        Only cache misses are passed to ``encode``.
        """
        keys = _build_cache_keys(segments)
        is_cacheable = segments.lengths <= 8 * _KEY_WORDS
        slots, entries = self._probe(keys)
        is_hit = (entries > 0) & is_cacheable
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = RaggedArray(
            self._ids.view(np.uint8), self._byte_offsets[: self._count + 1]
        ).to_binary()
        chunks = [RaggedArray.of_bytes(cached_ids.take(entries[hits]), self._ids.dtype)]
        chunks.append(encode(segments.take(misses)))
        insert_idx = np.flatnonzero(is_cacheable[misses])
        self._store(
            slots[misses[insert_idx]],
            keys[misses[insert_idx]],
            chunks[1].take(insert_idx),
        )
        rows = np.empty(len(segments), np.int32)
        rows[np.concatenate([hits, misses])] = np.arange(len(segments))
        return RaggedArray.concat(chunks), rows

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's slot and entry index by linear probing.

        A missing key gets an empty slot, or the last slot probed if none is empty.
        """
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = mix_bits(hashes * GOLDEN_RATIO + word)
        slots = (hashes >> self._shift).view(np.int64) - 1
        entries = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for _ in range(_MAX_PROBES):
            slots[pending] += 1
            slot_data = self._slots.take(slots[pending], axis=0)
            is_hit = (slot_data[:, :-1] == keys.take(pending, axis=0)).all(axis=1)
            entries[pending[is_hit]] = slot_data[is_hit, -1]
            pending = pending[~is_hit & (slot_data[:, -1] > 0)]
        return slots, entries

    def _store(self, slots: np.ndarray, keys: np.ndarray, ids: RaggedArray) -> None:
        entry_start = self._count
        entry_end = self._count + len(ids)
        itemsize = self._ids.itemsize
        id_start = self._byte_offsets[entry_start] // itemsize
        if entry_end >= len(self._byte_offsets) or id_start + len(ids.values) > len(
            self._ids
        ):
            self._slots[:], self._count = 0, 1
            return
        self._ids[id_start : id_start + len(ids.values)] = ids.values
        self._byte_offsets[entry_start : entry_end + 1] = itemsize * (
            id_start + ids.offsets
        )
        slots, first_idx = np.unique(slots, return_index=True)
        self._slots[slots] = np.column_stack(
            [keys[first_idx], (entry_start + first_idx).view(np.uint64)]
        )
        self._count = entry_end


def _build_cache_keys(segments: RaggedArray) -> np.ndarray:
    """Pack the leading bytes of each segment into ``_KEY_WORDS`` 64-bit integers."""
    padded = np.pad(segments.values, (0, 8 * _KEY_WORDS))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = segments.offsets[:-1]
    lengths = segments.lengths
    word_offsets = range(0, 8 * _KEY_WORDS, 8)
    return np.column_stack(
        [
            words[starts + n] | _PADDING_MASKS[(lengths - n).clip(0, 8)]
            for n in word_offsets
        ]
    )
