"""Ragged arrays backed by flat NumPy arrays, with related hashing utilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array.

    Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype = np.uint8) -> RaggedArray:
        """View a string or binary column as rows of ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concat(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of ``arrays`` in order."""
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, start: int, end: int) -> RaggedArray:
        """Return a view of the rows in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        return RaggedArray.of_bytes(self.to_binary().take(indices), self.values.dtype)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` within each row, given one weight per value."""
        totals = np.zeros(
            len(self), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the rows, returning distinct binary values and each row's index."""
        encoded = pc.dictionary_encode(self.to_binary())
        return encoded.dictionary, encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding each row's raw bytes."""
        itemsize = self.values.itemsize
        offsets = self.offsets * itemsize if itemsize > 1 else self.offsets
        buffers = [offsets, np.ascontiguousarray(self.values)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


def as_list(column: pa.Array) -> list:
    """Convert a numeric, string or list column to a list, several times faster than ``to_pylist``."""
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_list(column.type):
        values = as_list(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    return column.to_numpy(zero_copy_only=False).tolist()


def with_prefix(texts: pa.Array, prefix: str) -> pa.Array:
    """Prepend ``prefix`` to every non-empty text."""
    if not prefix:
        return texts
    prefix, separator = (pa.scalar(value, texts.type) for value in (prefix, ""))
    prefixed = pc.binary_join_element_wise(prefix, texts, separator)
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the vocabulary and each text's word indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = pc.dictionary_encode(words)
    lengths = RaggedArray(
        is_nonempty, word_lists.offsets.to_numpy().astype(np.int64)
    ).sums(is_nonempty)
    return encoded.dictionary, RaggedArray.of_lengths(
        encoded.indices.to_numpy()[is_nonempty], lengths
    )


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct pair from two arrays of 32-bit integers."""
    return pc.dictionary_encode(
        pa.array(first.astype(np.int64) << 32 | second)
    ).indices.to_numpy()
