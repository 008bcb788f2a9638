"""A static range asymmetric numeral system (rANS) codec with interleaved lanes.

J. Duda, "Asymmetric Numeral Systems", 2013; F. Giesen, "Interleaved Entropy Coders", 2014.

Token ``i`` of a block is assigned to lane ``i % num_lanes``. Each lane has a 64-bit state, all
lanes share one stream of 32-bit words, and each step advances all lanes at once.
"""

from __future__ import annotations

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from linkloom.llm.arrays import ID_TYPE

PRECISION_BITS = 20
STATE_TYPE = np.dtype("<u8")
WORD_TYPE = np.dtype("<u4")

_MAX_LANES = 1024
_STEPS_PER_CHECKPOINT = 512
_IDS_PER_COUNT = 1 << 18
_WORD_BITS = 32
_LOWEST_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the token ids that were written."""


class FrequencyTable:
    """Token frequencies normalized to a total of ``2**PRECISION_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.first_slot = np.cumsum(self.frequency) - self.frequency

    @classmethod
    def of_ids(cls, ids: np.ndarray) -> FrequencyTable:
        """Allocate one slot per distinct token in ``ids``, and the rest in proportion to counts."""
        vocab_size = int(ids.max()) + 1
        chunks = np.array_split(ids, 1 + len(ids) // _IDS_PER_COUNT)
        counts = sum(np.bincount(chunk, minlength=vocab_size) for chunk in chunks)
        scaled_cdf = (
            np.cumsum(counts)
            / len(ids)
            * ((1 << PRECISION_BITS) - np.count_nonzero(counts))
        )
        return cls((counts > 0) + np.diff(np.rint(scaled_cdf), prepend=0))

    @classmethod
    def from_bytes(cls, compressed: bytes) -> FrequencyTable:
        """Deserialize a table written by :meth:`to_bytes`."""
        return cls(np.frombuffer(zlib.decompress(compressed), WORD_TYPE))

    def to_bytes(self) -> bytes:
        """Serialize one 32-bit frequency per token to a zlib stream, which has its own checksum."""
        return zlib.compress(self.frequency.astype(WORD_TYPE))

    @cached_property
    def token_of_slot(self) -> np.ndarray:
        """The slot-to-token lookup table used by the decoder."""
        tokens = np.arange(
            len(self.frequency), dtype=np.min_scalar_type(len(self.frequency))
        )
        return np.repeat(tokens, self.frequency.astype(np.int64))


class Checkpoint(NamedTuple):
    """A decoder seek point, with the checksum of the token ids up to the next checkpoint."""

    first_token: int
    n_tokens: int
    first_word: int
    states: bytes
    ids_crc32: int


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[Checkpoint]]:
    """Encode a block into a word stream and checkpoints. ``table`` must contain all its tokens."""
    num_lanes = min(_MAX_LANES, -(-len(ids) // _STEPS_PER_CHECKPOINT))
    states = np.full(num_lanes, _LOWEST_STATE, STATE_TYPE)
    words, checkpoints, words_written = [], [], 0
    for start in reversed(range(0, len(ids), num_lanes * _STEPS_PER_CHECKPOINT)):
        span = ids[start : start + num_lanes * _STEPS_PER_CHECKPOINT]
        for offset in reversed(range(0, len(span), num_lanes)):
            tokens = span[offset : offset + num_lanes].astype(np.intp)
            frequency = table.frequency.take(tokens)
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= frequency)
            words.append(state[renorm_lanes].astype(WORD_TYPE))
            words_written += len(renorm_lanes)
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS) + remainder + table.first_slot.take(tokens)
            )
        checksum = zlib.crc32(span.astype(ID_TYPE))
        checkpoints.append(
            Checkpoint(start, len(span), -words_written, states.tobytes(), checksum)
        )
    ordered_checkpoints = [
        ckpt._replace(first_word=words_written + ckpt.first_word)
        for ckpt in checkpoints[::-1]
    ]
    return np.concatenate(words[::-1]).tobytes(), ordered_checkpoints


def decode(words: bytes, checkpoint: Checkpoint, table: FrequencyTable) -> np.ndarray:
    """Decode the token ids from ``checkpoint`` to the next one, without reading earlier data."""
    stream = np.frombuffer(words, WORD_TYPE)
    read_pos = checkpoint.first_word
    states = np.frombuffer(checkpoint.states, STATE_TYPE)
    ids = np.empty(checkpoint.n_tokens, ID_TYPE)
    num_lanes = len(states)
    for offset in range(0, len(ids), num_lanes):
        states = states[: len(ids) - offset]
        slots = states & ((1 << PRECISION_BITS) - 1)
        ids[offset : offset + num_lanes] = tokens = table.token_of_slot.take(
            slots.view(np.int64)
        )
        states = table.frequency.take(tokens) * (states >> PRECISION_BITS)
        states += slots - table.first_slot.take(tokens)
        renorm_lanes = np.flatnonzero(states < _LOWEST_STATE)
        if read_pos + len(renorm_lanes) > len(stream):
            raise CorruptBlockError("A block ends before its last id.")
        states[renorm_lanes] = (
            states[renorm_lanes] << _WORD_BITS
            | stream[read_pos : read_pos + len(renorm_lanes)]
        )
        read_pos += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint.ids_crc32:
        raise CorruptBlockError("The decoded ids fail their checksum.")
    return ids
