"""Combiners that aggregate the messages between two page blocks, first by star, then by page.

A star is a group of edges that share an endpoint. Each block stores its star ``members`` as two
parallel arrays: the page indices in ``pages``, and their ascending star indices in ``stars``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from linkloom.plans.packed import (
    Arrays,
    concat,
    argsort_hashes,
    mark_run_starts,
    ranges,
    take,
)

IncomingMessages = Iterable[tuple[Arrays, Arrays]]


class Combiner(Protocol):
    """The map-side and reduce-side phases of an aggregation over edges."""

    def collect(self, members: Arrays, outgoing: Arrays) -> Arrays:
        """Aggregate values by star for another block. An empty result skips the message."""

    def deliver(
        self, messages: IncomingMessages, template: Arrays, num_pages: int
    ) -> Arrays:
        """Aggregate messages by page. ``template`` holds zero-length slices of the sent arrays."""


@dataclass(frozen=True)
class ScalarCombiner:
    """Reduce each named array to one scalar per page. Pages without messages get 0."""

    operation: np.ufunc

    def collect(self, members: Arrays, outgoing: Arrays) -> Arrays:
        page_idx = members["pages"].astype(np.intp)
        star_idx = members["stars"].astype(np.intp)
        payload = _allocate_zeros(outgoing, star_idx[-1] + 1)
        for name, values in outgoing.items():
            self.operation.at(payload[name], star_idx, values.take(page_idx))
        return payload

    def deliver(
        self, messages: IncomingMessages, template: Arrays, num_pages: int
    ) -> Arrays:
        received = _allocate_zeros(template, num_pages)
        for members, payload in messages:
            page_idx = members["pages"].astype(np.intp)
            star_idx = members["stars"].astype(np.intp)
            for name, values in payload.items():
                self.operation.at(received[name], page_idx, values.take(star_idx))
        return received


SUMS = ScalarCombiner(np.add)
MAXIMA = ScalarCombiner(np.maximum)


class MaskedSumCombiner:
    """Sum one array per bit, keyed by bit index. A star only sends the bits set in ``masks``.

    An edge's mask must be the bitwise AND of its endpoints' masks. A page must send 0 for its
    unset bits and ignore any values it receives for them.
    """

    def collect(self, members: Arrays, outgoing: Arrays) -> Arrays:
        masks = members["masks"][members["stars"]]
        payload = {}
        for bit, values in outgoing.items():
            page_idx, star_idx = self._members_with(members, masks, bit)
            payload[bit] = np.bincount(star_idx, values.take(page_idx)).astype(
                values.dtype, copy=False
            )
        return payload

    def deliver(
        self, messages: IncomingMessages, template: Arrays, num_pages: int
    ) -> Arrays:
        received = _allocate_zeros(template, num_pages)
        for members, payload in messages:
            masks = members["masks"][members["stars"]]
            for bit, values in payload.items():
                page_idx, star_idx = self._members_with(members, masks, bit)
                np.add.at(received[bit], page_idx, values.take(star_idx))
        return received

    @staticmethod
    def _members_with(
        members: Arrays, masks: np.ndarray, bit: str
    ) -> tuple[np.ndarray, ...]:
        member_idx = np.flatnonzero(masks & 1 << int(bit) != 0)
        return (
            members["pages"][member_idx],
            np.cumsum(mark_run_starts(members["stars"][member_idx])) - 1,
        )


@dataclass(frozen=True)
class RowCombiner:
    """Merge the ``rows`` of pages flagged as ``senders``. Zero must be the merge identity."""

    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def collect(self, members: Arrays, outgoing: Arrays) -> Arrays:
        member_idx = np.flatnonzero(outgoing["senders"][members["pages"]])
        star_idx, rows = self._merged(
            members["stars"][member_idx], outgoing["rows"][members["pages"][member_idx]]
        )
        return {"stars": star_idx, "rows": rows} if len(member_idx) else {}

    def deliver(
        self, messages: IncomingMessages, template: Arrays, num_pages: int
    ) -> Arrays:
        received = _allocate_zeros(template, num_pages)
        for members, payload in messages:
            row_idx = np.full(members["stars"][-1] + 1, -1)
            row_idx[payload["stars"]] = np.arange(len(payload["stars"]))
            row_idx = row_idx[members["stars"]]
            member_idx = np.flatnonzero(row_idx >= 0)
            member_idx = member_idx[members["pages"][member_idx].argsort()]
            page_idx, rows = self._merged(
                members["pages"][member_idx], payload["rows"][row_idx[member_idx]]
            )
            received["rows"][page_idx] = self.merge(received["rows"][page_idx], rows)
            received["senders"][page_idx] = True
        receivers = np.flatnonzero(received["senders"])
        return {"pages": receivers, "rows": received["rows"][receivers]}

    def _merged(
        self, keys: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive rows with the same key using a pairwise tree reduction."""
        is_run_start = mark_run_starts(keys)
        indices = np.arange(len(keys))
        offsets = indices - np.maximum.accumulate(indices * is_run_start)
        pending, stride = indices[~is_run_start], 1
        while len(pending):
            should_merge = offsets[pending] & stride > 0
            merge_idx = pending[should_merge]
            pending = pending[~should_merge]
            rows[merge_idx - stride] = self.merge(
                rows[merge_idx - stride], rows[merge_idx]
            )
            stride *= 2
        return keys[is_run_start], rows[is_run_start]


class KeyedSumCombiner:
    """Sum ``weights`` by ``keys`` over the pages flagged as ``senders``.

    Other arrays must be functionally dependent on the key and are passed through. If all arrays
    are 2-D, each page sends multiple entries. The result has one entry per receiving page (in
    ``pages``) and key.
    """

    def collect(self, members: Arrays, outgoing: Arrays) -> Arrays:
        member_idx = np.flatnonzero(outgoing["senders"].take(members["pages"]))
        if not len(member_idx):
            return {}
        page_idx = members["pages"][member_idx]
        entries = {
            name: values[page_idx].ravel()
            for name, values in outgoing.items()
            if name != "senders"
        }
        member_idx = np.repeat(member_idx, len(entries["keys"]) // len(member_idx))
        if "weights" in members:
            entries["weights"] *= members["weights"][member_idx]
        return sum_by_key({"stars": members["stars"][member_idx], **entries}, "stars")

    def deliver(
        self, messages: IncomingMessages, template: Arrays, num_pages: int
    ) -> Arrays:
        empty_entries = {
            name: values.ravel()
            for name, values in template.items()
            if name != "senders"
        }
        parts = [{**empty_entries, "pages": np.zeros(0, np.int32)}]
        for members, payload in messages:
            starts = members["stars"].searchsorted(payload["stars"])
            sizes = (
                members["stars"].searchsorted(payload.pop("stars"), "right") - starts
            )
            entries = {
                name: np.repeat(values, sizes) for name, values in payload.items()
            }
            member_idx = ranges(starts, sizes)
            if "weights" in members:
                entries["weights"] *= members["weights"][member_idx]
            parts.append({**entries, "pages": members["pages"][member_idx]})
        return sum_by_key(concat(parts), "pages")


def sum_by_key(entries: Arrays, group_column: str) -> Arrays:
    """Sum ``weights`` by ``group_column`` and ``keys``, sorting the result by ``group_column``."""
    key_codes = (
        pa.array(entries["keys"])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )
    group_bits = int(entries[group_column].max(initial=1)).bit_length()
    key_bits = int(key_codes.max(initial=1)).bit_length()
    composite_keys = entries[group_column].astype(np.uint64) << key_bits | key_codes
    order = argsort_hashes(composite_keys << (64 - group_bits - key_bits))
    starts = np.flatnonzero(mark_run_starts(composite_keys[order]))
    totals = np.add.reduceat(
        entries["weights"][order], starts, dtype=entries["weights"].dtype
    )
    return {**take(entries, order[starts]), "weights": totals}


def _allocate_zeros(template: Arrays, size: int) -> Arrays:
    return {
        name: np.zeros((size, *array.shape[1:]), array.dtype)
        for name, array in template.items()
    }
