"""Serialize many small records into one compressed value to avoid per-row shuffle overhead."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.plans.limits import get_shuffle_partitions
from linkloom.plans.tasks import Batches, Columns, map_batches

Arrays = dict[str, np.ndarray]

PACKED_BUCKET_SCHEMA = "bucket int, records binary"


def pack(arrays: Arrays, compress: bool = True) -> bytes:
    """Serialize arrays to bytes. When compressing, first group the bytes by significance."""
    layout = [(name, array.dtype.str, array.shape) for name, array in arrays.items()]
    byte_views = (
        array.ravel().view(np.uint8).reshape(-1, array.itemsize)
        for array in arrays.values()
    )
    body = b"".join(
        (view.T.copy() if compress else view).tobytes() for view in byte_views
    )
    header = json.dumps([layout, len(body), compress]).encode() + b"\n"
    return header + (pa.compress(body, "zstd", asbytes=True) if compress else body)


def unpack(packed: bytes) -> Arrays:
    """Deserialize the arrays written by :func:`pack`."""
    body_offset, arrays = packed.index(b"\n") + 1, {}
    layout, size, is_compressed = json.loads(packed[:body_offset])
    body = memoryview(packed)[body_offset:]
    body = np.frombuffer(
        pa.decompress(body, size, "zstd") if is_compressed else body, np.uint8
    )
    for name, dtype, shape in layout:
        arrays[name] = array = np.empty(shape, dtype)
        stride = array.itemsize if is_compressed else 1
        for byte_offset in range(stride):
            byte_view = array.ravel().view(np.uint8)[byte_offset::stride]
            byte_view[:], body = body[: len(byte_view)], body[len(byte_view) :]
    return arrays


def take(records: Arrays, indices: np.ndarray | slice) -> Arrays:
    """Select the same rows from every array."""
    return {name: values[indices] for name, values in records.items()}


def concat(parts: Sequence[Arrays]) -> Arrays:
    """Concatenate the records of all ``parts`` in order."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def pack_by_bucket(records: Arrays, bucket_ids: np.ndarray) -> Columns:
    """Pack the records of each bucket into one ``PACKED_BUCKET_SCHEMA`` row."""
    order = argsort_hashes(bucket_ids.astype(np.uint64) << np.uint64(32))
    records, bucket_ids = take(records, order), bucket_ids[order]
    starts = np.flatnonzero(mark_run_starts(bucket_ids))
    bucket_bounds = pairwise([*starts.tolist(), len(bucket_ids)])
    packed = [pack(take(records, slice(*bounds))) for bounds in bucket_bounds]
    return {"bucket": bucket_ids[starts].astype(np.int32), "records": packed}


def map_buckets(
    df: DataFrame,
    num_buckets: int,
    func: Callable[[Arrays], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle :func:`pack_by_bucket` rows and call ``func`` once per bucket with all its records."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        packed_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for _, bucket_rows in groupby(packed_rows, itemgetter(0)):
            yield from func(concat([unpack(records) for _, records in bucket_rows]))

    num_partitions = min(
        num_buckets, max(get_shuffle_partitions(df.sparkSession), num_buckets // 8)
    )
    partitioned = df.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return map_batches(partitioned, process_partition, schema)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of uint64 values; fast when their high bits differ.

    NumPy's ``sort`` is much faster than ``argsort``, so the row index is stored in the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    presorted = hashes[order]
    return (
        order[presorted.argsort(kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place, using the SplitMix64 constants."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
