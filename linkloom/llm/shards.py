"""Split a corpus into evenly sized shards that form one token stream in ``doc_id`` order."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.arrays import RaggedArray
from linkloom.llm.runtime import Batches, split_batches_by_bytes, select_texts
from linkloom.llm.vocabulary import Vocabulary
from linkloom.plans.lineage import materialize

SHARD_BYTES = 16 << 20

# The query plan embeds one value per shard. At this limit, shard size grows instead of shard count.
_MAX_SHARDS = 100_000


class TokenRun(NamedTuple):
    """Token ids for consecutive complete documents in one shard."""

    shard: int
    doc_ids: pa.Array
    ids: RaggedArray


def partition_into_shards(
    documents: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``(shard, doc_id, text)`` in sorted range partitions of about ``shard_bytes`` each.

    Spark's built-in range partitioning balances row counts using a sample. These ranges balance
    bytes and depend only on the data, so the shards are deterministic. Null ids sort first, and
    rows with the same id go to the same shard, ordered by text.
    """
    texts_df = select_texts(documents)
    boundaries = _compute_shard_boundaries(texts_df, shard_bytes)
    sharded_df = texts_df.select(
        _search_sorted(boundaries, F.col("doc_id")).alias("shard"), "*"
    )
    return sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("doc_id", "text")


def encode_token_runs(
    batches: Batches, vocabulary: Vocabulary, end_id: int, run_tokens: int
) -> Iterator[TokenRun]:
    """Encode a partition from :func:`partition_into_shards`, appending ``end_id`` to each document.

    A run is emitted at the first document boundary where it reaches ``run_tokens``, so a task
    buffers at most that many tokens plus one document, regardless of shard size.
    """
    dtype = np.promote_types(vocabulary.dtype, np.min_scalar_type(end_id))
    doc_ids = []
    chunks = []
    remaining_tokens = run_tokens
    for batch in split_batches_by_bytes(batches):
        shard_id = batch["shard"][0].as_py()
        encoded = vocabulary.encode(batch["text"])
        terminated_ids = np.insert(
            encoded.values.astype(dtype, copy=False), encoded.offsets[1:], end_id
        )
        ids = RaggedArray.of_lengths(terminated_ids, encoded.lengths + 1)
        start = 0
        while start < len(ids):
            end = min(
                int(
                    np.searchsorted(ids.offsets, ids.offsets[start] + remaining_tokens)
                ),
                len(ids),
            )
            doc_ids.append(batch["doc_id"].take(np.arange(start, end)))
            chunks.append(ids.rows(start, end))
            start = end
            remaining_tokens = remaining_tokens - len(chunks[-1].values)
            if remaining_tokens <= 0:
                yield TokenRun(
                    shard_id, pa.concat_arrays(doc_ids), RaggedArray.concat(chunks)
                )
                doc_ids = []
                chunks = []
                remaining_tokens = run_tokens
    if chunks:
        yield TokenRun(shard_id, pa.concat_arrays(doc_ids), RaggedArray.concat(chunks))


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size_col: str
) -> list[int]:
    """Return exclusive prefix sums of ``size_col`` for partitions 0, 1, ..., then the grand total."""
    totals = dict(df.groupBy(partition_col).agg(F.sum(size_col)).collect())
    partition_ids = range(max(totals, default=0) + 1)
    return list(
        accumulate(
            (totals.get(partition_id, 0) for partition_id in partition_ids), initial=0
        )
    )


def long_array_literal(values: list[int]) -> Column:
    """Build a constant array that adds a single literal to the query plan, not one per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _compute_shard_boundaries(texts_df: DataFrame, shard_bytes: int) -> list[int]:
    """Return the starting id of every shard after the first, using a distributed running sum."""
    # Count eight bytes for the id so that a large number of empty texts cannot skew one shard.
    sizes_df = texts_df.groupBy("doc_id").agg(
        F.sum(F.octet_length("text") + 8).alias("bytes")
    )
    partitioned_df = materialize(
        sizes_df.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id())
    )
    partition_offsets = compute_partition_offsets(partitioned_df, "part", "bytes")
    shard_bytes = max(shard_bytes, -(-partition_offsets[-1] // _MAX_SHARDS))
    local_offset = F.sum("bytes").over(
        Window.partitionBy("part").orderBy("doc_id")
    ) - F.col("bytes")
    offsets_df = partitioned_df.withColumn(
        "start", local_offset + long_array_literal(partition_offsets)[F.col("part")]
    )
    shard_groups = offsets_df.filter(F.col("start") >= shard_bytes).groupBy(
        F.expr(f"start div {shard_bytes}")
    )
    return sorted(
        first_id for _, first_id in shard_groups.agg(F.min("doc_id")).collect()
    )


def _search_sorted(boundaries: list[int], value: Column) -> Column:
    """Count the sorted ``boundaries`` that are at most ``value``, using binary search."""
    steps = [1 << bit for bit in reversed(range(max(len(boundaries).bit_length(), 1)))]

    def advance(position: Column, step: Column) -> Column:
        can_advance = (
            F.try_element_at(long_array_literal(boundaries), position + step) <= value
        )
        return F.when(can_advance, position + step).otherwise(position)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
