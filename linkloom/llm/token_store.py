"""Store a corpus as entropy-coded token ids that any number of tasks can decode in parallel.

A store is a directory of two Parquet tables, so Spark's commit protocol handles executor loss:

``blocks``
    One row per block of complete documents, in ``doc_id`` order within and across files. ``words``
    is the rANS stream and ``checkpoints`` are its entry points (see :mod:`linkloom.llm.rans`). A
    run of blocks shares one static frequency ``table``, built from all their token ids. Parquet
    stores it once but returns it with each row, so every block can be decoded independently.
    ``start`` is the block's token offset within its ``shard``.
``shards``
    ``(shard, start)``: the global token offset of each shard. This table is written last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import rans
from linkloom.llm.arrays import RaggedArray
from linkloom.llm.runtime import Batches, Columns, map_batches, iter_run_ranges
from linkloom.llm.shards import (
    SHARD_BYTES,
    long_array_literal,
    partition_into_shards,
    compute_partition_offsets,
    encode_token_runs,
)
from linkloom.llm.vocabulary import load_vocabulary

SHARD_SCHEMA = "shard int, start long"
BLOCK_SCHEMA = (
    "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, table binary,"
    " words binary, words_crc32 long, checkpoints array<struct<first_token: long, n_tokens: long,"
    " first_word: long, states: binary, ids_crc32: long>>"
)

# A task buffers this many tokens at a time, and their blocks share one frequency table.
_TABLE_TOKENS = 8_000_000
# Rows are megabytes in size, so the writer must check its buffers after every row, not every 100.
_WRITER_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#words": "false",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    block_tokens: int = 1_000_000,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode ``(doc_id, text)`` rows, each followed by ``end_id``, into a new store at ``path``.

    Texts are shuffled once and encoded in a single pass. A null or empty text is stored as just
    ``end_id``. All rows are preserved, with null ids first and duplicate ids ordered by text. Each
    block holds complete documents totalling about ``block_tokens`` tokens. Empty input produces a
    store with no blocks.
    """

    def compress_shard(batches: Batches) -> Iterator[Columns]:
        token_offset = 0
        for run in encode_token_runs(
            batches, load_vocabulary(tokenizer), end_id, _TABLE_TOKENS
        ):
            table = rans.FrequencyTable.of_ids(run.ids.values)
            shared_columns = {"shard": [run.shard], "table": [table.to_bytes()]}
            for start, end in iter_run_ranges(run.ids.offsets[:-1] // block_tokens):
                ids = run.ids.rows(start, end)
                words, checkpoints = rans.encode(ids.values, table)
                yield {
                    **shared_columns,
                    "start": [token_offset],
                    "n_tokens": [len(ids.values)],
                    "doc_ids": [run.doc_ids[start:end].to_pylist()],
                    "lengths": [ids.lengths],
                    "words": [words],
                    "words_crc32": [zlib.crc32(words)],
                    "checkpoints": [checkpoints],
                }
                token_offset += len(ids.values)

    spark = documents.sparkSession
    blocks_df = map_batches(
        partition_into_shards(documents, shard_bytes), compress_shard, BLOCK_SCHEMA
    )
    blocks_df.write.options(**_WRITER_OPTIONS).parquet(
        f"{path}/blocks", compression="none"
    )
    shard_offsets = long_array_literal(
        compute_partition_offsets(_read_blocks(spark, path), "shard", "n_tokens")[:-1]
    )
    index_df = spark.range(1, numPartitions=1).select(
        F.posexplode(shard_offsets).alias("shard", "start")
    )
    index_df.write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document in a store, without a shuffle.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. A checksum mismatch in any block fails the job.
    """
    index_df = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    shard_offset = long_array_literal(
        [offset for _, offset in sorted(index_df.collect())]
    )[F.col("shard")]

    def decompress_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                (block,) = batch.slice(row_idx, 1).to_pylist()
                ids = RaggedArray.of_lengths(_decode_block(block), block["lengths"])
                yield {
                    "doc_id": block["doc_ids"],
                    "start": block["start"] + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }

    blocks_df = _read_blocks(spark, path).withColumn(
        "start", shard_offset + F.col("start")
    )
    return map_batches(
        blocks_df,
        decompress_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _decode_block(block: dict) -> np.ndarray:
    if zlib.crc32(block["words"]) != block["words_crc32"]:
        raise rans.CorruptBlockError(
            f"The block at token {block['start']} fails its checksum."
        )
    table = _deserialize_frequency_table(block["table"])
    checkpoints = [rans.Checkpoint(**fields) for fields in block["checkpoints"]]
    return np.concatenate(
        [rans.decode(block["words"], checkpoint, table) for checkpoint in checkpoints]
    )


@lru_cache(maxsize=1)
def _deserialize_frequency_table(table: bytes) -> rans.FrequencyTable:
    return rans.FrequencyTable.from_bytes(table)
