"""Tests for lossless round trips and corruption detection of entropy-coded token IDs."""

from collections import Counter

import numpy as np
import pyarrow.dataset as ds
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linkloom.llm import queries, rans
from linkloom.llm.token_store import read_token_store, write_token_store
from linkloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    token_ids_crc32,
    unpack_token_ids,
    sort_in_corpus_order,
    library_encoder,
    read_sample_rows,
)


def rans_encode(ids):
    table = rans.FrequencyTable.of_ids(ids)
    return table, *rans.encode(ids, table)


def expected_token_stream(rows, eos_id):
    offset = 0
    for doc_id, text in sort_in_corpus_order(rows):
        ids = [*library_encoder(queries.WORD_TOKENIZER)(text), eos_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@pytest.mark.parametrize(
    "size, tokens", [(1, 1), (2000, 1), (513, 2), (70_001, 60_000)]
)
def test_blocks_round_trip(size, tokens):
    ids = np.random.default_rng(size).integers(tokens, size=size)
    table, words, checkpoints = rans_encode(ids)
    decoded = [rans.decode(words, checkpoint, table) for checkpoint in checkpoints]
    np.testing.assert_array_equal(np.concatenate(decoded), ids)


def test_block_compresses_near_entropy_and_decodes_from_checkpoint():
    ids = np.random.default_rng(0).zipf(1.3, 1_200_000) % 50_000
    table, words, checkpoints = rans_encode(ids)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(words) / len(ids) < -1.02 * (probs * np.log2(probs)).sum()
    checkpoint = checkpoints[2]
    masked_words = bytes(4 * checkpoint.first_word) + words[4 * checkpoint.first_word :]
    decoded = rans.decode(masked_words, checkpoint, table)
    np.testing.assert_array_equal(decoded, ids[checkpoint.first_token :])


def test_decode_raises_on_corrupt_block():
    table, words, (checkpoint,) = rans_encode(
        np.random.default_rng(0).integers(100, size=5000)
    )
    # Corrupt the block by truncating it or flipping a bit.
    for corrupted in (words[:-8], words[:99] + bytes([words[99] ^ 1]) + words[100:]):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(corrupted, checkpoint, table)


def test_multi_block_store_preserves_order_and_detects_corruption(
    spark, odd_documents, tmp_path
):
    path = str(tmp_path / "store")
    tokenizer = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    write_token_store(
        odd_documents, path, tokenizer, 70_000, block_tokens=100, shard_bytes=1500
    )
    rows = sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in rows] == list(
        expected_token_stream(EDGE_CASE_ROWS, 70_000)
    )

    blocks = ds.dataset(f"{path}/blocks").to_table()
    assert sum(blocks["doc_ids"].to_pylist(), []) == [row.doc_id for row in rows]
    assert (
        len(blocks) > len(blocks["table"].unique()) == len(blocks["shard"].unique()) > 1
    )

    # Write a copy of the store with deliberately corrupted blocks.
    spark.read.parquet(f"{path}/shards").write.parquet(f"{path}-damaged/shards")
    corrupted_df = spark.read.parquet(f"{path}/blocks").withColumn(
        "words", F.lit(bytes(64))
    )
    corrupted_df.write.parquet(f"{path}-damaged/blocks")
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, f"{path}-damaged").collect()


def test_empty_corpus_produces_empty_store(spark, no_documents, tmp_path):
    write_token_store(
        no_documents, str(tmp_path), resolve_tokenizer_path(queries.WORD_TOKENIZER), 2
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_round_trips(spark, small_site):
    expected = [
        (*row[:3], token_ids_crc32(row[3]))
        for row in expected_token_stream(read_sample_rows(small_site), 2)
    ]
    assert collect_multiset(queries.stored_token_ids(spark, small_site)) == Counter(
        expected
    )
