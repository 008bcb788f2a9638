"""Corpus operators with default settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and ``embeddings.parquet`` (``vec_id``, ``embedding``). Tokenizer files are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.licenses import scan_licenses
from linkloom.llm.packing import pack_documents, explode_pieces
from linkloom.llm.passages import cut_repeated_passages
from linkloom.llm.quality import evaluate_quality
from linkloom.llm.segmentation import sample_segmentations
from linkloom.llm.simhash import near_duplicate_groups
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.token_store import read_token_store, write_token_store
from linkloom.llm.vector_search import quantize, top_inner_products
from linkloom.llm.vocabulary import resolve_tokenizer_path
from linkloom.plans.lineage import new_work_dir
from linkloom.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
FERTILITY_TOKENIZERS = (PIECE_TOKENIZER, BYTE_TOKENIZER)

PACKING_END_ID = 1
STORE_END_ID = 2
TOKEN_LIMIT = 1024
QUERY_INTERVAL = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text in an earlier document."""
    deduplicated = cut_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("row.doc_id", "n_removed_words", "text", "passages")


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write the corpus as entropy-coded token ids, read it back and summarize each document."""
    path = out_path or new_work_dir(spark, "token-store")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_store(read_documents(spark, data_dir), path, tokenizer, STORE_END_ID)
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_INTERVAL == 0), vectors, k=5
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    label_cols = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return scan_licenses(read_documents(spark, data_dir)).withColumns(label_cols)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", hex_fingerprint, "component_id")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each verified by decoding."""
    return sample_segmentations(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_TOKENIZER)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each document piece's position."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    pieces = explode_pieces(
        pack_documents(read_documents(spark, data_dir), tokenizer, PACKING_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and the underlying metrics."""
    tokenizers = [resolve_tokenizer_path(name) for name in FERTILITY_TOKENIZERS]
    results = evaluate_quality(read_documents(spark, data_dir), tokenizers).drop(
        "digest"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1,024 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
