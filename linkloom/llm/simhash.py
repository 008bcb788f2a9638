"""Group near-duplicate documents using SimHash (M. Charikar, 2002; G. Manku et al., 2007).

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance ``k`` has a
segment that differs by at most one bit. Each segment is indexed by its variants with one wildcard
bit, and candidate pairs are generated with equi-joins (X. Zhang et al., "HmSearch", 2013).
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkloom.llm.arrays import as_list
from linkloom.llm.clusters import cluster_labels
from linkloom.llm.runtime import Columns, join_to_documents, map_texts, select_texts
from linkloom.plans.lineage import materialize_and_coalesce, materialize, count_rows
from linkloom.plans.ordering import first_per_group
from linkloom.plans.skew import join_many_to_many, lookup_join

BITS = 64
HASH_SEED = 42

# Buckets with more fingerprints than this are split on additional bits before pairs are generated.
BUCKET_LIMIT = 32
_SHINGLES_PER_BATCH = 50_000


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the columns of :func:`fingerprint_documents` plus ``component_id`` and ``label``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ``label`` is one of the group's fingerprints. Fingerprints are deduplicated before any
    join, so any number of exact duplicates contributes a single row to the similarity search.
    """
    labelled_df = _assign_group_labels(documents, shingle_words, max_distance)
    component_ids_df = _aggregate_duplicate_groups(
        labelled_df, F.min("doc_id").alias("first_id")
    )
    return lookup_join(labelled_df, component_ids_df, "label", "left").selectExpr(
        "doc_id",
        "digest",
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "label",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns.

    Exact duplicate rows are also reduced to a single row.
    """
    labelled_df = _assign_group_labels(documents, shingle_words, max_distance)
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "digest")
    min_keys_df = _aggregate_duplicate_groups(
        labelled_df, F.min(sort_key).alias("first")
    )
    joined_df = lookup_join(labelled_df, min_keys_df, "label", "left")
    keys_df = joined_df.filter(F.isnull("first") | (F.col("first") == sort_key)).select(
        "doc_id", "digest"
    )
    canonical_df = join_to_documents(documents, F.xxhash64("text"), keys_df, "semi")
    return first_per_group(
        canonical_df, ["key"], [F.hash(F.col("row").cast("string"))]
    ).select("row.*")


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, digest, fingerprint)`` for each ``(doc_id, text)`` row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle; a null text or one with no words has
    fingerprint 0. ``digest`` is a hash of the exact text that distinguishes rows with the same id.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = as_list(batch["text"].cast(pa.large_binary()))
        fingerprints = [_simhash(text, shingle_words) for text in texts]
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "fingerprint": fingerprints,
        }

    keyed_df = documents.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    schema = "doc_id long, digest long, fingerprint long"
    return map_texts(select_texts(keyed_df, "digest"), fingerprint_batch, schema)


def find_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return one ``(src, dst)`` row per pair of distinct fingerprints within ``max_distance`` bits.

    A matching pair agrees on at least one of ``max_distance + 1`` sets of bit positions, so an
    oversized bucket can be split into one sub-bucket per set and value without losing matches.
    Each iteration groups the bit positions by one digit of their index. Buckets that are still
    oversized after the last digit have few unconstrained bits left and use a tiled join.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"The distance must lie between 0 and {BITS - 1}, not {max_distance}."
        )
    members_df = _assign_buckets(fingerprints_df, max_distance)
    finalized_dfs = []
    num_masks, stride = max(max_distance + 1, 2), 1
    while True:
        members_df = materialize_and_coalesce(members_df)
        oversized_df = materialize_and_coalesce(
            members_df.groupBy("bucket").count().filter(F.col("count") > bucket_limit)
        )
        if not count_rows(oversized_df) or stride * (num_masks - 1) >= BITS:
            buckets_df = reduce(DataFrame.unionByName, finalized_dfs, members_df)
            return _verify_candidate_pairs(
                buckets_df, max_distance, tiled=count_rows(oversized_df) > 0
            ).distinct()
        finalized_dfs.append(lookup_join(members_df, oversized_df, "bucket", "anti"))
        masks = _build_bit_masks(np.arange(BITS) // stride % num_masks)
        sub_bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members_df = (
            lookup_join(members_df, oversized_df, "bucket", "semi")
            .withColumn("mask", F.explode(masks))
            .select(sub_bucket.alias("bucket"), "side", "fingerprint")
        )
        stride *= num_masks


def _assign_group_labels(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint each row and set ``label`` to a representative fingerprint of its group."""
    fingerprints_df = materialize_and_coalesce(
        fingerprint_documents(documents, shingle_words)
    )
    distinct_df = materialize_and_coalesce(
        fingerprints_df.select("fingerprint").distinct()
    )
    labels_df = cluster_labels(find_similar_fingerprints(distinct_df, max_distance))
    joined_df = lookup_join(fingerprints_df, labels_df, {"fingerprint": "node"}, "left")
    return materialize(
        joined_df.withColumn("label", F.coalesce("label", "fingerprint"))
    )


def _aggregate_duplicate_groups(labelled_df: DataFrame, agg_expr: Column) -> DataFrame:
    """Compute ``agg_expr`` per label, dropping single-row groups, which account for most rows."""
    groups_df = labelled_df.groupBy("label").agg(agg_expr, F.count("*").alias("rows"))
    return materialize_and_coalesce(groups_df.filter("rows > 1").drop("rows"))


def _assign_buckets(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign fingerprints to candidate buckets, returning ``(bucket, side, fingerprint)``.

    There is one bucket per segment value and one per pair of values that differ by a single bit.
    Only distinct segment values are indexed, so a variant matches at most two values, with the
    wildcard bit clear (``side`` -1) or set (1), and the variant join has no hot keys.
    """
    num_segments = max_distance // 2 + 1
    masks = _build_bit_masks(np.arange(BITS) * num_segments // BITS)
    segments_df = fingerprints_df.select("fingerprint", F.explode(masks).alias("mask"))
    segments_df = segments_df.withColumn("value", F.expr("fingerprint & mask"))
    variants_df = (
        segments_df.select("mask", "value")
        .distinct()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))))
        .filter("getbit(mask, bit) = 1")
    )
    bit_set_df = variants_df.filter("getbit(value, bit) = 1")
    neighbors_df = variants_df.filter("getbit(value, bit) = 0").join(
        bit_set_df.selectExpr("bit", "value ^ shiftleft(1L, bit) AS value"),
        ["bit", "value"],
        "semi",
    )
    sides_df = neighbors_df.selectExpr(
        "mask",
        "xxhash64(mask, value, bit) AS bucket",
        "stack(2, -1, value, 1, value | shiftleft(1L, bit)) AS (side, value)",
    )
    exact_match_df = segments_df.selectExpr(
        "xxhash64(mask, value) AS bucket", "0 AS side", "fingerprint"
    )
    return exact_match_df.union(
        segments_df.join(sides_df, ["mask", "value"]).select(
            "bucket", "side", "fingerprint"
        )
    )


def _verify_candidate_pairs(
    members_df: DataFrame, max_distance: int, tiled: bool = False
) -> DataFrame:
    left_df = members_df.filter("side <= 0").selectExpr("bucket", "fingerprint AS a")
    right_df = members_df.filter("side >= 0").selectExpr("bucket", "fingerprint AS b")
    candidates_df = (
        join_many_to_many(left_df, right_df, "bucket")
        if tiled
        else left_df.join(right_df, "bucket")
    )
    matches_df = candidates_df.filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
    return matches_df.selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")


def _build_bit_masks(bit_group_ids: np.ndarray) -> Column:
    """Build an array column with one mask per group of bit positions."""
    masks = (
        _from_bits(bit_group_ids == group_id) for group_id in np.unique(bit_group_ids)
    )
    return F.array(*(F.lit(mask).cast("long") for mask in masks))


def _from_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little", signed=True)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return _from_bits(2 * bit_counts > len(hashes))
