"""Top-k set overlap join that avoids enumerating all page pairs of a frequent feature.

A feature is anything that pages can have in common, such as a source that links to them. A feature
shared by n pages yields n squared pairs, so frequent features are handled separately:

* A page's frequent features form its *signature*. Pages with the same signature are equivalent on
  frequent features, and ties are broken by smallest id, so only a signature's first few pages can
  be a top match for a page with which they share nothing else.
* Every other match shares an infrequent feature with the page and is found by joining on it.
* Most such pairs share no other feature. A 64-bit *sketch* of each signature prunes them before
  the full signatures are joined.
* The matches found so far set an overlap threshold (the ``bar`` column). A signature is probed
  rarest feature first, and only while the remaining features could still reach that threshold
  (prefix filtering).
* The few pages with too many frequent features for a signature, such as portals, are paired
  directly.

The full overlap is computed for every candidate, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize, project, count_rows
from linkloom.plans.ordering import number_rows, top_per_group
from linkloom.plans.skew import (
    flag_matches,
    join_many_to_many,
    lookup_join,
    sized_shuffle_partitions,
)

# Signatures that share m features share one that is not among the m - 1 most frequent of either.
_RAREST_FEATURE = "slice(signature, -1, 1)"
_REMAINING_FEATURES = "slice(signature, bar, size(signature) - bar)"
# Tasks are sized for this many candidate pairs per (page, feature) row.
_PAIRS_PER_ROW = 4


def find_top_overlaps(
    features: DataFrame,
    top_k: int,
    min_shared: int,
    query_pages: DataFrame | None = None,
    frequency_cutoff: int = 128,
    max_signature_size: int = 64,
) -> DataFrame:
    """Return ``(page_id, rank, other_id, shared)``, ranked by descending overlap, then ascending id.

    Args:
        features: Distinct ``(page_id, feature)`` rows.
        min_shared: Minimum number of shared features for a match.
        query_pages: The pages to find matches for; all by default. Any page can be a match.
        frequency_cutoff: Maximum page count of an infrequent feature. Affects performance only.
        max_signature_size: Maximum number of features in a signature. Affects performance only.
    """
    features = materialize(features)
    if query_pages is not None:
        query_pages = materialize(query_pages.select("page_id"))
        query_features = (
            lookup_join(features, query_pages, "page_id", "semi")
            .select("feature")
            .distinct()
        )
        features = materialize(lookup_join(features, query_features, "feature", "semi"))
    with sized_shuffle_partitions(
        features.sparkSession, _PAIRS_PER_ROW * count_rows(features)
    ):
        return materialize(
            _rank_overlaps(
                features,
                top_k,
                min_shared,
                query_pages,
                frequency_cutoff,
                max_signature_size,
            )
        )


def _rank_overlaps(
    features: DataFrame,
    top_k: int,
    min_shared: int,
    query_pages: DataFrame | None,
    frequency_cutoff: int,
    max_signature_size: int,
) -> DataFrame:
    def filter_query_pages(df: DataFrame) -> DataFrame:
        return (
            df
            if query_pages is None
            else lookup_join(df, query_pages, "page_id", "semi")
        )

    frequent = _find_frequent_features(features, frequency_cutoff)
    frequent_rows = materialize(lookup_join(features, frequent, "feature"))
    eligible_pages = (
        frequent_rows.groupBy("page_id")
        .count()
        .filter(F.col("count") <= max_signature_size)
    )
    signatures = materialize(
        lookup_join(frequent_rows, eligible_pages, "page_id", "semi")
        .groupBy("page_id")
        .agg(
            F.sort_array(F.collect_list("number")).alias("signature"),
            F.expr("bit_or(shiftleft(1L, int(number % 64))) AS sketch"),
        )
    )
    with_sketches = lookup_join(
        features, signatures.select("page_id", "sketch"), "page_id", "left"
    )
    features = materialize(flag_matches(with_sketches, frequent, "feature", "is_wide"))
    signatures = project(signatures, "page_id", "signature")

    signature_rows = features.filter("is_wide AND sketch IS NOT NULL")
    oversized_rows = features.filter("is_wide AND sketch IS NULL")
    direct_rows = features.filter("NOT is_wide OR sketch IS NULL")
    candidates = _build_candidate_pairs(
        filter_query_pages(direct_rows), features
    ).union(_build_candidate_pairs(filter_query_pages(signature_rows), oversized_rows))
    if query_pages is None:
        # Every pair is needed in both directions, so count it once and mirror the result.
        unique_pairs = _count_shared_features(
            candidates.filter("page_id < other_id"), signatures, min_shared
        )
        mirror_expr = (
            "stack(2, page_id, other_id, other_id, page_id) AS (page_id, other_id)"
        )
        overlaps = unique_pairs.selectExpr(mirror_expr, "shared")
    else:
        overlaps = _count_shared_features(
            candidates.filter("page_id <> other_id"), signatures, min_shared
        )

    order_by = [F.desc("shared"), "other_id"]
    ranked = top_per_group(overlaps, ["page_id"], order_by, top_k)
    signature_index = materialize(_build_signature_index(signatures, top_k, min_shared))
    for probe_expr in (_RAREST_FEATURE, _REMAINING_FEATURES):
        ranked = materialize(ranked)
        thresholds = ranked.filter(F.col("rank") == top_k).selectExpr(
            "page_id", "int(shared) AS bar"
        )
        queries = (
            filter_query_pages(signatures)
            .join(thresholds, "page_id", "left")
            .fillna({"bar": min_shared})
        )
        matches = _top_matches_by_signature(
            queries.filter("size(signature) >= bar"), signature_index, probe_expr, top_k
        )
        merged = ranked.drop("rank").unionByName(matches).groupBy("page_id", "other_id")
        ranked = top_per_group(
            merged.agg(F.max("shared").alias("shared")), ["page_id"], order_by, top_k
        )
    return ranked.select("page_id", "rank", "other_id", "shared")


def _build_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one ``(page_id, other_id)`` row per feature shared by a left and a right page.

    If ``may_overlap`` is false, the two signatures are disjoint.
    """
    others = project(
        right,
        F.col("page_id").alias("other_id"),
        F.col("sketch").alias("other"),
        "feature",
    )
    return join_many_to_many(left, others, "feature").selectExpr(
        "page_id", "other_id", "coalesce(sketch & other, 0) <> 0 AS may_overlap"
    )


def _count_shared_features(
    candidates: DataFrame, signatures: DataFrame, min_shared: int
) -> DataFrame:
    """Count each pair's shared features as its rows in ``candidates`` plus its signature overlap."""
    pairs = candidates.groupBy("page_id", "other_id", "may_overlap").agg(
        F.count("*").alias("listed")
    )
    pairs = pairs.filter(f"may_overlap OR listed >= {min_shared}").drop("may_overlap")
    pairs = lookup_join(pairs, signatures, "page_id", "left", own="signature")
    pairs = lookup_join(
        pairs, signatures, {"other_id": "page_id"}, "left", other="signature"
    )
    shared_expr = (
        "listed + coalesce(array_size(array_intersect(own, other)), 0) AS shared"
    )
    return pairs.selectExpr("page_id", "other_id", shared_expr).filter(
        F.col("shared") >= min_shared
    )


def _find_frequent_features(features: DataFrame, frequency_cutoff: int) -> DataFrame:
    """Return ``(feature, number)`` for frequent features, numbered by descending frequency."""
    counts = (
        features.groupBy("feature").count().filter(F.col("count") > frequency_cutoff)
    )
    return project(
        number_rows(counts, [F.desc("count"), "feature"], "number"), "feature", "number"
    )


def _build_signature_index(
    signatures: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Index each signature and its lowest page ids by every (feature, threshold) it can match."""
    eligible = signatures.filter(F.size("signature") >= min_shared)
    return (
        top_per_group(eligible, ["signature"], ["page_id"], top_k + 1)
        .groupBy(F.col("signature").alias("other"))
        .agg(F.collect_list("page_id").alias("others"))
        .selectExpr("*", "posexplode(other) AS (wider, number)")
        .filter(F.col("wider") + 1 >= min_shared)
        .selectExpr("*", f"explode(sequence({min_shared}, wider + 1)) AS bar")
        .selectExpr("other", "others", "struct(number, bar) AS probe")
    )


def _top_matches_by_signature(
    query_pages: DataFrame, signature_index: DataFrame, probe_expr: str, top_k: int
) -> DataFrame:
    """Return each query page's top matches whose rarest shared feature is in ``probe_expr``.

    Only frequent features are counted, which is the full overlap unless the pair is also a direct
    candidate. One extra match is fetched because a page can match itself.
    """
    query_pages = materialize(query_pages)
    query_keys = ["signature", "bar"]
    probes = (
        query_pages.select(query_keys)
        .distinct()
        .withColumn("number", F.explode(F.expr(probe_expr)))
        .withColumn("probe", F.struct("number", "bar"))
    )
    matches = (
        join_many_to_many(probes, signature_index, "probe")
        .withColumn("common", F.array_intersect("signature", "other"))
        .filter("size(common) >= bar AND array_max(common) = number")
        .selectExpr(
            *query_keys, "size(common) AS shared", "explode(others) AS other_id"
        )
    )
    top_matches = top_per_group(
        matches, query_keys, [F.desc("shared"), "other_id"], top_k + 1
    )
    page_matches = lookup_join(query_pages, top_matches, query_keys).filter(
        "page_id <> other_id"
    )
    return page_matches.select("page_id", "other_id", "shared")
