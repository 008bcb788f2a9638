"""Degree statistics and data quality reports for a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.graph import (
    with_reverse_edges,
    in_link_counts,
    valid_links,
    weighted_links,
)
from linkloom.plans.lineage import materialize, materialize_with_metrics, count_rows
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import lookup_join, repartition_for_aggregation


def page_degrees(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each page's out-links, in-links, distinct targets, distinct sources and self-links."""
    repartitioned = repartition_for_aggregation(
        edges, ["src", "dst"], count_rows(edges)
    )
    pairs = repartitioned.groupBy("src", "dst").agg(F.count("dst").alias("links"))
    counts = (
        _explode_by_endpoint(pairs)
        .groupBy("page_id")
        .agg(
            F.expr("sum(if(forward, links, 0)) AS out_links"),
            F.expr("sum(if(forward, 0, links)) AS in_links"),
            F.expr("count_if(forward AND links > 0) AS out_pages"),
            F.expr("count_if(NOT forward) AS in_pages"),
            F.expr("sum(if(forward AND other = page_id, links, 0)) AS self_links"),
        )
    )
    return pages.join(counts, "page_id", "full").fillna(0)


def degree_distribution(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the in-degree and out-degree histograms.

    Each row includes the number of pages with at least that degree and their share of all links.
    """
    degrees = (
        _explode_by_endpoint(edges)
        .unionByName(pages.select("page_id"), allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            F.expr("count_if(forward AND other IS NOT NULL) AS out_links"),
            F.expr("count_if(NOT forward) AS in_links"),
        )
    )
    histogram = (
        degrees.selectExpr(
            "stack(2, 'in', in_links, 'out', out_links) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("pages"))
    )
    # n links allow at most sqrt(2n) distinct degrees, so these window partitions stay small.
    direction_window = Window.partitionBy("direction")
    cumulative_window = direction_window.orderBy(F.desc("degree"))
    link_count = F.sum(F.col("degree") * F.col("pages"))
    return histogram.select(
        "*",
        F.sum("pages").over(cumulative_window).alias("pages_at_least"),
        F.try_divide(
            link_count.over(cumulative_window), link_count.over(direction_window)
        ).alias("links_share_at_least"),
    )


def orphans_and_dead_ends(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the titled pages with no in-links or no out-links, ignoring self-links."""
    link_flags = (
        _explode_by_endpoint(edges)
        .groupBy("page_id")
        .agg(
            F.expr("bool_or(NOT forward AND other <> page_id) AS is_linked"),
            F.expr("bool_or(forward AND other <> page_id) AS links_out"),
            F.expr("bool_or(other = page_id) AS links_to_itself"),
            F.expr("bool_or(forward) AS was_read"),
        )
    )
    out_state = (
        F.when(F.col("links_out"), "links")
        .when(F.col("links_to_itself"), "self_only")
        .when(F.col("was_read"), "empty_list")
        .otherwise("no_rows")
    )
    states = pages.join(link_flags, "page_id", "left").select(
        "page_id",
        "title",
        F.expr("is_linked IS NOT TRUE AS is_orphan"),
        out_state.alias("out_state"),
    )
    return states.filter("is_orphan OR out_state <> 'links'")


def untitled_targets(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the link targets missing from ``pages``, ranked by number of distinct sources."""
    targets = (
        weighted_links(edges)
        .groupBy("dst")
        .agg(
            F.sum("links").alias("links"),
            F.count("*").alias("sources"),
            F.min("src").alias("first_source"),
        )
    )
    unmatched_targets = materialize(
        targets.join(pages, F.col("dst") == F.col("page_id"), "anti")
    )
    return number_rows(unmatched_targets, [F.desc("sources"), "dst"], "rank")


def ambiguous_titles(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each page with a duplicate non-empty title to the most linked page with that title."""
    title_counts = (
        pages.filter("title <> ''")
        .groupBy("title")
        .agg(F.count("*").alias("namesakes"))
    )
    duplicates = materialize(
        lookup_join(pages, title_counts.filter("namesakes > 1"), "title")
        .join(in_link_counts(edges), "page_id", "left")
        .fillna({"in_links": 0})
    )
    most_linked = F.min_by("page_id", F.struct(-F.col("in_links"), "page_id"))
    main_pages = duplicates.groupBy("title").agg(most_linked.alias("main_page_id"))
    return lookup_join(duplicates, main_pages, "title").select(
        "page_id", "title", "namesakes", "in_links", "main_page_id"
    )


def mutual_links(edges: DataFrame) -> DataFrame:
    """Return pairs of distinct pages that link to each other, with link counts per direction."""
    return (
        edges.filter("src <> dst")
        .groupBy(
            F.least("src", "dst").alias("page_a"),
            F.greatest("src", "dst").alias("page_b"),
        )
        .agg(
            F.expr("count_if(src < dst) AS links_ab"),
            F.expr("count_if(src > dst) AS links_ba"),
        )
        .filter("links_ab > 0 AND links_ba > 0")
    )


def heavy_hitter_targets(edges: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the pages that receive at least ``min_share`` of all links, with exact counts."""
    counts, metrics = materialize_with_metrics(
        valid_links(edges).groupBy("dst").agg(F.count("*").alias("links")),
        links=F.sum("links"),
    )
    with_total = counts.withColumn("total_links", F.lit(metrics["links"]).cast("long"))
    return with_total.filter(F.col("links") / F.col("total_links") >= min_share)


def _explode_by_endpoint(edges: DataFrame) -> DataFrame:
    """Emit a row per non-null edge endpoint (``page_id``) with its opposite endpoint (``other``)."""
    endpoints = with_reverse_edges(edges).withColumnsRenamed(
        {"src": "page_id", "dst": "other"}
    )
    return endpoints.filter("page_id IS NOT NULL")
