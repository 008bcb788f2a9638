"""Link graph representations: edge lists, adjacency lists, simple and undirected graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize
from linkloom.plans.skew import lookup_join


def to_edges(adjacency: DataFrame, keep_dangling: bool = True) -> DataFrame:
    """Explode ``dsts`` into one row per ``dst``, keeping duplicates.

    With ``keep_dangling``, an empty list produces one row with a null ``dst``.
    """
    explode_fn = F.explode_outer if keep_dangling else F.explode
    return adjacency.withColumn("dst", explode_fn("dsts")).drop("dsts")


def valid_links(edges: DataFrame) -> DataFrame:
    """Return edges with a non-null ``dst``, including duplicates and self-links."""
    return edges.filter("dst IS NOT NULL")


def distinct_links(edges: DataFrame) -> DataFrame:
    """Deduplicate links and drop self-links."""
    return edges.filter("src <> dst").select("src", "dst").distinct()


def weighted_links(edges: DataFrame) -> DataFrame:
    """Return one row per ``(src, dst)`` pair, with its link count in ``links``."""
    return valid_links(edges).groupBy("src", "dst").agg(F.count("*").alias("links"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one undirected edge per pair of linked pages, with the smaller id as ``src``."""
    ordered = edges.filter("src <> dst").selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    return ordered.toDF("src", "dst").distinct()


def with_reverse_edges(links: DataFrame) -> DataFrame:
    """Emit each link and its reverse in a single scan, flagging the original as ``forward``."""
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.selectExpr(
        *other_cols, "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct page ids that occur in ``edges``."""
    return _explode_endpoint_ids(edges).distinct()


def all_page_ids(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct page ids that occur in ``pages`` or ``edges``."""
    return pages.select("page_id").unionByName(_explode_endpoint_ids(edges)).distinct()


def in_link_counts(edges: DataFrame) -> DataFrame:
    """Return ``(page_id, in_links)`` for each page with at least one incoming link."""
    counts = valid_links(edges).groupBy("dst").agg(F.count("*").alias("in_links"))
    return counts.withColumnRenamed("dst", "page_id")


def two_hop_path_counts(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the two-hop paths through each page as ``routes``, omitting pages with none."""
    path_count = F.expr("double(count_if(leaves)) * count_if(NOT leaves) AS routes")
    endpoint_rows = links.selectExpr(
        *scope, "stack(2, src, true, dst, false) AS (page_id, leaves)"
    )
    return endpoint_rows.groupBy(*scope, "page_id").agg(path_count).filter("routes > 0")


def join_to_endpoints(
    links: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-page ``values`` to both link endpoints, as ``src_<name>`` and ``dst_<name>``."""
    values = materialize(values)
    value_cols = [name for name in values.columns if name != "page_id"]
    for endpoint in ("src", "dst"):
        aliases = {f"{endpoint}_{name}": name for name in value_cols}
        links = lookup_join(links, values, {endpoint: "page_id"}, how, **aliases)
    return links


def navigation_targets(links: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Find menus and portals: pages linked from more than a ``threshold`` fraction of sources.

    ``links`` must be distinct.
    """
    source_count = links.select("src").distinct().count()
    return (
        in_link_counts(links)
        .filter(F.col("in_links") / source_count > threshold)
        .select("page_id")
    )


def drop_navigation_links(links: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Drop links to :func:`navigation_targets`, which carry no topical signal."""
    links = materialize(links)
    navigation_pages = navigation_targets(links, threshold)
    return lookup_join(links, navigation_pages, {"dst": "page_id"}, "anti").select(
        "src", "dst"
    )


def _explode_endpoint_ids(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS page_id").filter(
        "page_id IS NOT NULL"
    )
