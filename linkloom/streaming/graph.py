"""Link graph tables updated from fetches, bucketed so each batch reads only the affected pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import fetches as feed
from linkloom.operators.graph import weighted_links
from linkloom.plans.lineage import materialize, project, count_rows
from linkloom.plans.skew import repartition_for_aggregation
from linkloom.sources.versioned import VersionedTable


def init_link_log(edges: DataFrame, path: str, bucket_by: str) -> VersionedTable:
    """Initialize a ``(src, dst, links)`` log from ``edges``, bucketed by ``src`` or ``dst``.

    Batches append signed deltas, so the link count of a pair is the sum of its rows.
    """
    schema = "src long, dst long, links long"
    link_log = VersionedTable(
        edges.sparkSession, path, schema, bucket_by=bucket_by, compact_after=None
    )
    link_log.replace(
        0,
        weighted_links(
            repartition_for_aggregation(edges, ["src", "dst"], count_rows(edges))
        ),
    )
    return link_log


def init_title_table(pages: DataFrame, path: str) -> VersionedTable:
    """Initialize a title table from ``pages``, keyed and bucketed by ``page_id``."""
    schema = "page_id long, title string"
    titles = VersionedTable(
        pages.sparkSession, path, schema, ["page_id"], bucket_by="page_id"
    )
    titles.replace(0, pages.select("page_id", "title"))
    return titles


def replace_link_lists(
    links_by_source: VersionedTable, readings: DataFrame, version: int
) -> DataFrame:
    """Replace the outbound links of each page in ``readings``, which has one row per page.

    Returns the changed pairs with their deltas in ``links`` and ``sources``. Each pair counts as
    0 or 1 sources.
    """
    sources = project(readings, F.col("page_id").alias("src"))
    old_links = links_by_source.read_matching(version - 1, sources).selectExpr(
        "*", "0L AS new"
    )
    new_links = weighted_links(feed.edges_of(readings)).selectExpr(
        "src", "dst", "0L", "links"
    )
    deltas = materialize(
        old_links.union(new_links)
        .groupBy("src", "dst")
        .agg(
            F.expr("sum(new) - sum(links) AS links"),
            F.expr("bigint(sum(new) > 0) - bigint(sum(links) > 0) AS sources"),
        )
        .filter("links <> 0")
    )
    links_by_source.merge(version, deltas.drop("sources"))
    return deltas
