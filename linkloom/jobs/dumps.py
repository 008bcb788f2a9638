"""Convert crawls between text dumps and tables, quarantining rejected input records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.link_lines import format_link_line
from linkloom.operators.graph import join_to_endpoints, valid_links, to_edges
from linkloom.plans.lineage import materialize, project
from linkloom.plans.ordering import collect_sorted, number_rows
from linkloom.plans.skew import lookup_join
from linkloom.sources.dumps import malformed_lines, parse_link_lines, read_titles
from linkloom.sources.tables import save_table
from linkloom.sources.text import Paths, write_lines


def load_links(lines: DataFrame, out_path: str) -> DataFrame:
    """Load raw link lines into the ``adjacency``, ``edges`` and ``quarantine`` tables.

    Every line is written to either ``adjacency`` or ``quarantine``. Returns the adjacency table.
    """
    adjacency = save_table(parse_link_lines(lines), f"{out_path}/adjacency")
    to_edges(adjacency.select("src", "dsts")).write.parquet(f"{out_path}/edges")
    malformed_lines(lines).write.parquet(f"{out_path}/quarantine")
    return adjacency


def load_titles(spark: SparkSession, titles_path: Paths, out_path: str) -> DataFrame:
    """Load title files into a page table, using line numbers as page ids."""
    return save_table(read_titles(spark, titles_path), out_path)


def export_graph(pages: DataFrame, edges: DataFrame, out_path: str) -> DataFrame:
    """Export a graph to the ``titles`` and ``links`` text directories and the ``ids`` table.

    Dumps use line numbers as ids, so pages are renumbered consecutively and links with an
    untitled endpoint are dropped. Returns ``(page_id, new_id, title, link_line)``.
    """
    numbered_pages = number_rows(pages, ["page_id"], "new_id")
    id_mapping = project(numbered_pages, "page_id", "new_id")
    links = materialize(
        join_to_endpoints(valid_links(edges), id_mapping).selectExpr(
            "src_new_id AS new_id", "dst_new_id AS dst"
        )
    )
    adjacency = collect_sorted(links, "new_id", "dst", "dsts")
    link_line = format_link_line(F.col("new_id"), F.col("dsts")).alias("link_line")
    exported = materialize(
        numbered_pages.join(adjacency, "new_id", "left").select(
            "page_id", "new_id", "title", link_line
        )
    )
    write_lines(numbered_pages, F.col("title"), f"{out_path}/titles", order=["new_id"])
    write_lines(exported, F.col("link_line"), f"{out_path}/links")
    id_mapping.write.parquet(f"{out_path}/ids")
    return exported


def clean_links(pages: DataFrame, edges: DataFrame, out_path: str) -> DataFrame:
    """Write weighted edges between titled pages to ``links`` and rejected rows to ``quarantine``.

    Returns ``links`` as ``(src, dst, weight, out_share)``; ``out_share`` sums to 1 per source.
    """
    flagged_edges = edges
    for endpoint in ("src", "dst"):
        known_pages = pages.selectExpr(
            f"page_id AS {endpoint}", f"true AS known_{endpoint}"
        )
        flagged_edges = flagged_edges.join(known_pages, endpoint, "left")
    reject_reason = (
        F.when(F.col("dst").isNull(), "no_target")
        .when(F.col("src") == F.col("dst"), "self_link")
        .when(F.isnull("known_src"), "untitled_source")
        .when(F.isnull("known_dst"), "untitled_target")
    )
    classified_edges = materialize(
        flagged_edges.select("src", "dst", reject_reason.alias("reason"))
    )
    classified_edges.filter("reason IS NOT NULL").write.parquet(
        f"{out_path}/quarantine"
    )

    valid_edges = classified_edges.filter("reason IS NULL")
    weights = valid_edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    shares = lookup_join(weights, valid_edges.groupBy("src").count(), "src").selectExpr(
        "src", "dst", "weight", "weight / count AS out_share"
    )
    return save_table(shares, f"{out_path}/links")
