"""Similarity queries: related pages, link suggestions and mirror detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import similarity
from linkloom.operators.search import root_set
from linkloom.queries import DEFAULT_TERM, sql
from linkloom.sources.tables import read_graph, read_table


def cocited_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten related authorities per page by co-citation (shared sources)."""
    return similarity.cocited_pages(read_table(spark, folder, "page_links"))


COCITED_PAGES_SQL = sql.build_statement(
    sql.SIMPLE_LINKS,
    """
    SELECT a.dst AS page_id,
        row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INTEGER AS rank,
        b.dst AS other_id, count(*) AS shared_sources
    FROM simple_links a JOIN simple_links b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY rank <= 10""",
)


def coupled_hubs(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the top ten related hubs per root page by bibliographic coupling (shared targets)."""
    pages, edges = read_graph(spark, folder)
    return similarity.coupled_hubs(edges, root_set(pages, term))


COUPLED_HUBS_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.BASE,
    sql.SIMPLE_LINKS,
    """
    SELECT a.src AS page_id,
        row_number() OVER (PARTITION BY a.src ORDER BY count(*) DESC, b.src)::INTEGER AS rank,
        b.src AS other_id, count(*) AS shared_targets
    FROM roots JOIN simple_links a ON a.src = roots.page_id
    JOIN simple_links b ON a.dst = b.dst AND a.src <> b.src
    GROUP BY a.src, b.src HAVING count(*) >= 3 QUALIFY rank <= 10""",
)


def link_suggestions(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Suggest up to ten new links per root page, ranked by the number of two-hop paths."""
    pages, edges = read_graph(spark, folder)
    return similarity.link_suggestions(pages, edges, root_set(pages, term))


LINK_SUGGESTIONS_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.BASE,
    sql.SIMPLE_LINKS,
    """
    candidates AS (
        SELECT a.src, b.dst, count(*) AS paths
        FROM roots JOIN simple_links a ON a.src = roots.page_id
        JOIN simple_links b ON b.src = a.dst AND b.dst <> a.src GROUP BY ALL)""",
    """
    SELECT src, row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst)::INTEGER AS rank,
        dst, paths
    FROM candidates ANTI JOIN simple_links USING (src, dst) SEMI JOIN pages ON page_id = dst
    WHERE paths >= 2 QUALIFY rank <= 10""",
)


def mirror_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find page pairs with near-duplicate adjacency lists, whose votes are double-counted."""
    return similarity.mirror_pages(read_table(spark, folder, "page_links"))


MIRROR_PAGES_SQL = """
WITH targets AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS size
    FROM (SELECT DISTINCT src, dst FROM page_links WHERE dst IS NOT NULL) QUALIFY size >= 5)
SELECT a.src AS page_a, b.src AS page_b, count(*) AS shared_targets,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM targets a JOIN targets b ON a.dst = b.dst AND a.src < b.src
WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.src, b.src HAVING jaccard >= 0.8
"""
