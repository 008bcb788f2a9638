"""Degree, backlink and data quality queries over the stored crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import audit
from linkloom.operators.backlinks import paginate_backlinks, reverse_adjacency
from linkloom.plans.lineage import new_work_dir
from linkloom.queries import sql
from linkloom.sources.tables import read_graph, read_table, save_table

_DEGREES = f"""
{sql.STORED_GRAPH}, {sql.ALL_IDS},
degrees AS (
    SELECT page_id, title,
        (SELECT count(*) FROM links WHERE src = page_id) AS out_links,
        (SELECT count(*) FROM links WHERE dst = page_id) AS in_links,
        (SELECT count(DISTINCT dst) FROM links WHERE src = page_id) AS out_pages,
        (SELECT count(DISTINCT src) FROM links WHERE dst = page_id) AS in_pages,
        (SELECT count(*) FROM links WHERE src = page_id AND dst = src) AS self_links
    FROM ids LEFT JOIN pages USING (page_id))"""


def backlink_index(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Write and return a table with the full list of sources for each link target."""
    index = reverse_adjacency(read_table(spark, folder, "page_links"))
    return save_table(index, out_path or new_work_dir(spark, "backlinks"))


BACKLINK_INDEX_SQL = """
SELECT dst, list(src ORDER BY src) AS srcs FROM page_links WHERE dst IS NOT NULL GROUP BY dst
"""


def backlink_listing(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Write and return a 'what links here' table, paginated at 500 sources per row."""
    paginated = paginate_backlinks(read_table(spark, folder, "page_links"))
    return save_table(paginated, out_path or new_work_dir(spark, "backlinks"))


BACKLINK_LISTING_SQL = sql.build_statement(
    sql.SIMPLE_LINKS,
    """
    SELECT dst, sheet, list(src ORDER BY src) AS srcs, total_sources FROM (
        SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 500 + 1 AS sheet,
            count(*) OVER (PARTITION BY dst) AS total_sources
        FROM simple_links)
    GROUP BY ALL""",
)


def page_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-degree and out-degree of every page."""
    return audit.page_degrees(*read_graph(spark, folder))


PAGE_DEGREES_SQL = sql.build_statement(_DEGREES, "FROM degrees")


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-degree and out-degree distributions."""
    return audit.degree_distribution(*read_graph(spark, folder))


DEGREE_DISTRIBUTION_SQL = sql.build_statement(
    _DEGREES,
    """
    SELECT direction, degree, count(*) AS pages, (sum(count(*)) OVER w)::BIGINT AS pages_at_least,
        sum(count(*) * degree) OVER w / nullif((SELECT count(*) FROM links), 0)
            AS links_share_at_least
    FROM (
        SELECT unnest(['in', 'out']) AS direction, unnest([in_links, out_links]) AS degree
        FROM degrees)
    GROUP BY direction, degree WINDOW w AS (PARTITION BY direction ORDER BY degree DESC)""",
)


def orphan_and_dead_end_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages with no incoming or no outgoing links, ignoring self-links."""
    return audit.orphans_and_dead_ends(*read_graph(spark, folder))


ORPHAN_AND_DEAD_END_PAGES_SQL = """
FROM (
    SELECT page_id, title,
        page_id NOT IN (SELECT dst FROM page_links WHERE dst <> src) AS is_orphan,
        CASE WHEN page_id IN (SELECT src FROM page_links WHERE dst <> src) THEN 'links'
            WHEN page_id IN (SELECT src FROM page_links WHERE dst = src) THEN 'self_only'
            WHEN page_id IN (SELECT src FROM page_links) THEN 'empty_list'
            ELSE 'no_rows' END AS out_state
    FROM page_titles)
WHERE is_orphan OR out_state <> 'links'
"""


def untitled_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return broken link targets: ids that are linked to but have no title."""
    return audit.untitled_targets(*read_graph(spark, folder))


UNTITLED_LINK_TARGETS_SQL = """
SELECT dst, count(*) AS links, count(DISTINCT src) AS sources, min(src) AS first_source,
    row_number() OVER (ORDER BY count(DISTINCT src) DESC, dst) AS rank
FROM page_links ANTI JOIN page_titles ON page_id = dst WHERE dst IS NOT NULL GROUP BY dst
"""


def ambiguous_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages with duplicate titles, which are indistinguishable in ranking output."""
    return audit.ambiguous_titles(*read_graph(spark, folder))


AMBIGUOUS_TITLES_SQL = sql.build_statement(
    _DEGREES,
    """
    SELECT page_id, title, count(*) OVER (PARTITION BY title) AS namesakes, in_links,
        first(page_id) OVER (PARTITION BY title ORDER BY in_links DESC, page_id) AS main_page_id
    FROM degrees WHERE title <> '' QUALIFY namesakes > 1""",
)


def mutual_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return reciprocal links: pairs of pages that link to each other."""
    return audit.mutual_links(read_table(spark, folder, "page_links"))


MUTUAL_LINKS_SQL = """
WITH pairs AS (SELECT src, dst, count(*) AS n FROM page_links GROUP BY ALL)
SELECT a.src AS page_a, a.dst AS page_b, a.n AS links_ab, b.n AS links_ba
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""


def heavy_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages that receive at least 0.1% of all links."""
    return audit.heavy_hitter_targets(read_table(spark, folder, "page_links"))


HEAVY_LINK_TARGETS_SQL = """
SELECT dst, count(*) AS links, (sum(count(*)) OVER ())::BIGINT AS total_links
FROM page_links WHERE dst IS NOT NULL GROUP BY dst QUALIFY 1000 * links >= total_links
"""
