"""Queries that load, validate, compare and export crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.dumps import clean_links, export_graph, load_links, load_titles
from linkloom.operators import graph
from linkloom.operators.evaluation import link_differences
from linkloom.operators.integrity import integrity_report
from linkloom.plans.lineage import new_work_dir
from linkloom.queries import sql
from linkloom.sources import dumps
from linkloom.sources.tables import read_graph, read_table, save_table


def load_link_dump(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Load link lines into adjacency and edge tables, quarantining malformed lines."""
    lines = read_table(spark, folder, "link_lines")
    return load_links(lines, out_path or new_work_dir(spark, "links"))


LOAD_LINK_DUMP_SQL = sql.build_statement(sql.PARSED_LINES, "FROM adjacency")


def load_title_dump(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Restore the title files and load them into a page table, with line numbers as IDs."""
    out_path = out_path or new_work_dir(spark, "titles")
    dumps.write_line_table(read_table(spark, folder, "title_lines"), f"{out_path}/text")
    return load_titles(spark, [f"{out_path}/text"], f"{out_path}/pages")


LOAD_TITLE_DUMP_SQL = sql.build_statement(sql.DUMP_GRAPH, "FROM pages")


def read_adjacency(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Write valid link lines to files and parse them with the ranking job's strict reader."""
    out_path = out_path or new_work_dir(spark, "links")
    lines = read_table(spark, folder, "link_lines")
    dumps.write_line_table(dumps.filter_well_formed_lines(lines), out_path)
    return dumps.read_adjacency(spark, [out_path])


READ_ADJACENCY_SQL = sql.build_statement(
    sql.PARSED_LINES, "SELECT src, dsts FROM adjacency"
)


def to_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the newer crawl to edge rows with the schema of the stored link table."""
    lines = read_table(spark, folder, "link_lines").select("line")
    return graph.to_edges(dumps.parse_link_lines(lines))


TO_EDGES_SQL = sql.build_statement(sql.DUMP_GRAPH, "FROM edges")


def malformed_link_lines(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Save each link line that would fail the ranking job, with its location and first error."""
    malformed_lines = dumps.malformed_lines(read_table(spark, folder, "link_lines"))
    return save_table(malformed_lines, out_path or new_work_dir(spark, "malformed"))


MALFORMED_LINK_LINES_SQL = sql.build_statement(
    sql.PARSED_LINES,
    """
    SELECT file_name, line_no, line, token,
        CASE WHEN token = '' THEN 'no_source'
            WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN 'overflow'
            WHEN token = source THEN 'bad_source' ELSE 'bad_target' END AS reason
    FROM checked WHERE token IS NOT NULL""",
)


def dump_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute twelve data quality counts that check the link and title files for consistency."""
    return integrity_report(
        read_table(spark, folder, "link_lines"),
        read_table(spark, folder, "title_lines"),
    )


DUMP_INTEGRITY_REPORT_SQL = sql.build_statement(
    sql.DUMP_GRAPH,
    """
    SELECT 'titles' AS check_name, count(*) AS n FROM pages
    UNION ALL SELECT 'blank_titles', count(*) FROM pages WHERE title = ''
    UNION ALL SELECT 'repeated_titles', count(*) - count(DISTINCT title)
        FROM pages WHERE title <> ''
    UNION ALL SELECT 'link_lines', count(*) FROM link_lines
    UNION ALL SELECT 'malformed_lines', count(token) FROM checked
    UNION ALL SELECT 'links', count(*) FROM links
    UNION ALL SELECT 'self_links', count(*) FROM links WHERE src = dst
    UNION ALL SELECT 'repeated_links', count(*) - count(DISTINCT (src, dst)) FROM links
    UNION ALL SELECT 'split_sources', count(*)
        FROM (SELECT src FROM adjacency GROUP BY src HAVING count(*) > 1)
    UNION ALL SELECT 'untitled_sources', count(DISTINCT src)
        FROM edges ANTI JOIN pages ON page_id = src
    UNION ALL SELECT 'untitled_targets', count(DISTINCT dst)
        FROM links ANTI JOIN pages ON page_id = dst
    UNION ALL SELECT 'pages_without_line', count(*) FROM pages ANTI JOIN edges ON page_id = src""",
)


def crawl_link_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return links that were added, removed or changed in count since the stored crawl."""
    return link_differences(
        read_table(spark, folder, "page_links"), to_edges(spark, folder)
    )


CRAWL_LINK_DIFF_SQL = sql.build_statement(
    sql.DUMP_GRAPH,
    """
    SELECT src, dst, coalesce(a.n, 0) AS old_links, coalesce(b.n, 0) AS new_links,
        CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'recounted' END
            AS outcome
    FROM (SELECT src, dst, count(*) AS n FROM page_links WHERE dst IS NOT NULL GROUP BY ALL) a
    FULL JOIN (SELECT src, dst, count(*) AS n FROM links GROUP BY ALL) b USING (src, dst)
    WHERE a.n IS DISTINCT FROM b.n""",
)


def clean_link_graph(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Build the weighted graph of titled pages, quarantining rejected rows with a reason."""
    return clean_links(
        *read_graph(spark, folder), out_path or new_work_dir(spark, "clean")
    )


CLEAN_LINK_GRAPH_SQL = """
SELECT src, dst, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY src) AS out_share
FROM page_links JOIN page_titles a ON a.page_id = src JOIN page_titles b ON b.page_id = dst
WHERE src <> dst GROUP BY src, dst
"""


def export_graph_dump(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Write the stored crawl as link and title files that the ranking job can read."""
    return export_graph(
        *read_graph(spark, folder), out_path or new_work_dir(spark, "export")
    )


EXPORT_GRAPH_DUMP_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY page_id) AS new_id FROM page_titles),
lists AS (
    SELECT src AS page_id, string_agg(' ' || new_id, '' ORDER BY new_id) AS targets
    FROM page_links JOIN numbered ON numbered.page_id = dst GROUP BY src)
SELECT page_id, new_id, title, concat(new_id, ':', targets) AS link_line
FROM numbered LEFT JOIN lists USING (page_id)
"""
