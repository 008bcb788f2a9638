"""Queries that run the end-to-end ranking job for a search term and compare its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.ranking import run_job
from linkloom.operators import evaluation
from linkloom.operators.graph import to_edges
from linkloom.operators.neighborhood import build_base_set_for_term
from linkloom.operators.ranking import HITS, LINK_SHARE, rank_pages
from linkloom.plans.lineage import materialize, new_work_dir
from linkloom.queries import DEFAULT_TERM, sql
from linkloom.sources import dumps
from linkloom.sources.results import read_results
from linkloom.sources.tables import read_graph, read_table

_SHARE_SCORES = (
    "scores AS (SELECT page_id, score AS authority, score AS hub FROM shares)"
)

_RANKING = """
ranking AS (FROM (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY score DESC, page_id) AS rank FROM (
        SELECT unnest(['authority', 'hub']) AS kind, page_id, title,
            unnest([authority, hub]) AS score
        FROM scores JOIN pages USING (page_id))
    UNION ALL BY NAME SELECT 'root' AS kind, page_id, title FROM roots
    UNION ALL BY NAME SELECT 'base' AS kind, page_id FROM base))"""

_RESULT_LINES = f"""
{_RANKING},
lines AS (
    SELECT CASE kind WHEN 'root' THEN 'RootSet' WHEN 'base' THEN 'BaseSet'
            WHEN 'hub' THEN 'HubScores' ELSE 'AuthorityScores' END AS folder,
        if(kind = 'root', row_number() OVER (PARTITION BY kind ORDER BY page_id), rank) AS line_pos,
        if(rank IS NULL, page_id, NULL) AS page_id, title, score
    FROM ranking)"""


def rank_tables_link_share(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the root set, base set and link-share rankings for the stored crawl."""
    return rank_pages(*read_graph(spark, folder), term, LINK_SHARE).as_table()


RANK_TABLES_LINK_SHARE_SQL = sql.build_statement(
    sql.STORED_GRAPH, sql.BASE, sql.SHARES, _SHARE_SCORES, _RANKING, "FROM ranking"
)


def rank_tables_hits(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the root set, base set and HITS authority and hub rankings for the stored crawl."""
    return rank_pages(*read_graph(spark, folder), term, HITS).as_table()


def rank_dump_link_share(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_TERM,
    out_path: str | None = None,
) -> DataFrame:
    """Run the link-share job on the newer crawl's text dump and read back its output."""
    return _rank_dump(spark, folder, term, out_path, LINK_SHARE)


RANK_DUMP_LINK_SHARE_SQL = sql.build_statement(
    sql.DUMP_GRAPH, sql.BASE, sql.SHARES, _SHARE_SCORES, _RESULT_LINES, "FROM lines"
)


def rank_dump_hits(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_TERM,
    out_path: str | None = None,
) -> DataFrame:
    """Run the HITS job on the newer crawl's text dump and read back its output."""
    return _rank_dump(spark, folder, term, out_path, HITS).drop("line_pos")


RANK_DUMP_HITS_SQL = sql.build_statement(
    sql.DUMP_GRAPH,
    sql.BASE,
    sql.base_set_hits_ctes(),
    _RESULT_LINES,
    "SELECT * EXCLUDE (line_pos) FROM lines",
)


def ranking_drift(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Compare each page's link share and rank between the stored and newer crawls."""
    adjacency = dumps.parse_link_lines(
        read_table(spark, folder, "link_lines").select("line")
    )
    new_pages = dumps.number_title_lines(read_table(spark, folder, "title_lines"))
    new_graph = (new_pages, to_edges(materialize(adjacency)))
    return evaluation.ranking_drift(read_graph(spark, folder), new_graph, term)


_RANKED_SHARES = (
    "SELECT *, rank() OVER (ORDER BY votes DESC) AS rank FROM shares WHERE votes > 0"
)

RANKING_DRIFT_SQL = f"""
SELECT page_id, a.score AS old_score, b.score AS new_score, a.rank AS old_rank, b.rank AS new_rank
FROM ({sql.build_statement(sql.STORED_GRAPH, sql.BASE, sql.SHARES, _RANKED_SHARES)}) a
FULL JOIN ({sql.build_statement(sql.DUMP_GRAPH, sql.BASE, sql.SHARES, _RANKED_SHARES)}) b USING (page_id)
"""


def link_share_vs_hits(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Measure agreement between link-share and HITS scores to assess the impact of switching."""
    pages, edges = read_graph(spark, folder)
    return evaluation.method_agreement(
        edges, build_base_set_for_term(pages, edges, term)
    )


LINK_SHARE_VS_HITS_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.BASE,
    sql.SHARES,
    sql.base_set_hits_ctes(),
    """
    SELECT kind, sum(least(x, y)) AS overlap, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS cosine
    FROM (
        SELECT unnest(['authority', 'hub']) AS kind, coalesce(score, 0) AS x,
            unnest([coalesce(authority, 0), coalesce(hub, 0)]) AS y
        FROM shares FULL JOIN scores USING (page_id))
    WHERE EXISTS (FROM inner_links) GROUP BY kind""",
)


def _rank_dump(
    spark: SparkSession, folder: str, term: str, out_path: str | None, method: str
) -> DataFrame:
    """Restore the dump from its line tables, quarantining malformed lines, and rank its pages."""
    out_path = out_path or new_work_dir(spark, "ranking")
    link_lines = read_table(spark, folder, "link_lines")
    dumps.malformed_lines(link_lines).write.parquet(f"{out_path}/quarantine")
    dumps.write_line_table(
        dumps.filter_well_formed_lines(link_lines), f"{out_path}/links"
    )
    dumps.write_line_table(
        read_table(spark, folder, "title_lines"), f"{out_path}/titles"
    )
    run_job(
        spark, [f"{out_path}/links"], [f"{out_path}/titles"], term, out_path, method
    )
    return read_results(spark, out_path)
