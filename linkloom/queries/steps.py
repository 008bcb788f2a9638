"""Queries that run individual steps of the ranking job to inspect intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import hits, neighborhood, ranking, search, votes
from linkloom.operators.neighborhood import build_base_set_for_term
from linkloom.plans.lineage import materialize, new_work_dir
from linkloom.queries import DEFAULT_TERM, sql
from linkloom.sources import results
from linkloom.sources.tables import read_graph, read_table, save_table


def _build_base_set_sql(*parts: str) -> str:
    return sql.build_statement(sql.STORED_GRAPH, sql.BASE, *parts)


def root_set(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_TERM,
    out_path: str | None = None,
) -> DataFrame:
    """Return pages whose title contains the term and write them to a ``RootSet`` directory."""
    root = materialize(search.root_set(read_table(spark, folder, "page_titles"), term))
    results.write_root_set(
        root, f"{out_path or new_work_dir(spark, 'search')}/{results.ROOT_SET}"
    )
    return root


ROOT_SET_SQL = _build_base_set_sql("FROM roots")


def out_neighbors(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the pages that the root set links to."""
    pages, edges = read_graph(spark, folder)
    return neighborhood.out_neighbors(edges, search.root_set(pages, term))


OUT_NEIGHBORS_SQL = _build_base_set_sql(
    "SELECT DISTINCT dst AS page_id FROM links JOIN roots ON roots.page_id = src"
)


def in_neighbors(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the pages that link to the root set."""
    pages, edges = read_graph(spark, folder)
    return neighborhood.in_neighbors(edges, search.root_set(pages, term))


IN_NEIGHBORS_SQL = _build_base_set_sql(
    "SELECT DISTINCT src AS page_id FROM links JOIN roots ON roots.page_id = dst"
)


def base_set_roles(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_TERM,
    out_path: str | None = None,
) -> DataFrame:
    """Return the base set with role flags per page and write it to a ``BaseSet`` directory."""
    pages, edges = read_graph(spark, folder)
    base = materialize(neighborhood.base_set_roles(edges, search.root_set(pages, term)))
    results.write_base_set(
        base, f"{out_path or new_work_dir(spark, 'search')}/{results.BASE_SET}"
    )
    return base


BASE_SET_ROLES_SQL = _build_base_set_sql("""
    SELECT page_id, page_id IN (SELECT page_id FROM roots) AS is_root,
        page_id IN (SELECT dst FROM links JOIN roots r ON r.page_id = src) AS linked_from_root,
        page_id IN (SELECT src FROM links JOIN roots r ON r.page_id = dst) AS links_to_root
    FROM base""")


def base_subgraph(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_TERM,
    out_path: str | None = None,
) -> DataFrame:
    """Save the subgraph induced by the base set as an edge table with page titles."""
    pages, edges = read_graph(spark, folder)
    subgraph = neighborhood.titled_subgraph(
        pages, edges, build_base_set_for_term(pages, edges, term)
    )
    return save_table(subgraph, out_path or new_work_dir(spark, "subgraph"))


BASE_SUBGRAPH_SQL = _build_base_set_sql(
    sql.INNER_LINKS,
    """
    SELECT src, dst, count(*) AS links, a.title AS src_title, b.title AS dst_title
    FROM inner_links LEFT JOIN pages a ON a.page_id = src LEFT JOIN pages b ON b.page_id = dst
    GROUP BY ALL""",
)


def authority_votes(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Run one authority update, scoring pages by their incoming links from the base set."""
    pages, edges = read_graph(spark, folder)
    base = build_base_set_for_term(pages, edges, term)
    return votes.build_vote_report(
        votes.authority_votes(edges, votes.seed_scores(base)), base
    )


AUTHORITY_VOTES_SQL = _build_base_set_sql("""
    SELECT dst AS page_id, count(*)::DOUBLE AS votes, count(*) / sum(count(*)) OVER () AS score,
        dst IN (FROM base) AS in_base
    FROM links WHERE src IN (FROM base) GROUP BY dst""")


def hub_votes(spark: SparkSession, folder: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Run one hub update, scoring pages by their outgoing links to the base set."""
    pages, edges = read_graph(spark, folder)
    base = build_base_set_for_term(pages, edges, term)
    return votes.build_vote_report(
        votes.hub_votes(edges, votes.seed_scores(base)), base
    )


HUB_VOTES_SQL = _build_base_set_sql(
    sql.SHARES,
    "SELECT page_id, votes::DOUBLE AS votes, score, page_id IN (FROM base) AS in_base FROM shares",
)


def link_share_scores(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return link-share scores for a term before the title join, including untitled pages."""
    pages, edges = read_graph(spark, folder)
    return votes.link_share_scores(edges, build_base_set_for_term(pages, edges, term))


LINK_SHARE_SCORES_SQL = _build_base_set_sql(
    sql.SHARES, "SELECT page_id, score AS authority, score AS hub FROM shares"
)


def hits_scores(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return HITS scores for a term before the title join, including untitled pages."""
    pages, edges = read_graph(spark, folder)
    return hits.hits_scores(edges, build_base_set_for_term(pages, edges, term))


HITS_SCORES_SQL = _build_base_set_sql(
    sql.base_set_hits_ctes(), "SELECT * EXCLUDE (term_id) FROM scores"
)


def sort_scores(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the full link-share ranking with titles, sorted by descending score."""
    pages, edges = read_graph(spark, folder)
    shares = votes.compute_link_shares(
        edges, build_base_set_for_term(pages, edges, term)
    )
    return ranking.sort_scores(ranking.attach_titles(shares.drop("votes"), pages))


SORT_SCORES_SQL = _build_base_set_sql(
    sql.SHARES,
    """
    SELECT page_id, title, score, row_number() OVER (ORDER BY score DESC, page_id) AS rank
    FROM shares JOIN pages USING (page_id)""",
)
