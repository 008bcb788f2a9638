"""Iterative scoring queries: HITS variants and random walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.whole_graph import refresh_scores, score_whole_graph
from linkloom.operators import hits, walks
from linkloom.operators.graph import (
    all_page_ids,
    endpoints,
    distinct_links,
    drop_navigation_links,
)
from linkloom.operators.neighborhood import build_base_set_for_term
from linkloom.operators.search import root_set
from linkloom.operators.spectral import compute_hub_authority_sets
from linkloom.plans.lineage import new_work_dir
from linkloom.queries import DEFAULT_TERM, sql
from linkloom.sources.tables import read_graph, read_table

_SCORES = "SELECT page_id, authority, hub FROM scores"

_LINK_SHARES = """
moves AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share FROM links)"""

_WALK_FROM_STARTS = f"""
{_LINK_SHARES},
walk(step, page_id, score) AS (
    SELECT 0, page_id, 1 / count(*) OVER () FROM starts
    UNION ALL
    SELECT step + 1, page_id, sum(score) FROM (
        SELECT step, dst AS page_id, 0.85 * score * share AS score
        FROM walk JOIN moves ON src = page_id
        UNION ALL
        SELECT step, page_id, (0.15 + 0.85 * stuck) / count(*) OVER () FROM starts, (
            SELECT step, sum(if(page_id IN (SELECT src FROM moves), 0, score)) AS stuck
            FROM walk GROUP BY step))
    WHERE step < 25 GROUP BY step, page_id)"""


def hits_whole_graph(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Compute HITS scores for all pages. Reuse ``out_path`` to resume an interrupted run."""
    pages, edges = read_graph(spark, folder)
    out_path = out_path or new_work_dir(spark, "scores")
    return score_whole_graph(edges, all_page_ids(pages, edges), out_path)


HITS_WHOLE_GRAPH_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.ALL_IDS,
    sql.hits_ctes("SELECT 0, src, dst FROM links", "SELECT 0, page_id, 1 FROM ids"),
    _SCORES,
)


def hits_refresh_after_fetches(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Save whole-graph scores, then apply the fetches and run five more iterations."""
    out_path = out_path or new_work_dir(spark, "scores")
    edges = read_table(spark, folder, "page_links")
    saved_scores = score_whole_graph(edges, endpoints(edges), out_path)
    fetches = read_table(spark, folder, "page_fetches")
    return refresh_scores(saved_scores, edges, fetches, f"{out_path}/refreshed")


HITS_REFRESH_AFTER_FETCHES_SQL = sql.build_statement(
    f"saved AS MATERIALIZED ({HITS_WHOLE_GRAPH_SQL})",
    sql.FETCHED_GRAPH,
    """
    before AS (
        SELECT page_id, coalesce(authority, 0) AS old_authority, coalesce(hub, 0) AS old_hub
        FROM (SELECT DISTINCT unnest([src, dst]) AS page_id FROM links)
        LEFT JOIN saved USING (page_id))""",
    sql.hits_ctes(
        "SELECT 0, src, dst FROM links", "SELECT 0, page_id, old_hub FROM before", 5
    ),
    "SELECT before.*, authority, hub FROM before JOIN scores USING (page_id)",
)


def hits_until_stable(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Run HITS to convergence for a search term and return the scores and iteration count."""
    pages, edges = read_graph(spark, folder)
    scores = hits.stable_hits_scores(edges, build_base_set_for_term(pages, edges, term))
    return scores.withColumnRenamed("iterations", "rounds")


HITS_UNTIL_STABLE_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.BASE,
    sql.base_set_hits_ctes(iterations=100),
    """
    changes AS (
        SELECT (b.step + 1) // 2 AS n, sum(abs(b.score - a.score)) AS change
        FROM steps a JOIN steps b ON a.page_id = b.page_id AND b.step = a.step + 2 GROUP BY n),
    outcome AS (
        SELECT coalesce(min(n), 100)::INTEGER AS rounds, count(*) > 0 AS converged
        FROM range(2, 101) numbers(n) LEFT JOIN changes USING (n)
        WHERE coalesce(change, 0) < 1e-6)""",
    """
    SELECT page_id, coalesce(max(score) FILTER (step = 2 * rounds - 1), 0) AS authority,
        coalesce(max(score) FILTER (step = 2 * rounds), 0) AS hub, rounds, converged
    FROM steps, outcome GROUP BY page_id, rounds, converged""",
)


def hits_without_navigation(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Compute HITS scores for a term, excluding site-wide links, duplicates and self-links."""
    pages, edges = read_graph(spark, folder)
    links = drop_navigation_links(distinct_links(edges))
    return hits.hits_scores(links, build_base_set_for_term(pages, links, term))


HITS_WITHOUT_NAVIGATION_SQL = sql.build_statement(
    sql.SIMPLE_LINKS,
    """
    pages AS (FROM page_titles),
    links AS (
        FROM simple_links QUALIFY 20 * count(*) OVER (PARTITION BY dst)
            <= (SELECT count(DISTINCT src) FROM simple_links))""",
    sql.BASE,
    sql.base_set_hits_ctes(),
    _SCORES,
)


def salsa_scores(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Compute SALSA (degree-normalized) hub and authority scores for a search term."""
    pages, edges = read_graph(spark, folder)
    return hits.salsa_scores(edges, build_base_set_for_term(pages, edges, term))


SALSA_SCORES_SQL = sql.build_statement(
    sql.STORED_GRAPH, sql.BASE, sql.base_set_hits_ctes(split_votes=True), _SCORES
)


def secondary_hubs_and_authorities(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Compute the top three independent sets of hubs and authorities for a search term."""
    pages, edges = read_graph(spark, folder)
    return compute_hub_authority_sets(
        edges, build_base_set_for_term(pages, edges, term)
    )


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute query-independent PageRank for every page."""
    return walks.pagerank(*read_graph(spark, folder))


PAGERANK_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.ALL_IDS,
    "starts AS (FROM ids)",
    _WALK_FROM_STARTS,
    "SELECT page_id, title, score FROM walk LEFT JOIN pages USING (page_id) WHERE step = 25",
)


def topic_pagerank(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Compute personalized PageRank from the root set, reaching beyond the one-hop base set."""
    pages, edges = read_graph(spark, folder)
    return walks.topic_pagerank(edges, root_set(pages, term))


TOPIC_PAGERANK_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.BASE,
    "starts AS (SELECT page_id FROM roots)",
    _WALK_FROM_STARTS,
    "SELECT page_id, page_id IN (FROM starts) AS is_root, score FROM walk WHERE step = 25",
)


def trust_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each page's link weight that originates from trusted seed pages."""
    trusted_pages = walks.get_trusted_pages(read_table(spark, folder, "page_labels"))
    return walks.propagate_trust(*read_graph(spark, folder), trusted_pages)


TRUST_PROPAGATION_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.ALL_IDS,
    _LINK_SHARES,
    """
    seeds AS MATERIALIZED (
        SELECT page_id, coalesce(NOT bool_or(is_spam), false)::DOUBLE AS seed
        FROM ids LEFT JOIN page_labels USING (page_id) GROUP BY page_id),
    flow(step, page_id, weight, trust) AS (
        SELECT 0, page_id, 1::DOUBLE, seed FROM seeds
        UNION ALL
        SELECT step + 1, page_id, sum(weight), sum(trust) FROM (
            SELECT step, dst AS page_id, 0.85 * share * weight AS weight,
                0.85 * share * trust AS trust
            FROM flow JOIN moves ON src = page_id
            UNION ALL SELECT step, page_id, 0.15, 0.15 * seed FROM flow JOIN seeds USING (page_id))
        WHERE step < 25 GROUP BY step, page_id)""",
    "SELECT page_id, weight, trust, trust / weight AS trust_share FROM flow WHERE step = 25",
)
