"""Common table expressions (CTEs) shared by the SQL versions of the queries."""

from __future__ import annotations

from linkloom.queries import DEFAULT_TERM


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


LINKS = "links AS (SELECT src, dst FROM edges WHERE dst IS NOT NULL)"

STORED_GRAPH = f"pages AS (FROM page_titles), edges AS (FROM page_links), {LINKS}"

SIMPLE_LINKS = (
    "simple_links AS (SELECT DISTINCT src, dst FROM page_links WHERE src <> dst)"
)

NEIGHBORS = """
neighbors AS (
    SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst
    FROM page_links WHERE src <> dst)"""

ALL_IDS = """
ids AS (
    SELECT DISTINCT page_id
    FROM (SELECT page_id FROM pages UNION SELECT src FROM edges UNION SELECT dst FROM links))"""

PARSED_LINES = """
tokenized AS (
    SELECT *, split_part(line, ':', 1) AS source,
        list_filter(string_split(split_part(line, ':', 2), ' '), lambda t: t <> '') AS targets
    FROM link_lines),
checked AS (
    SELECT *, list_filter(list_prepend(source, targets),
        lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+') OR try_cast(t AS BIGINT) IS NULL
    )[1] AS token
    FROM tokenized),
adjacency AS (
    SELECT file_name, line_no, try_cast(source AS BIGINT) AS src,
        try_cast(targets AS BIGINT[]) AS dsts
    FROM checked WHERE token IS NULL),
dump_edges AS (
    SELECT file_name, src, unnest(if(len(dsts) = 0, [NULL], dsts)) AS dst FROM adjacency)"""

DUMP_GRAPH = f"""
{PARSED_LINES},
pages AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS page_id, line AS title
    FROM title_lines),
edges AS (SELECT src, dst FROM dump_edges),
{LINKS}"""

BASE = f"""
roots AS (FROM pages WHERE contains(title, '{DEFAULT_TERM}')),
base AS (
    SELECT DISTINCT page_id FROM (
        SELECT page_id FROM roots
        UNION SELECT dst FROM links JOIN roots ON page_id = src
        UNION SELECT src FROM links JOIN roots ON page_id = dst))"""

INNER_LINKS = (
    "inner_links AS (FROM links WHERE src IN (FROM base) AND dst IN (FROM base))"
)

SHARES = """
shares AS (
    SELECT src AS page_id, count(dst) AS votes, count(dst) / sum(count(dst)) OVER () AS score
    FROM edges WHERE coalesce(dst, src) IN (FROM base) GROUP BY src)"""

SEARCH_BASES = """
roots AS (SELECT term_id, page_id FROM search_terms JOIN pages ON contains(title, term)),
bases AS (
    SELECT DISTINCT term_id, page_id FROM (
        FROM roots
        UNION SELECT term_id, dst FROM links JOIN roots ON page_id = src
        UNION SELECT term_id, src FROM links JOIN roots ON page_id = dst))"""

SEARCH_SHARES = """
shares AS (
    SELECT term_id, src AS page_id, count(dst) AS votes,
        count(dst) / sum(count(dst)) OVER (PARTITION BY term_id) AS score
    FROM edges JOIN bases ON bases.page_id = coalesce(dst, src) GROUP BY term_id, src)"""

LINK_READINGS = """
link_readings AS (
    SELECT DISTINCT page_id, fetch_id, fetched_at, removed,
        if(removed, [], list_filter(dsts, lambda d: d IS NOT NULL)) AS dsts
    FROM page_fetches WHERE removed OR dsts IS NOT NULL)"""

FETCHED_GRAPH = f"""
{LINK_READINGS},
latest_links AS (
    FROM link_readings
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
latest_titles AS (
    FROM page_fetches WHERE removed OR title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
pages AS (FROM (
    SELECT page_id, title FROM page_titles ANTI JOIN latest_titles USING (page_id)
    UNION ALL SELECT page_id, title FROM latest_titles WHERE NOT removed)),
edges AS (FROM (
    SELECT src, dst FROM page_links ANTI JOIN latest_links ON src = page_id
    UNION ALL
    SELECT page_id, unnest(if(len(dsts) = 0, [NULL], dsts)) FROM latest_links WHERE NOT removed)),
{LINKS}"""


def hits_ctes(
    links_sql: str, seed_sql: str, iterations: int = 25, split_votes: bool = False
) -> str:
    """Build the ``steps`` and final ``scores`` CTEs that run HITS per ``term_id``.

    ``links_sql`` selects ``(term_id, src, dst)`` and ``seed_sql`` selects
    ``(term_id, page_id, hub)``. Odd steps hold authority scores and even steps hold hub scores.
    """
    weight_expr = (
        "1 / count(*) OVER (PARTITION BY term_id, parity, page_id)"
        if split_votes
        else "1"
    )
    return f"""
graph(term_id, src, dst) AS ({links_sql}),
start(term_id, page_id, hub) AS ({seed_sql}),
arcs AS MATERIALIZED (
    SELECT *, {weight_expr} AS weight FROM (
        SELECT term_id, 0 AS parity, src AS page_id, dst AS receiver FROM graph
        UNION ALL SELECT term_id, 1, dst, src FROM graph)),
steps(step, term_id, page_id, score) AS (
    SELECT 0, term_id, page_id, hub::DOUBLE FROM start
    UNION ALL
    SELECT step + 1, term_id, receiver, sum(score * weight)
        / greatest(sum(sum(score * weight)) OVER (PARTITION BY term_id), 1e-300)
    FROM steps JOIN arcs USING (term_id, page_id)
    WHERE parity = step % 2 AND step < {2 * iterations}
    GROUP BY step, term_id, receiver),
scores AS (
    SELECT term_id, page_id,
        coalesce(max(score) FILTER (step = {2 * iterations - 1}), 0) AS authority,
        coalesce(max(score) FILTER (step = {2 * iterations}), 0) AS hub
    FROM steps GROUP BY ALL)"""


def base_set_hits_ctes(iterations: int = 25, split_votes: bool = False) -> str:
    """Build :func:`hits_ctes` for the subgraph induced by ``base``."""
    links_sql = "SELECT 0, src, dst FROM inner_links"
    seed_sql = "SELECT 0, page_id, 1 FROM base"
    return f"{INNER_LINKS}, {hits_ctes(links_sql, seed_sql, iterations, split_votes)}"
