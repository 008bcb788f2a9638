"""Queries that replay stored feeds through the streaming jobs until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.lineage import new_work_dir
from linkloom.queries import DEFAULT_TERM, sql
from linkloom.sources.tables import read_graph, read_table
from linkloom.streaming import fetches, intake, searches
from linkloom.streaming.sources import replay_feed, replay_line_table


def stream_link_file_intake(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Incrementally ingest link files from a landing directory into an edge table."""
    work_dir = out_path or new_work_dir(spark, "intake")
    lines = replay_line_table(
        read_table(spark, folder, "link_lines"), f"{work_dir}/landing"
    )
    return intake.ingest_link_files(lines, work_dir).finish()


STREAM_LINK_FILE_INTAKE_SQL = sql.build_statement(sql.PARSED_LINES, "FROM dump_edges")


def stream_adjacency_upsert(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Upsert the latest adjacency list for each fetched page."""
    feed, work_dir = _prepare_replay(spark, folder, "page_fetches", out_path)
    return fetches.track_link_lists(feed, work_dir).finish()


STREAM_ADJACENCY_UPSERT_SQL = sql.build_statement(
    sql.FETCHED_GRAPH,
    "SELECT page_id, fetch_id, fetched_at, dsts FROM latest_links WHERE NOT removed",
)


def stream_backlink_counts(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Maintain backlink counts per page as fetches add and remove links."""
    feed, work_dir = _prepare_replay(spark, folder, "page_fetches", out_path)
    edges = read_table(spark, folder, "page_links")
    return fetches.track_backlink_counts(feed, edges, work_dir).finish()


STREAM_BACKLINK_COUNTS_SQL = sql.build_statement(
    sql.FETCHED_GRAPH,
    "SELECT dst, count(*) AS links, count(DISTINCT src) AS sources FROM links GROUP BY dst",
)


def stream_link_share(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_TERM,
    out_path: str | None = None,
) -> DataFrame:
    """Maintain a term's link-share ranking as fetches change its root and base sets."""
    feed, work_dir = _prepare_replay(spark, folder, "page_fetches", out_path)
    return fetches.track_link_share(
        feed, *read_graph(spark, folder), term, work_dir
    ).finish()


STREAM_LINK_SHARE_SQL = sql.build_statement(
    sql.FETCHED_GRAPH,
    sql.BASE,
    sql.SHARES,
    "SELECT page_id, title, votes, score FROM shares JOIN pages USING (page_id) WHERE votes > 0",
)


def stream_new_links_daily(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Count new backlinks per page and day to identify trending pages and link campaigns."""
    feed, work_dir = _prepare_replay(spark, folder, "page_fetches", out_path)
    return fetches.track_new_links(
        feed, read_table(spark, folder, "page_links"), work_dir
    ).finish()


STREAM_NEW_LINKS_DAILY_SQL = """
SELECT seen_on, dst, count(*) AS new_sources FROM (
    SELECT src, dst, make_timestamp(min(epoch_us(fetched_at)))::DATE AS seen_on
    FROM (SELECT page_id AS src, unnest(dsts) AS dst, fetched_at FROM page_fetches)
    ANTI JOIN page_links USING (src, dst) WHERE src <> dst GROUP BY ALL)
GROUP BY ALL
"""


def stream_saved_search_alerts(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Emit an alert when a fetched title makes a page match a saved search for the first time."""
    feed, work_dir = _prepare_replay(spark, folder, "page_fetches", out_path)
    pages, terms = (
        read_table(spark, folder, name) for name in ("page_titles", "search_terms")
    )
    return fetches.track_search_alerts(feed, pages, terms, work_dir).finish()


STREAM_SAVED_SEARCH_ALERTS_SQL = """
SELECT term_id, page_id, fetch_id, fetched_at, f.title
FROM page_fetches f JOIN search_terms ON contains(f.title, term)
LEFT JOIN page_titles stored USING (page_id)
WHERE contains(stored.title, term) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY term_id, page_id ORDER BY fetched_at, fetch_id) = 1
"""


def stream_search_answers(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Return the match count and the match with the highest in-degree for each search request."""
    feed, work_dir = _prepare_replay(spark, folder, "search_requests", out_path)
    return searches.answer_requests(feed, *read_graph(spark, folder), work_dir).finish()


STREAM_SEARCH_ANSWERS_SQL = """
WITH catalogue AS (
    SELECT page_id, title, count(dst) AS in_links
    FROM page_titles LEFT JOIN page_links ON dst = page_id GROUP BY ALL),
found AS (
    SELECT term, count(*) AS n, first(page_id ORDER BY in_links DESC, page_id) AS best_page_id
    FROM (SELECT DISTINCT term FROM search_requests) JOIN catalogue ON contains(title, term)
    GROUP BY term)
SELECT DISTINCT request_id,
    CASE WHEN term IS NULL THEN 'invalid' WHEN n IS NULL THEN 'not_found' ELSE 'found' END
        AS status,
    coalesce(n, 0) AS matches, best_page_id
FROM search_requests LEFT JOIN found USING (term)
"""


def stream_hourly_searches(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Compute search traffic and the top term per hour, including requests up to six hours late."""
    feed, work_dir = _prepare_replay(spark, folder, "search_requests", out_path)
    return searches.track_hourly_searches(feed, work_dir).finish()


STREAM_HOURLY_SEARCHES_SQL = """
SELECT hour_start, sum(n)::BIGINT AS requests, count(*) AS terms,
    first(term ORDER BY n DESC, term) AS top_term, max(n) AS top_requests
FROM (
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, term,
        count(DISTINCT request_id) AS n
    FROM search_requests
    WHERE term IS NOT NULL AND received_at <= requested_at + INTERVAL 6 HOUR GROUP BY ALL)
GROUP BY hour_start
"""


def _prepare_replay(
    spark: SparkSession, folder: str, name: str, out_path: str | None
) -> tuple[DataFrame, str]:
    """Return a streaming DataFrame that replays a stored feed, and the job's working directory."""
    work_dir = out_path or new_work_dir(spark, "stream")
    return replay_feed(spark, folder, name, f"{work_dir}/landing"), work_dir
