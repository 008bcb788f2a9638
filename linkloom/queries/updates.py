"""Batch queries that apply the fetch feed to the stored crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import updates
from linkloom.operators import fetches
from linkloom.plans.lineage import new_work_dir
from linkloom.queries import DEFAULT_TERM, sql
from linkloom.sources.tables import read_graph, read_table, save_table


def merge_fetched_links(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Merge each fetched page's latest links into a copy of the link table."""
    table = updates.link_table(spark, out_path or new_work_dir(spark, "links"))
    table.replace(0, read_table(spark, folder, "page_links"))
    feed = read_table(spark, folder, "page_fetches")
    updates.merge_links(table, feed, fetches.feed_version(feed))
    return table.read()


MERGE_FETCHED_LINKS_SQL = sql.build_statement(sql.FETCHED_GRAPH, "FROM edges")


def merge_fetched_titles(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Merge fetched titles into a copy of the page table and return each page's change type."""
    table = updates.title_table(spark, out_path or new_work_dir(spark, "titles"))
    table.replace(0, read_table(spark, folder, "page_titles"))
    feed = read_table(spark, folder, "page_fetches")
    updates.merge_titles(table, feed, fetches.feed_version(feed))
    return updates.classify_title_changes(table, since=0)


MERGE_FETCHED_TITLES_SQL = sql.build_statement(
    sql.FETCHED_GRAPH,
    """
    SELECT page_id, pages.title,
        CASE WHEN stored.title IS NULL THEN 'added'
            WHEN stored.title <> pages.title THEN 'renamed' ELSE 'kept' END AS outcome
    FROM pages LEFT JOIN page_titles stored USING (page_id)""",
)


def link_history(
    spark: SparkSession, folder: str, out_path: str | None = None
) -> DataFrame:
    """Build and save a history table of validity intervals for each link in the feed."""
    history = fetches.link_history(read_table(spark, folder, "page_fetches"))
    return save_table(history, out_path or new_work_dir(spark, "history"))


LINK_HISTORY_SQL = sql.build_statement(
    sql.LINK_READINGS,
    """
    turns AS (
        SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at, fetch_id) AS turn
        FROM link_readings),
    runs AS (
        SELECT src, dst, min(turn) AS first_turn, max(turn) AS last_turn FROM (
            SELECT *, turn - row_number() OVER (PARTITION BY src, dst ORDER BY turn) AS run
            FROM (SELECT DISTINCT page_id AS src, unnest(dsts) AS dst, turn FROM turns))
        GROUP BY src, dst, run)""",
    """
    SELECT src, dst, a.fetch_id AS first_fetch_id, a.fetched_at AS valid_from,
        b.fetched_at AS valid_to
    FROM runs JOIN turns a ON a.page_id = src AND a.turn = first_turn
    LEFT JOIN turns b ON b.page_id = src AND b.turn = last_turn + 1""",
)


def link_share_by_week(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_TERM,
    out_path: str | None = None,
) -> DataFrame:
    """Backfill a term's link-share scores as of the end of each week in the feed."""
    table = updates.weekly_share_table(spark, out_path or new_work_dir(spark, "weeks"))
    feed = read_table(spark, folder, "page_fetches")
    updates.backfill_weeks(table, *read_graph(spark, folder), feed, term)
    return table.read()


LINK_SHARE_BY_WEEK_SQL = sql.build_statement(
    sql.STORED_GRAPH,
    sql.BASE,
    sql.LINK_READINGS,
    """
    weeks AS (
        SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start
        FROM page_fetches),
    latest AS (
        SELECT week_start, page_id AS src, dsts
        FROM weeks JOIN link_readings ON epoch_us(fetched_at) < epoch_us(week_start + 7)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY week_start, page_id ORDER BY fetched_at DESC, fetch_id DESC)),
    weekly AS (FROM (
        FROM (FROM weeks, links) ANTI JOIN latest USING (week_start, src)
        UNION ALL SELECT week_start, src, unnest(dsts) FROM latest)),
    bases(week_start, dst) AS (FROM (
        SELECT week_start, page_id FROM weeks, roots
        UNION SELECT week_start, dst FROM weekly JOIN roots ON page_id = src
        UNION SELECT week_start, src FROM weekly JOIN roots ON page_id = dst))""",
    """
    SELECT week_start, src AS page_id, count(*) AS votes,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS score
    FROM weekly JOIN bases USING (week_start, dst) GROUP BY week_start, src""",
)
