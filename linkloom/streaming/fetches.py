"""Streaming jobs that maintain tables from the page fetch feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.calendar import to_utc_date
from linkloom.operators import fetches as feed
from linkloom.operators.search import match_terms
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import first_per_group
from linkloom.plans.skew import lookup_join
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.counters import apply_count_deltas
from linkloom.streaming.graph import init_link_log, replace_link_lists, init_title_table
from linkloom.streaming.link_share import LinkShareTables
from linkloom.streaming.runner import RunningJob, for_each_batch


def track_link_lists(
    fetches: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Maintain the latest link list for each fetched page."""
    schema = "page_id long, fetch_id long, fetched_at timestamp, dsts array<long>"
    link_lists = VersionedTable(
        fetches.sparkSession, f"{path}/lists", schema, key=["page_id"]
    )
    latest_readings = _get_latest_per_key(feed.link_readings(fetches), link_lists.key)

    def process_batch(batch: DataFrame, version: int) -> None:
        upserts = batch.filter("NOT removed").drop("removed")
        link_lists.merge(version, upserts, cleared=batch.filter("removed"))

    return RunningJob(
        [for_each_batch(latest_readings, process_batch, path, interval)],
        link_lists.read,
    )


def track_backlink_counts(
    fetches: DataFrame, edges: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Maintain each page's inbound ``links`` and ``sources`` counts, initialized from ``edges``.

    Each batch retracts the previous links of the pages it updates and adds their new links.
    """
    link_log = init_link_log(edges, f"{path}/links", "src")
    schema = "dst long, links long, sources long"
    counts = VersionedTable(
        edges.sparkSession, f"{path}/counts", schema, ["dst"], bucket_by="dst"
    )
    aggregates = (F.sum("links").alias("links"), F.count("*").alias("sources"))
    counts.replace(0, link_log.read(0).groupBy("dst").agg(*aggregates))

    def process_batch(batch: DataFrame, version: int) -> None:
        apply_count_deltas(
            counts, version, replace_link_lists(link_log, batch, version).drop("src")
        )

    latest_readings = _get_latest_per_key(feed.link_readings(fetches), ["page_id"])
    return RunningJob(
        [for_each_batch(latest_readings, process_batch, path, interval)], counts.read
    )


def track_link_share(
    fetches: DataFrame,
    pages: DataFrame,
    edges: DataFrame,
    term: str,
    path: str,
    interval: str | None = None,
) -> RunningJob:
    """Publish a term's link-share ranking after every batch as fetches update the stored graph.

    Each batch reads only the links of pages that are updated, or that enter or leave the base set.
    """
    tables = LinkShareTables(pages, edges, term, path)
    schema = "page_id long, title string, votes long, score double"
    ranking = VersionedTable(fetches.sparkSession, f"{path}/ranking", schema)

    def process_batch(batch: DataFrame, version: int) -> None:
        tables.apply(batch.filter("NOT is_title"), batch.filter("is_title"), version)
        ranking.replace(version, tables.ranking(version))

    def read_ranking() -> DataFrame:
        return ranking.read() if ranking.has(1) else tables.ranking(0)

    link_lists = feed.link_readings(fetches).withColumn("is_title", F.lit(False))
    titles = feed.title_readings(fetches).withColumn("is_title", F.lit(True))
    latest_readings = _get_latest_per_key(
        link_lists.unionByName(titles, allowMissingColumns=True),
        ["page_id", "is_title"],
    )
    return RunningJob(
        [for_each_batch(latest_readings, process_batch, path, interval)], read_ranking
    )


def track_new_links(
    fetches: DataFrame, edges: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Count links that are not in ``edges``, by first-seen UTC date and target page.

    Each link's first-seen date is stored so that a late-arriving fetch can move it earlier.
    """
    spark = fetches.sparkSession
    edge_key = ["src", "dst"]
    stored_links = init_link_log(edges, f"{path}/stored", "src")
    schema = "src long, dst long, seen_on date"
    first_seen = VersionedTable(
        spark, f"{path}/links", schema, edge_key, bucket_by="src"
    )
    schema = "seen_on date, dst long, new_sources long"
    counts = VersionedTable(
        spark, f"{path}/counts", schema, ["seen_on", "dst"], bucket_by="dst"
    )
    min_fetch_date = F.min(to_utc_date("fetched_at")).alias("seen_on")
    deltas_expr = "stack(2, seen_on, 1L, known_on, -1L) AS (seen_on, new_sources)"

    def process_batch(batch: DataFrame, version: int) -> None:
        observed_links = feed.sighted_links(batch).filter("src <> dst")
        batch_links = materialize(observed_links.groupBy(*edge_key).agg(min_fetch_date))
        baseline_links = stored_links.read_matching(0, batch_links)
        known_links = first_seen.read_matching(version - 1, batch_links).toDF(
            *edge_key, "known_on"
        )
        upserts = materialize(
            batch_links.join(baseline_links, edge_key, "anti")
            .join(known_links, edge_key, "left")
            .filter("known_on IS NULL OR seen_on < known_on")
        )
        first_seen.merge(version, upserts.drop("known_on"))
        deltas = upserts.selectExpr("dst", deltas_expr)
        apply_count_deltas(counts, version, deltas.filter("seen_on IS NOT NULL"))

    return RunningJob(
        [for_each_batch(fetches, process_batch, path, interval)], counts.read
    )


def track_search_alerts(
    fetches: DataFrame,
    pages: DataFrame,
    terms: DataFrame,
    path: str,
    interval: str | None = None,
) -> RunningJob:
    """Maintain one alert per term and page where a fetched title matches but the stored one does not.

    Each alert references the earliest matching fetch and is never retracted.
    """
    key = ["term_id", "page_id"]
    schema = (
        "term_id long, page_id long, fetch_id long, fetched_at timestamp, title string"
    )
    alerts = VersionedTable(
        pages.sparkSession, f"{path}/alerts", schema, key, bucket_by="page_id"
    )
    titles = init_title_table(pages, f"{path}/titles")
    order_by = ["fetched_at", "fetch_id"]

    def process_batch(batch: DataFrame, version: int) -> None:
        matches = materialize(first_per_group(match_terms(batch, terms), key, order_by))
        stored_titles = titles.read_matching(0, matches)
        baseline_matches = lookup_join(
            stored_titles, matches, "page_id", term_id="term_id", term="term"
        ).filter(F.contains("title", "term"))
        new_alerts = matches.join(baseline_matches, key, "anti").drop("term")
        existing_alerts = alerts.read_matching(version - 1, matches)
        alerts.merge(
            version,
            first_per_group(new_alerts.unionByName(existing_alerts), key, order_by),
        )

    fetched_titles = fetches.select("page_id", "fetch_id", "fetched_at", "title")
    return RunningJob(
        [for_each_batch(fetched_titles, process_batch, path, interval)], alerts.read
    )


def _get_latest_per_key(readings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a stream of the latest record for each key.

    Deletions are also kept in Spark's state store, so a late-arriving fetch can neither overwrite
    a newer one nor restore a deleted page.
    """
    order_by = ["fetched_at", "fetch_id"]
    value_columns = [name for name in readings.columns if name not in [*key, *order_by]]
    latest_record = F.max(F.struct(*order_by, *value_columns)).alias("newest")
    return readings.groupBy(*key).agg(latest_record).select(*key, "newest.*")
