"""Incrementally update stored tables from the fetch feed.

Each update commits one numbered table version, so it is safe to retry or restart.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import fetches as feed
from linkloom.operators.search import root_set
from linkloom.plans.lineage import materialize
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versioned import VersionedTable


def link_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned edge table in which a merge replaces all rows of a changed source."""
    return VersionedTable(spark, path, SCHEMAS["page_links"], key=["src"])


def title_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned table of page titles, keyed by ``page_id``."""
    return VersionedTable(spark, path, SCHEMAS["page_titles"], key=["page_id"])


def weekly_share_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned table of link shares, partitioned and overwritten by week."""
    schema = "week_start date, page_id long, votes long, score double"
    return VersionedTable(
        spark, path, schema, key=["week_start"], partition_by=["week_start"]
    )


def merge_links(table: VersionedTable, fetches: DataFrame, version: int) -> None:
    """Replace the links of pages whose links were fetched, and delete those of removed pages."""
    latest_readings = materialize(feed.latest(feed.link_readings(fetches)))
    removed_sources = latest_readings.filter("removed").select(
        F.col("page_id").alias("src")
    )
    table.merge(version, feed.edges_of(latest_readings), cleared=removed_sources)


def merge_titles(table: VersionedTable, fetches: DataFrame, version: int) -> None:
    """Upsert the latest fetched title for each page and delete removed pages."""
    latest_readings = materialize(feed.latest(feed.title_readings(fetches)))
    upserts = latest_readings.filter("NOT removed").select("page_id", "title")
    table.merge(version, upserts, cleared=latest_readings.filter("removed"))


def classify_title_changes(table: VersionedTable, since: int) -> DataFrame:
    """Label current pages as ``added``, ``renamed`` or ``kept`` relative to version ``since``."""
    previous_titles = table.read(since).withColumnRenamed("title", "old_title")
    outcome = (
        F.when(F.col("old_title").isNull(), "added")
        .when(F.col("old_title") != F.col("title"), "renamed")
        .otherwise("kept")
    )
    joined = table.read().join(previous_titles, "page_id", "left")
    return joined.select("page_id", "title", outcome.alias("outcome"))


def backfill_weeks(
    table: VersionedTable,
    pages: DataFrame,
    edges: DataFrame,
    fetches: DataFrame,
    term: str,
    weeks: Sequence[date] | None = None,
) -> None:
    """Overwrite a term's link shares for ``weeks`` only (given as Mondays; defaults to all)."""
    weeks = feed.fetch_weeks(fetches) if weeks is None else list(weeks)
    shares = feed.weekly_link_shares(edges, fetches, root_set(pages, term), weeks)
    week_start = F.explode(F.lit(weeks).cast("array<date>")).alias("week_start")
    latest_version = table.latest_version()
    version = 0 if latest_version is None else latest_version + 1
    table.merge(version, shares, cleared=table.spark.range(1).select(week_start))
