"""Incremental maintenance of the vote counts for a term's link-share ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import with_reverse_edges
from linkloom.operators.search import root_set
from linkloom.operators.votes import l1_normalize
from linkloom.plans.lineage import materialize, project
from linkloom.plans.skew import lookup_join
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.counters import apply_count_deltas
from linkloom.streaming.graph import init_link_log, replace_link_lists, init_title_table


class LinkShareTables:
    """Link-share state tables for one term, initialized from the stored graph.

    ``reasons`` is a reference count per page: 1 if it is a root, plus its links to and from roots.
    A page is in the base set while that count is positive. ``votes`` counts its links into the base
    set. Both are sums over links to a set, so an update needs only the changed links and the links
    of pages that entered or left that set.
    """

    def __init__(
        self, pages: DataFrame, edges: DataFrame, term: str, path: str
    ) -> None:
        def create_count_table(name: str) -> VersionedTable:
            spark = pages.sparkSession
            schema = "page_id long, links long"
            return VersionedTable(
                spark, f"{path}/{name}", schema, ["page_id"], bucket_by="page_id"
            )

        self._term = term
        self._titles = init_title_table(pages, f"{path}/titles")
        self._links = {
            endpoint: init_link_log(edges, f"{path}/links-by-{endpoint}", endpoint)
            for endpoint in ("src", "dst")
        }
        self._reasons = create_count_table("reasons")
        self._votes = create_count_table("votes")
        if not self._votes.has(0):
            links = self._links["src"].read(0)
            roots = self._roots(pages, 1)
            ref_count_deltas = _get_inbound_link_deltas(
                with_reverse_edges(links), roots
            ).union(roots)
            self._reasons.replace(0, _sum_links_by_page(ref_count_deltas))
            self._votes.replace(
                0,
                _sum_links_by_page(
                    _get_inbound_link_deltas(
                        links, _to_membership_deltas(self._reasons.read(0))
                    )
                ),
            )

    def apply(
        self, link_readings: DataFrame, title_readings: DataFrame, version: int
    ) -> None:
        """Apply a batch with at most one link record and one title record per page."""
        link_deltas = project(
            replace_link_lists(self._links["src"], link_readings, version),
            "src",
            "dst",
            "links",
        )
        self._links["dst"].merge(version, link_deltas)
        affected_pages = materialize(
            with_reverse_edges(link_deltas).selectExpr("dst AS page_id").distinct()
        )

        old_titles = self._titles.read_matching(version - 1, title_readings)
        new_titles = title_readings.filter("NOT removed").select("page_id", "title")
        self._titles.merge(
            version, new_titles, cleared=title_readings.filter("removed")
        )
        signs_by_page = (
            self._roots(new_titles, 1)
            .union(self._roots(old_titles, -1))
            .groupBy("page_id")
        )
        root_deltas = materialize(
            signs_by_page.agg(F.sum("sign").alias("sign")).filter("sign <> 0")
        )

        old_roots = self._roots(
            self._titles.read_matching(version - 1, affected_pages), 1
        )
        ref_count_deltas = (
            _get_inbound_link_deltas(with_reverse_edges(link_deltas), old_roots)
            .union(self._links_at("src", root_deltas, version))
            .union(self._links_at("dst", root_deltas, version))
            .union(root_deltas)
        )
        base_set_deltas = materialize(
            apply_count_deltas(self._reasons, version, ref_count_deltas)
        )
        old_base_set = _to_membership_deltas(
            self._reasons.read_matching(version - 1, affected_pages)
        )
        vote_deltas = _get_inbound_link_deltas(link_deltas, old_base_set).union(
            self._links_at("dst", base_set_deltas, version)
        )
        apply_count_deltas(self._votes, version, vote_deltas)

    def ranking(self, version: int) -> DataFrame:
        """Return ``(page_id, title, votes, score)`` as of ``version``.

        Scores are L1-normalized, so a change to any vote count affects every score.
        """
        votes = self._votes.read(version).selectExpr(
            "page_id", "links AS votes", "links AS score"
        )
        shares = l1_normalize(votes)
        return lookup_join(
            self._titles.read_matching(version, shares), shares, "page_id"
        )

    def _roots(self, pages: DataFrame, sign: int) -> DataFrame:
        return root_set(pages, self._term).selectExpr("page_id", f"{sign}L AS sign")

    def _links_at(self, endpoint: str, pages: DataFrame, version: int) -> DataFrame:
        """For links whose ``endpoint`` is in ``pages``, return the neighbor and signed link count."""
        links = self._links[endpoint].read_matching(
            version, project(pages, F.col("page_id").alias(endpoint))
        )
        return _get_inbound_link_deltas(
            links if endpoint == "dst" else links.toDF("dst", "src", "links"), pages
        )


def _to_membership_deltas(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("page_id", "1L AS sign")


def _get_inbound_link_deltas(links: DataFrame, pages: DataFrame) -> DataFrame:
    inbound_links = lookup_join(links, pages, {"dst": "page_id"})
    return inbound_links.selectExpr("src AS page_id", "links * sign AS links")


def _sum_links_by_page(counts: DataFrame) -> DataFrame:
    return counts.groupBy("page_id").agg(F.sum("links").alias("links"))
