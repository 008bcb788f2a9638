"""Approximate betweenness centrality, estimated from sampled shortest paths.

M. Riondato and E. Kornaropoulos, "Fast Approximation of Betweenness Centrality through Sampling",
2016, with the balanced bidirectional search of M. Borassi and E. Natale, "KADABRA", 2019.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.components import component_labels
from linkloom.operators.graph import with_reverse_edges, distinct_links
from linkloom.operators.path_search import bidirectional_search
from linkloom.plans.combiners import MAXIMA
from linkloom.plans.lineage import materialize, materialize_with_metrics, count_rows
from linkloom.plans.link_blocks import (
    AGAINST,
    ALONG,
    LinkBlocks,
    Superstep,
    link_blocks,
)
from linkloom.plans.link_shelves import LinkBuckets, shelve_links
from linkloom.plans.ordering import number_rows
from linkloom.plans.packed import Arrays
from linkloom.plans.skew import lookup_join

# This many paths through the top pages give their total a standard error of 5%.
_MIN_CROSSINGS = 400
# The top pages of one half of the sample must reach this fraction of the other half's best total.
_MIN_AGREEMENT = 0.9
# Beyond this many samples per candidate pair, further sampling adds no useful information.
_DRAWS_PER_PAIR = 64
# Many searches may visit a page at once, so split its adjacency list well before it fills a task.
_SLICE_ROWS = 1000


class _PathEndpoints(NamedTuple):
    """Candidate start and goal pages for paths with at least one intermediate page.

    A start's goals are those in its weakly connected component: the ``goals`` consecutive rows
    beginning at row number ``first_goal``.
    """

    starts: DataFrame
    goals: DataFrame
    pairs: float


def top_pages_by_betweenness(
    edges: DataFrame, top: int = 100, first_sample: int = 10_000
) -> DataFrame:
    """Return ``(page_id, rank, betweenness)`` for the ``top`` pages by estimated betweenness.

    One shortest path is chosen per sampled pair. Only pairs that can have an intermediate page are
    sampled, and they are weighted accordingly. The sample grows until the pages selected from one
    half also score well on the held-out half. Ties at the cutoff are broken by ``routes``
    (in-degree times out-degree), highest first.
    """
    links = materialize(distinct_links(edges))
    with link_blocks(links) as graph:
        labelled = materialize(_compute_page_roles(graph)).join(
            component_labels(links, graph), "page_id"
        )
    pages, metrics = materialize_with_metrics(
        labelled, inner=F.expr("count_if(routes > 0)")
    )
    endpoints = _find_candidate_endpoints(pages)
    path_pages = pages.selectExpr("0L AS pair", "0L AS weight", "page_id").limit(0)
    num_samples = 0
    with shelve_links(with_reverse_edges(links), ["forward"], _SLICE_ROWS) as index:
        while num_samples < _DRAWS_PER_PAIR * endpoints.pairs:
            sample_ids = range(num_samples, max(first_sample, 4 * num_samples))
            paths = _sample_paths(index, _sample_pairs(endpoints, sample_ids))
            path_pages, num_samples = (
                materialize(path_pages.unionByName(paths)),
                sample_ids.stop,
            )
            if (metrics["inner"] or 0) <= top or _has_converged(path_pages, top):
                break

    total_pairs = count_rows(pages) * (count_rows(pages) - 1)
    betweenness = F.sum("weight") * (
        count_rows(endpoints.starts) / max(num_samples * total_pairs, 1)
    )
    estimates = path_pages.groupBy("page_id").agg(betweenness.alias("betweenness"))
    top_pages = (
        pages.select("page_id", "routes")
        .join(estimates, "page_id", "left")
        .fillna(0.0)
        .orderBy(F.desc("betweenness"), F.desc("routes"), "page_id")
        .limit(top)
    )
    ranked = number_rows(
        materialize(top_pages), [F.desc("betweenness"), "page_id"], "rank"
    )
    return ranked.select("page_id", F.col("rank").cast("int"), "betweenness")


def _compute_page_roles(graph: LinkBlocks) -> DataFrame:
    """Compute each page's ``routes`` (in-degree times out-degree) and endpoint flags.

    ``is_start`` marks pages that link to a page with routes; ``is_goal`` marks pages linked from one.
    """

    def send_intermediate_flag(pages: Arrays) -> Arrays:
        return {
            "inner": ((pages["in_links"] > 0) & (pages["out_links"] > 0)).view("i1")
        }

    def mark_starts(_: Arrays, messages: Arrays) -> Arrays:
        return {"is_start": messages["inner"] > 0}

    def mark_goals(pages: Arrays, messages: Arrays) -> Arrays:
        return {"is_start": pages["is_start"], "is_goal": messages["inner"] > 0}

    steps = [
        Superstep(send_intermediate_flag, mark_starts, AGAINST, MAXIMA),
        Superstep(send_intermediate_flag, mark_goals, ALONG, MAXIMA),
    ]
    schema = (
        "page_id long, in_links long, out_links long, is_start boolean, is_goal boolean"
    )
    return graph.run(graph.blank(), steps, schema).selectExpr(
        "page_id", "double(in_links) * out_links AS routes", "is_start", "is_goal"
    )


def _find_candidate_endpoints(pages: DataFrame) -> _PathEndpoints:
    starts, goals = (
        pages.filter(flag_col).select("page_id", "label")
        for flag_col in ("is_start", "is_goal")
    )
    goals = number_rows(goals, ["label", "page_id"], "place")
    goal_ranges = goals.groupBy("label").agg(
        F.min("place").alias("first_goal"), F.count("*").alias("goals")
    )
    starts, metrics = materialize_with_metrics(
        lookup_join(starts, goal_ranges, "label"), pairs=F.expr("sum(double(goals))")
    )
    return _PathEndpoints(
        number_rows(starts, ["page_id"], "place"), goals, metrics["pairs"] or 0
    )


def _sample_pairs(endpoints: _PathEndpoints, sample_ids: range) -> DataFrame:
    """Sample pairs as ``(pair, weight, forward, page_id)``, with a start row and a goal row each."""
    pairs = endpoints.starts.sparkSession.range(
        sample_ids.start, sample_ids.stop
    ).selectExpr(
        "id AS pair",
        f"pmod(xxhash64(id, 0), {count_rows(endpoints.starts)}) + 1 AS place",
    )
    with_start = lookup_join(pairs, endpoints.starts, "place").selectExpr(
        "pair",
        "goals",
        "page_id AS start",
        "first_goal + pmod(xxhash64(pair, 1), goals) AS place",
    )
    valid_pairs = lookup_join(
        with_start, endpoints.goals, "place", goal="page_id"
    ).filter("start <> goal")
    return valid_pairs.selectExpr(
        "pair",
        "goals AS weight",
        "stack(2, true, start, false, goal) AS (forward, page_id)",
    )


def _has_converged(path_pages: DataFrame, top: int) -> bool:
    """Check that the even pairs' top pages lie on enough paths and are near-optimal on odd pairs."""
    split_scores = path_pages.groupBy("page_id").agg(
        F.expr("sum(weight * (1 - pair % 2)) AS even"),
        F.expr("sum(weight * (pair % 2)) AS odd"),
    )
    top_pages, holdout_metrics = materialize_with_metrics(
        split_scores.orderBy(F.desc("even"), "page_id").limit(top), total=F.sum("odd")
    )
    (best_total,) = (
        split_scores.orderBy(F.desc("odd")).limit(top).agg(F.sum("odd")).first()
    )
    num_paths = (
        lookup_join(path_pages, top_pages, "page_id", "semi")
        .select("pair")
        .distinct()
        .count()
    )
    return (
        num_paths >= _MIN_CROSSINGS
        and holdout_metrics["total"] >= _MIN_AGREEMENT * best_total
    )


def _sample_paths(index: LinkBuckets, endpoints: DataFrame) -> DataFrame:
    """Sample one shortest path per connected pair.

    Returns a ``(pair, weight, page_id)`` row for each intermediate page.
    """
    endpoints = materialize(endpoints)
    candidate_routes = bidirectional_search(index, endpoints.drop("weight"))
    sampled_routes = candidate_routes.groupBy("pair").agg(
        _sample_weighted_route("route", F.col("paths")).alias("route")
    )
    return sampled_routes.join(
        endpoints.filter("forward").select("pair", "weight"), "pair"
    ).selectExpr(
        "pair", "weight", "explode(slice(route, 2, size(route) - 2)) AS page_id"
    )


def _sample_weighted_route(route_col: str, weight: Column) -> Column:
    """Sample one route per group in proportion to ``weight``, by smallest exponential random key."""
    uniform = (F.pmod(F.xxhash64("pair", route_col), F.lit(2**52)) + 0.5) / 2**52
    return F.min_by(route_col, -F.log(uniform) / weight)
