"""Triangle counts, clustering coefficients and k-core decomposition of the undirected graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import (
    join_to_endpoints,
    with_reverse_edges,
    undirected_edges,
)
from linkloom.operators.traversal import compute_hop_distances
from linkloom.plans.combiners import KeyedSumCombiner, sum_by_key
from linkloom.plans.iteration import blocks
from linkloom.plans.lineage import materialize, count_rows
from linkloom.plans.link_blocks import BOTH_WAYS, Superstep, link_blocks
from linkloom.plans.packed import Arrays, concat, mark_run_starts, take

_ITERATIONS_PER_CHECKPOINT = 8
_ITERATIONS_BEFORE_CASCADE = 64
# A cascade requires passes over all links, so larger graphs run more iterations before starting one.
_PAIRS_PER_ITERATION = 100_000
_HISTOGRAM_SIZE_FACTOR = 4
_HISTOGRAM_FIELDS = ("pages", "keys", "weights")
_LEVELS_SCHEMA = "page_id long, out_links long, in_links long, level long, lowered long, support long"


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(page_id, neighbours, triangles, clustering)`` for every page with a neighbor.

    Each undirected edge is oriented toward its higher-degree endpoint. This leaves hub pages with
    empty adjacency lists and no page with more than sqrt(2n) of the n edges. Each triangle is found
    exactly once, by intersecting the adjacency lists of an edge's endpoints.
    """
    pairs = materialize(undirected_edges(edges))
    degrees = materialize(_neighbor_counts(pairs))
    oriented_edges = materialize(
        join_to_endpoints(pairs, degrees).selectExpr(
            "if(src_neighbours <= dst_neighbours, src, dst) AS src",
            "if(src_neighbours <= dst_neighbours, dst, src) AS dst",
        )
    )
    adjacency = oriented_edges.groupBy(F.col("src").alias("page_id")).agg(
        F.collect_list("dst").alias("above")
    )
    triangle_vertices = (
        join_to_endpoints(oriented_edges, adjacency)
        .selectExpr(
            "src", "dst", "explode(array_intersect(src_above, dst_above)) AS apex"
        )
        .selectExpr("explode(array(src, dst, apex)) AS page_id")
    )
    triangles = triangle_vertices.groupBy("page_id").agg(
        F.count("*").alias("triangles")
    )
    clustering = (
        "if(neighbours > 1, 2D * triangles / neighbours / (neighbours - 1), 0D)"
    )
    counts = degrees.join(triangles, "page_id", "left").fillna({"triangles": 0})
    return counts.withColumn("clustering", F.expr(clustering))


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(page_id, neighbours, core_number)`` for every page with a neighbor.

    A page's level starts at its degree and is lowered to the h-index of its neighbors' levels until
    convergence (A. Montresor et al., "Distributed k-Core Decomposition", 2013). Neighbor levels are
    stored as a histogram, so the state stays small even for high-degree pages.

    After the first iterations few levels change, but convergence can be slow. The histograms are
    therefore built once from all links, and later supersteps only send deltas from pages whose level
    decreased. Changes that persist after many supersteps usually come from a long chain being peeled
    from its ends, and are propagated in a single cascade.
    """
    pairs = materialize(undirected_edges(edges))
    histogram_step = Superstep(
        _send_all_levels, _init_histograms, BOTH_WAYS, KeyedSumCombiner()
    )
    delta_step = Superstep(
        _send_level_changes, _update_levels, BOTH_WAYS, KeyedSumCombiner()
    )
    cascade_interval = _ITERATIONS_BEFORE_CASCADE
    cascade_interval += min(
        count_rows(pairs) // _PAIRS_PER_ITERATION, 3 * cascade_interval
    )
    with link_blocks(pairs, _HISTOGRAM_SIZE_FACTOR) as graph:
        state = graph.run(
            graph.blank(), [Superstep(lambda pages: {}, _init_levels, ways=())], None
        )
        while True:
            for block in blocks(cascade_interval, size=_ITERATIONS_PER_CHECKPOINT):
                steps = [
                    histogram_step if iteration == 1 else delta_step
                    for iteration in block
                ]
                state, active = graph.advance(state, steps)
                if not active:
                    return materialize(graph.run(state, [], _LEVELS_SCHEMA)).selectExpr(
                        "page_id",
                        "out_links + in_links AS neighbours",
                        "int(level) AS core_number",
                    )
            levels = materialize(graph.run(state, [], _LEVELS_SCHEMA))
            state = materialize(_cascade_level_decreases(pairs, levels))


def _init_levels(pages: Arrays, _: Arrays) -> Arrays:
    return {"level": pages["out_links"] + pages["in_links"]}


def _send_all_levels(pages: Arrays) -> Arrays:
    ones = np.ones_like(pages["level"])
    return {"senders": ones > 0, "keys": pages["level"], "weights": ones}


def _send_level_changes(pages: Arrays) -> Arrays:
    """Send deltas from pages whose level decreased: -1 for the old level and +1 for the new one."""
    keys = np.column_stack([pages["level"], pages["lowered"]])
    weights = np.broadcast_to(np.array([-1, 1]), keys.shape)
    return {"senders": pages["active"], "keys": keys, "weights": weights}


def _init_histograms(pages: Arrays, levels: Arrays) -> Arrays:
    initial_state = {
        "lowered": pages["level"],
        "support": np.zeros_like(pages["level"]),
    }
    return _update_levels({**initial_state, **take(levels, slice(0))}, levels)


def _update_levels(pages: Arrays, moves: Arrays) -> Arrays:
    """Apply the histogram deltas in ``moves`` and recompute the h-index of the affected pages.

    Neighbors at or above a page's own level share one histogram bucket. ``support`` counts the
    neighbors at or above the ``lowered`` level, so it remains valid once that level takes effect.
    """
    level = pages["lowered"]
    histograms = {name: pages[name] for name in _HISTOGRAM_FIELDS}
    has_delta = np.zeros(len(level), bool)
    has_delta[moves["pages"]] = True
    affected = has_delta[histograms["pages"]]
    merged = concat([take(histograms, affected), moves])
    merged["keys"] = np.minimum(merged["keys"], level[merged["pages"]])
    merged = sum_by_key(merged, "pages")
    merged = take(merged, merged["weights"] > 0)
    merged = take(merged, np.lexsort([-merged["keys"], merged["pages"]]))

    page_indices, levels, counts = (merged[name] for name in _HISTOGRAM_FIELDS)
    running_totals = np.cumsum(counts)
    counts_at_or_above = running_totals - np.maximum.accumulate(
        (running_totals - counts) * mark_run_starts(page_indices)
    )
    lowered = level * ~has_delta
    support = pages["support"] * ~has_delta
    np.maximum.at(lowered, page_indices, np.minimum(levels, counts_at_or_above))
    np.add.at(support, page_indices, counts * (levels >= lowered[page_indices]))
    state = {
        "level": level,
        "lowered": lowered,
        "support": support,
        "active": lowered < level,
    }
    return {**state, **concat([take(histograms, ~affected), merged])}


def _cascade_level_decreases(pairs: DataFrame, levels: DataFrame) -> DataFrame:
    """Propagate level decreases through pages with no surplus support and return the new levels.

    Such a page's level decreases as soon as that of any same-level neighbor does, so propagation
    reduces to a reachability search.
    """
    critical_pages = levels.filter("support <= level OR lowered < level").select(
        "page_id", "level"
    )
    same_level_edges = (
        join_to_endpoints(pairs, critical_pages)
        .filter("src_level = dst_level")
        .select("src", "dst")
    )
    reachable = compute_hop_distances(
        with_reverse_edges(materialize(same_level_edges)),
        levels.filter("lowered < level"),
    )
    return levels.join(reachable, "page_id", "left").selectExpr(
        "page_id", "if(hops IS NULL, level, least(lowered, level - 1)) AS level"
    )


def _neighbor_counts(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS page_id")
    return endpoints.groupBy("page_id").agg(F.count("*").alias("neighbours"))
