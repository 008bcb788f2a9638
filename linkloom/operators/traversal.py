"""Breadth-first search and label propagation with no depth limit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.shortcuts import add_shortcut_edges
from linkloom.plans.iteration import iterate_with_checkpoints, iterate_until_converged
from linkloom.plans.limits import get_max_group_rows
from linkloom.plans.lineage import count_rows
from linkloom.plans.link_index import LinkIndex, index_links
from linkloom.plans.skew import lookup_join

# A search enters its tail phase once the ratio of visited pages to frontier pages exceeds this.
_TAIL_RATIO = 20
# On a small graph, this many blocks of single-hop steps are cheaper than building shortcuts.
_BLOCKS_BEFORE_SHORTCUTS = 5


def compute_hop_distances(
    edges: DataFrame, root: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``(page_id, hops, nearest_root)`` for every page reachable from a root.

    Ties between equidistant roots go to the smallest id. ``scope`` lists the columns in both inputs
    that identify independent searches.

    Most of a web graph is reached within a few hops, leaving a tail of long chains. In that phase
    the search uses only the links to unvisited pages, plus shortcut edges along their chains.
    """
    links = edges.filter("src <> dst")
    initial_state = root.selectExpr(
        *scope, "page_id", "0 AS hops", "page_id AS nearest_root", "true AS active"
    )
    max_group_rows = get_max_group_rows(edges.sparkSession)
    with index_links(links, scope) as index:
        checkpoints = iterate_with_checkpoints(
            initial_state, partial(_expand_frontier, index)
        )
        for block, (visited, frontier_size) in enumerate(checkpoints, start=1):
            if not frontier_size:
                return visited.drop("active")
            visited_count = count_rows(visited)
            if visited_count > _TAIL_RATIO * frontier_size and (
                visited_count > max_group_rows or block >= _BLOCKS_BEFORE_SHORTCUTS
            ):
                break

    remaining_links = lookup_join(
        links, visited, {**{name: name for name in scope}, "dst": "page_id"}, "anti"
    )
    with index_links(
        add_shortcut_edges(remaining_links, scope), scope, attributes=["length"]
    ) as index:
        tail_distances = iterate_until_converged(
            visited.filter("active"), partial(_relax_distances, index)
        )
    return visited.filter("NOT active").drop("active").unionByName(tail_distances)


def _expand_frontier(index: LinkIndex, state: DataFrame) -> DataFrame:
    return index.combine(
        index.send_and_keep(state, "active"),
        "min(if(is_own, hops, hops + 1)) AS hops",
        "coalesce(min(if(is_own, nearest_root, NULL)), min(nearest_root)) AS nearest_root",
        "NOT bool_or(is_own) AS active",
    )


def _relax_distances(index: LinkIndex, state: DataFrame) -> DataFrame:
    """Run one edge relaxation step.

    A shortcut may reach a page before a shorter path does, so its distance can improve repeatedly.
    """
    candidate = "named_struct('hops', hops + coalesce(length, 0), 'root', nearest_root)"
    return index.combine(
        index.send_and_keep(state, "active"),
        f"min({candidate}).hops AS hops",
        f"min({candidate}).root AS nearest_root",
        f"NOT (min({candidate}) <=> min(if(is_own, {candidate}, NULL))) AS active",
    )


def init_labels(page_ids: DataFrame) -> DataFrame:
    """Label each page with its own id and mark it active for propagation."""
    return page_ids.selectExpr("*", "page_id AS label", "true AS active")


def spread_once(index: LinkIndex, labels: DataFrame, seed: int) -> DataFrame:
    """Update each page's label to the minimum of its own and those of its active in-neighbors.

    Labels are ordered by a hash seeded with ``seed``, so the way page ids are assigned cannot slow
    convergence.
    """
    min_label = f"min_by(label, xxhash64({seed}, label))"
    return index.combine(
        index.send_and_keep(labels, "active"),
        f"{min_label} AS label",
        f"NOT ({min_label} <=> min(if(is_own, label, NULL))) AS active",
    )


def propagate_labels(
    links: DataFrame, sources: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    """Label each page reachable from ``sources`` with the lowest-hash source that reaches it."""
    with index_links(links, scope) as index:
        checkpoints = iterate_with_checkpoints(
            init_labels(sources), partial(spread_once, index, seed=seed)
        )
        for labels, active_count in islice(checkpoints, _BLOCKS_BEFORE_SHORTCUTS):
            if not active_count:
                return labels.drop("active")
    with index_links(add_shortcut_edges(links, scope), scope) as index:
        reactivated = labels.withColumn("active", F.lit(True))
        return iterate_until_converged(
            reactivated, partial(spread_once, index, seed=seed)
        )
