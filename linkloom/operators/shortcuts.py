"""Shortcut edges that let a search traverse a chain of n pages in about log n steps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import two_hop_path_counts
from linkloom.plans.lineage import materialize, count_rows
from linkloom.plans.skew import lookup_join

# Two in-links times two out-links, as for a page in a chain with 'previous' and 'next' links.
_MAX_CHAIN_PATHS = 4


def add_shortcut_edges(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return distinct links with ``length`` 1, plus shortcuts of length 2, 4, 8 ... along chains.

    Each shortcut represents a real walk, so distances and reachability are preserved. Shortcuts are
    doubled only through low-degree pages and never backtrack, so each length adds at most twice as
    many rows as the previous one, and dense regions add none.
    """
    unit_edges = links.selectExpr(
        *scope, "src", "dst", "dst AS second", "src AS last_but_one"
    )
    shortcuts = materialize(unit_edges.distinct())
    edges_by_length = {1: shortcuts}
    for exponent in range(1, count_rows(shortcuts).bit_length()):
        shortcuts = materialize(_double_shortcuts(shortcuts, scope))
        if not count_rows(shortcuts):
            break
        edges_by_length[2**exponent] = shortcuts
    edge_dfs = (
        df.withColumn("length", F.lit(length)) for length, df in edges_by_length.items()
    )
    return reduce(DataFrame.unionByName, edge_dfs).select(
        *scope, "src", "dst", "length"
    )


def _double_shortcuts(shortcuts: DataFrame, scope: Sequence[str]) -> DataFrame:
    midpoints = materialize(
        two_hop_path_counts(shortcuts, scope).filter(
            F.col("routes") <= _MAX_CHAIN_PATHS
        )
    )
    scope_keys = {name: name for name in scope}
    incoming = lookup_join(
        shortcuts, midpoints, {**scope_keys, "dst": "page_id"}, "semi"
    ).selectExpr(*scope, "src", "second", "last_but_one AS before", "dst AS joint")
    outgoing = lookup_join(
        shortcuts, midpoints, {**scope_keys, "src": "page_id"}, "semi"
    ).selectExpr(*scope, "src AS joint", "second AS after", "last_but_one", "dst")
    doubled = incoming.join(outgoing, [*scope, "joint"]).filter(
        "before <> after AND src <> dst"
    )
    return doubled.select(*shortcuts.columns).distinct()
