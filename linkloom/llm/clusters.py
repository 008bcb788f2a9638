"""Find connected components of the near-duplicate graph by iterative local contraction.

Each task contracts bounded chunks of edges into star graphs. A node in several stars connects
their centres, and this much smaller edge set is the next iteration's input. A node is emitted at
most once per chunk, which avoids hot keys even if one component contains most of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.runtime import Batches, Columns, map_batches
from linkloom.plans.limits import get_max_group_rows
from linkloom.plans.lineage import materialize_and_coalesce, count_rows
from linkloom.plans.packed import mix_bits
from linkloom.plans.skew import lookup_join


def cluster_labels(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every endpoint of the ``(src, dst)`` edges.

    Connected nodes share a label, which is the id of a node in their component. The edges may
    contain duplicates but not nulls.
    """
    share = get_max_group_rows(edges_df.sparkSession)
    label_history: list[DataFrame] = []
    while not label_history or count_rows(edges_df):
        contract = partial(_contract_local_components, share, len(label_history))
        stars_df = map_batches(edges_df, contract, "node long, centre long, rank long")
        merged_df = materialize_and_coalesce(
            stars_df.groupBy("node").agg(
                F.min_by("centre", "rank").alias("label"),
                F.collect_set("centre").alias("centres"),
            )
        )
        label_history.append(merged_df.select("node", "label"))
        centre_edges_df = merged_df.selectExpr(
            "explode(centres) AS src", "label AS dst"
        ).filter("src <> dst")
        edges_df = materialize_and_coalesce(centre_edges_df, least_tasks=1)

    labels_df = label_history.pop()
    for previous_df in reversed(label_history):
        joined_df = lookup_join(
            previous_df, labels_df, {"label": "node"}, "left", later="label"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("later", "label").alias("label")
        )
    return labels_df


def _contract_local_components(
    share: int, seed: int, batches: Batches
) -> Iterator[Columns]:
    """Map each node to its component's lowest-ranked node, per chunk of up to ``share`` edges.

    Ranks are hashes reseeded every iteration, so node id order along a path cannot slow convergence.
    """
    for edges in _chunk_edges(batches, share):
        hashes = mix_bits(edges.ravel().view(np.uint64) + np.uint64(seed)).view(
            np.int64
        )
        ranks, first_idx, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = edges.ravel()[first_idx]
        roots = _component_min_ids(local_ids.reshape(2, -1), len(ranks))
        yield {"node": nodes, "centre": nodes[roots], "rank": ranks[roots]}


def _chunk_edges(batches: Batches, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield up to ``chunk_size`` edges at a time as ``(2, n)`` arrays of sources and targets."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [batch["src"].to_numpy(), batch["dst"].to_numpy()]])
        while buffer.shape[1] > chunk_size:
            yield buffer[:, :chunk_size]
            buffer = buffer[:, chunk_size:]
    if buffer.size:
        yield buffer


def _component_min_ids(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum id in each node's component, using tree hooking and pointer jumping."""
    parents = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
