"""Expand the pages matching a search (the root set) by one hop to build its base set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import (
    join_to_endpoints,
    with_reverse_edges,
    valid_links,
    weighted_links,
)
from linkloom.operators.search import root_set
from linkloom.plans.lineage import materialize, project
from linkloom.plans.skew import lookup_join


def out_neighbors(edges: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Return the distinct pages that ``page_ids`` link to."""
    outgoing = lookup_join(valid_links(edges), page_ids, {"src": "page_id"}, "semi")
    return outgoing.select(F.col("dst").alias("page_id")).distinct()


def in_neighbors(edges: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Return the distinct pages that link to ``page_ids``."""
    incoming = lookup_join(valid_links(edges), page_ids, {"dst": "page_id"}, "semi")
    return incoming.select(F.col("src").alias("page_id")).distinct()


def base_set_roles(edges: DataFrame, root: DataFrame) -> DataFrame:
    """Return the base set, with flags indicating why each page is included."""
    root = materialize(project(root, "page_id"))
    neighbors = lookup_join(
        with_reverse_edges(valid_links(edges)), root, {"src": "page_id"}
    )
    return (
        neighbors.select(F.col("dst").alias("page_id"), "forward")
        .unionByName(root, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            F.expr("bool_or(forward IS NULL) AS is_root"),
            F.expr("bool_or(forward IS TRUE) AS linked_from_root"),
            F.expr("bool_or(forward IS FALSE) AS links_to_root"),
        )
    )


def base_set(edges: DataFrame, root: DataFrame) -> DataFrame:
    """Return the root pages and their in- and out-neighbors, including untitled ids."""
    return base_set_roles(edges, root).select("page_id")


def build_base_set_for_term(pages: DataFrame, edges: DataFrame, term: str) -> DataFrame:
    """Search for ``term`` and materialize its base set."""
    return materialize(base_set(edges, root_set(pages, term)))


def induced_subgraph_edges(edges: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Return links with both endpoints in ``page_ids``, including duplicates and self-links."""
    page_ids = materialize(page_ids)
    # Filter on src first: portals are in nearly every set, so the dst filter is not very selective.
    outgoing = lookup_join(valid_links(edges), page_ids, {"src": "page_id"}, "semi")
    return lookup_join(outgoing, page_ids, {"dst": "page_id"}, "semi").select(
        *edges.columns
    )


def titled_subgraph(
    pages: DataFrame, edges: DataFrame, page_ids: DataFrame
) -> DataFrame:
    """Return the linked pairs within ``page_ids``, with their link count and both titles."""
    pairs = weighted_links(induced_subgraph_edges(edges, page_ids))
    titled_pairs = join_to_endpoints(
        pairs, lookup_join(pages, page_ids, "page_id", "semi"), "left"
    )
    return titled_pairs.select("src", "dst", "links", "src_title", "dst_title")
