"""Query-driven link analysis on Apache Spark.

This module exports the ranking pipeline, from text input to output directories. Other analyses are
in ``linkloom.operators``, ``linkloom.jobs``, ``linkloom.streaming`` and ``linkloom.learning``.
"""

from linkloom.operators.backlinks import reverse_adjacency
from linkloom.operators.graph import to_edges
from linkloom.operators.neighborhood import base_set, in_neighbors, out_neighbors
from linkloom.operators.ranking import Ranking, attach_titles, rank_pages, sort_scores
from linkloom.operators.search import root_set
from linkloom.operators.votes import (
    authority_votes,
    hub_votes,
    l1_normalize,
    link_share_scores,
    seed_scores,
    sum_votes,
)
from linkloom.sources.dumps import read_adjacency, read_titles

__all__ = [
    "Ranking",
    "attach_titles",
    "authority_votes",
    "base_set",
    "hub_votes",
    "in_neighbors",
    "l1_normalize",
    "link_share_scores",
    "out_neighbors",
    "rank_pages",
    "read_adjacency",
    "read_titles",
    "reverse_adjacency",
    "root_set",
    "seed_scores",
    "sort_scores",
    "sum_votes",
    "to_edges",
]
