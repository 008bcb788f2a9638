"""Build authority and hub rankings, with page titles, for a search term."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.hits import hits_scores
from linkloom.operators.neighborhood import base_set
from linkloom.operators.search import root_set
from linkloom.operators.votes import link_share_scores
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import broadcast_if_small

LINK_SHARE = "link_share"
HITS = "hits"
METHODS = {LINK_SHARE: link_share_scores, HITS: hits_scores}


class Ranking(NamedTuple):
    """The four results of a search. Rankings are ``(page_id, title, score, rank)``."""

    root: DataFrame
    base: DataFrame
    authorities: DataFrame
    hubs: DataFrame

    def as_table(self) -> DataFrame:
        """Union all four results into one DataFrame, labeled by ``kind``."""
        table = self.authorities.select(F.lit("authority").alias("kind"), "*")
        for kind, df in (("hub", self.hubs), ("root", self.root), ("base", self.base)):
            labeled = df.withColumn("kind", F.lit(kind))
            table = table.unionByName(labeled, allowMissingColumns=True)
        return table


def get_scoring_method(name: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return the ``(edges, base)`` scoring function registered under ``name``."""
    if name not in METHODS:
        raise ValueError(
            f"Unknown method {name!r}; choose one of {', '.join(METHODS)}."
        )
    return METHODS[name]


def attach_titles(scores: DataFrame, pages: DataFrame) -> DataFrame:
    """Join titles to scores. Untitled ids are dropped without renormalizing the other scores."""
    return pages.join(broadcast_if_small(materialize(scores)), "page_id")


def sort_scores(scores: DataFrame) -> DataFrame:
    """Order by descending score, then page id, and add a ``rank`` column."""
    return number_rows(scores, [F.desc("score"), "page_id"], "rank")


def score_pages(
    pages: DataFrame, edges: DataFrame, term: str, method: str = LINK_SHARE
) -> Ranking:
    """Score pages for ``term`` and attach titles. The rankings are unsorted, without ``rank``."""
    score_fn = get_scoring_method(method)
    root = materialize(root_set(pages, term))
    base = materialize(base_set(edges, root))
    scores = materialize(attach_titles(score_fn(edges, base), pages))
    authorities = scores.selectExpr("page_id", "title", "authority AS score")
    return Ranking(
        root, base, authorities, scores.selectExpr("page_id", "title", "hub AS score")
    )


def rank_pages(
    pages: DataFrame, edges: DataFrame, term: str, method: str = LINK_SHARE
) -> Ranking:
    """Score and rank pages for ``term``. The results are empty if no title matches."""
    scored = score_pages(pages, edges, term, method)
    authorities = sort_scores(scored.authorities)
    hubs = authorities if method == LINK_SHARE else sort_scores(scored.hubs)
    return Ranking(scored.root, scored.base, authorities, hubs)
