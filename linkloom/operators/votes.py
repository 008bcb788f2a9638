"""Single-step vote propagation over edges, and the link-share score derived from it.

Scores and votes are ``(page_id, score)`` rows. Any additional column, such as a week, is a scope
column: it identifies an independent score vector and is preserved in the output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import valid_links
from linkloom.plans.lineage import materialize, materialize_with_metrics, project
from linkloom.plans.skew import flag_matches, lookup_join


def seed_scores(page_ids: DataFrame) -> DataFrame:
    """Initialize the score of each given page to 1."""
    return project(page_ids, "*", F.lit(1.0).alias("score"))


def authority_votes(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """For each edge with a scored source, emit that score as a vote for the destination."""
    votes = lookup_join(valid_links(edges), scores, {"src": "page_id"})
    return votes.select(
        *_get_scope_columns(scores), F.col("dst").alias("page_id"), "score"
    )


def hub_votes(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """For each edge with a scored destination, emit that score as a vote for the source.

    A scored page with an empty link list (null ``dst``) gets a vote of 0 to keep it in the ranking.
    """
    voters = edges.withColumn("voter", F.coalesce("dst", "src"))
    return lookup_join(voters, scores, {"voter": "page_id"}).select(
        *_get_scope_columns(scores),
        F.col("src").alias("page_id"),
        F.when(F.col("dst").isNull(), 0.0).otherwise(F.col("score")).alias("score"),
    )


def sum_votes(votes: DataFrame) -> DataFrame:
    """Sum votes by scope and page."""
    return votes.groupBy(*_get_scope_columns(votes), "page_id").agg(
        F.sum("score").alias("score")
    )


def l1_normalize(
    scores: DataFrame,
    on_zero: float = math.nan,
    columns: Sequence[str] = ("score",),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Normalize each of ``columns`` to sum to 1 per ``scope``, using ``on_zero`` if its sum is 0.

    The scores are materialized because they are read for both the totals and the result.
    """

    def normalize(name: str, total: Column) -> Column:
        return F.when(total == 0, on_zero).otherwise(F.col(name) / total)

    if not scope:
        scores_df, totals = materialize_with_metrics(
            scores, **{name: F.sum(name) for name in columns}
        )
        normalized = {
            name: normalize(name, F.lit(totals[name])).alias(name) for name in columns
        }
        return project(
            scores_df, *(normalized.get(name, name) for name in scores.columns)
        )
    scores_df = materialize(scores)
    totals = scores_df.groupBy(*scope).agg(
        *(F.sum(name).alias(f"_{name}") for name in columns)
    )
    normalized = {name: normalize(name, F.col(f"_{name}")) for name in columns}
    return (
        lookup_join(scores_df, totals, scope)
        .withColumns(normalized)
        .select(*scores.columns)
    )


def compute_vote_shares(votes: DataFrame) -> DataFrame:
    """Return each page's vote total as ``votes`` and its share of all votes as ``score``."""
    totals = sum_votes(votes).withColumnRenamed("score", "votes")
    return l1_normalize(
        totals.withColumn("score", F.col("votes")), scope=_get_scope_columns(votes)
    )


def compute_link_shares(edges: DataFrame, base: DataFrame) -> DataFrame:
    """Return each page's link count into ``base`` as ``votes``, and normalized as ``score``.

    Pages outside the base set are also scored, but a base page that only links outside the set is
    not. If no edge points into the base set, pages with empty link lists score NaN.
    """
    return compute_vote_shares(hub_votes(edges, seed_scores(base)))


def link_share_scores(edges: DataFrame, base: DataFrame) -> DataFrame:
    """Return ``(page_id, authority, hub)`` rows, using the link share for both scores."""
    score_columns = (F.col("score").alias(name) for name in ("authority", "hub"))
    return project(
        compute_link_shares(edges, base),
        *_get_scope_columns(base),
        "page_id",
        *score_columns,
    )


def build_vote_report(votes: DataFrame, base: DataFrame) -> DataFrame:
    """Return vote shares with an ``in_base`` flag for pages in ``base``."""
    return flag_matches(compute_vote_shares(votes), base, "page_id", "in_base")


def _get_scope_columns(scores: DataFrame) -> list[str]:
    return [name for name in scores.columns if name not in ("page_id", "score")]
