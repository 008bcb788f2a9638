"""Compare crawls and rankings, and evaluate rankings against human relevance grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.graph import valid_links
from linkloom.operators.hits import SCORES, hits_scores
from linkloom.operators.neighborhood import build_base_set_for_term
from linkloom.operators.search_sets import search_sets
from linkloom.operators.votes import compute_link_shares
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import top_per_group
from linkloom.plans.skew import lookup_join

Graph = tuple[DataFrame, DataFrame]


def link_differences(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` pairs whose link count differs between two crawls."""
    old_links = valid_links(old_edges).select(
        "src", "dst", F.lit(False).alias("is_new")
    )
    new_links = valid_links(new_edges).select("src", "dst", F.lit(True).alias("is_new"))
    outcome = (
        F.when(F.col("old_links") == 0, "added")
        .when(F.col("new_links") == 0, "removed")
        .otherwise("recounted")
    )
    return (
        old_links.unionByName(new_links)
        .groupBy("src", "dst")
        .agg(
            F.expr("count_if(NOT is_new) AS old_links"),
            F.expr("count_if(is_new) AS new_links"),
        )
        .filter("old_links <> new_links")
        .withColumn("outcome", outcome)
    )


def ranking_drift(old_graph: Graph, new_graph: Graph, term: str) -> DataFrame:
    """Return each page's link share and rank for ``term`` in two ``(pages, edges)`` crawls.

    Ties share a rank. Ranks come from a histogram of the few distinct scores, which avoids sorting
    the pages.
    """

    def compute_crawl_shares(graph: Graph, is_new: bool) -> DataFrame:
        pages, edges = graph
        shares = compute_link_shares(
            valid_links(edges), build_base_set_for_term(pages, edges, term)
        )
        return shares.withColumn("is_new", F.lit(is_new))

    shares = compute_crawl_shares(old_graph, False).unionByName(
        compute_crawl_shares(new_graph, True)
    )
    running_count = F.sum("count").over(
        Window.partitionBy("is_new").orderBy(F.desc("votes"))
    )
    histogram = shares.groupBy("is_new", "votes").count()
    ranks = histogram.select(
        "is_new", "votes", (running_count - F.col("count") + 1).alias("rank")
    )
    return (
        lookup_join(shares, ranks, ["is_new", "votes"])
        .groupBy("page_id")
        .agg(
            F.expr("max(if(is_new, NULL, score)) AS old_score"),
            F.expr("max(if(is_new, score, NULL)) AS new_score"),
            F.expr("max(if(is_new, NULL, rank)) AS old_rank"),
            F.expr("max(if(is_new, rank, NULL)) AS new_rank"),
        )
    )


def method_agreement(edges: DataFrame, base: DataFrame) -> DataFrame:
    """Compare link share with HITS authority and hub scores by overlap and cosine similarity."""
    base = materialize(base)
    shares = compute_link_shares(valid_links(edges), base).select(
        "page_id", F.col("score").alias("share")
    )
    scores = hits_scores(edges, base).join(shares, "page_id", "full").fillna(0.0)
    cosine = (
        "try_divide(sum(share * score), sqrt(sum(share * share) * sum(score * score)))"
    )
    return (
        scores.unpivot("share", list(SCORES), "kind", "score")
        .groupBy("kind")
        .agg(
            F.sum(F.least("share", "score")).alias("overlap"),
            F.expr(cosine).alias("cosine"),
        )
        .filter("cosine IS NOT NULL")
    )


def mean_relevance_gains(grades: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(term_id, page_id, gain)`` for ``terms``, where gain is the mean valid grade."""
    valid_grades = grades.filter("grade BETWEEN 0 AND 3")
    matched_grades = lookup_join(
        valid_grades, terms.select("term_id"), "term_id", "semi"
    )
    return matched_grades.groupBy("term_id", "page_id").agg(
        F.avg("grade").alias("gain")
    )


def ranking_quality(
    pages: DataFrame,
    edges: DataFrame,
    terms: DataFrame,
    grades: DataFrame,
    depth: int = 10,
) -> DataFrame:
    """Compute NDCG per term, ranking its graded pages by links to or from its base set."""
    gains = materialize(mean_relevance_gains(grades, terms))
    graded_terms = terms.join(gains.select("term_id").distinct(), "term_id", "semi")
    term_sets = search_sets(pages, edges, graded_terms)
    votes = term_sets.tally_pairs(edges, gains).selectExpr(
        "*",
        "double(to_base) AS hub_votes",
        "double(from_base) AS authority_votes",
        "gain AS ideal",
    )
    methods = ["hub_votes", "authority_votes"]
    method_scores = votes.unpivot(
        gains.columns, [*methods, "ideal"], "method", "evidence"
    )
    dcg = (
        top_per_group(
            method_scores, ["term_id", "method"], [F.desc("evidence"), "page_id"], depth
        )
        .groupBy("term_id")
        .pivot("method", [*methods, "ideal"])
        .agg(F.expr("sum(gain / log2(rank + 1))"))
    )
    return (
        dcg.join(
            gains.groupBy("term_id").agg(F.count("*").alias("graded_pages")), "term_id"
        )
        .unpivot(["term_id", "graded_pages", "ideal"], methods, "method", "gained")
        .select(
            "term_id",
            "method",
            "graded_pages",
            F.try_divide("gained", "ideal").alias("ndcg"),
        )
    )
