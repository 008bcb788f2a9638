"""Detect link farms using link graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.learning.models import (
    agreed_labels,
    apply_model,
    feature_columns,
    train_classifier,
)
from linkloom.operators.graph import all_page_ids, with_reverse_edges
from linkloom.plans.lineage import materialize
from linkloom.plans.skew import lookup_join

FEATURES = {
    "log_targets": "log1p(targets)",
    "log_sources": "log1p(sources)",
    "mutual_share": "mutual / greatest(targets, 1)",
    "target_popularity": "target_popularity",
    "source_popularity": "source_popularity",
    "source_breadth": "source_breadth",
    "log_spam_neighbors": "log1p(spam_neighbors)",
    "log_honest_neighbors": "log1p(honest_neighbors)",
    "spam_neighbor_share": "spam_neighbors / (spam_neighbors + honest_neighbors + 1)",
}


def compute_spam_scores(
    pages: DataFrame, edges: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on ``labels``, save the model, and predict a ``spam_score`` in [0, 1] for each page."""
    known_labels = materialize(agreed_labels(labels, "is_spam"))
    features = materialize(build_link_features(pages, edges, known_labels))
    training_data = lookup_join(features, known_labels, "page_id", label="is_spam")
    train_classifier(training_data, list(FEATURES), model_path)
    return apply_model(features, model_path).selectExpr(
        "page_id", "score AS spam_score"
    )


def build_link_features(
    pages: DataFrame, edges: DataFrame, known_labels: DataFrame
) -> DataFrame:
    """Build features from each page's degrees and its neighbors' degrees and known labels.

    Self-links are excluded, so a page's label never leaks into its own features.
    """
    neighbors = materialize(
        with_reverse_edges(edges.filter("src <> dst"))
        .groupBy(F.col("src").alias("page_id"), F.col("dst").alias("other"))
        .agg(
            F.expr("bool_or(forward) AS is_target"),
            F.expr("bool_or(NOT forward) AS is_source"),
        )
    )
    degree_aggs = (
        F.count_if("is_target").alias("targets"),
        F.count_if("is_source").alias("sources"),
    )
    page_attributes = (
        neighbors.groupBy("page_id")
        .agg(*degree_aggs)
        .join(known_labels, "page_id", "left")
    )
    neighbor_stats = (
        lookup_join(neighbors, page_attributes, {"other": "page_id"})
        .groupBy("page_id")
        .agg(
            *degree_aggs,
            F.expr("count_if(is_target AND is_source) AS mutual"),
            F.expr("avg(if(is_target, log1p(sources), NULL)) AS target_popularity"),
            F.expr("avg(if(is_source, log1p(sources), NULL)) AS source_popularity"),
            F.expr("avg(if(is_source, log1p(targets), NULL)) AS source_breadth"),
            F.expr("count_if(is_spam) AS spam_neighbors"),
            F.expr("count_if(NOT is_spam) AS honest_neighbors"),
        )
    )
    page_stats = (
        all_page_ids(pages, edges).join(neighbor_stats, "page_id", "left").fillna(0)
    )
    return page_stats.select("page_id", *feature_columns(FEATURES))
