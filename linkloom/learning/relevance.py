"""Learning to rank from graded search results, using title and link features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.learning.models import apply_model, feature_columns, train_regressor
from linkloom.operators.search_sets import search_sets
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import number_rows_per_group
from linkloom.plans.skew import lookup_join

# No feature identifies a specific term or page, so the model generalizes to unseen queries.
FEATURES = {
    "title_matches": "int(is_root)",
    "log_in_links": "log1p(in_links)",
    "log_out_links": "log1p(out_links)",
    "log_in_links_of_root": "if(is_root, log1p(in_links), 0)",
    "log_from_roots": "log1p(from_roots)",
    "log_to_roots": "log1p(to_roots)",
    "log_from_base": "log1p(from_base)",
    "log_to_base": "log1p(to_base)",
    "share_from_roots": "sqrt(from_roots / (in_links + 1))",
    "share_to_roots": "sqrt(to_roots / (out_links + 1))",
    "share_from_base": "from_base / (in_links + 1)",
    "share_to_base": "to_base / (out_links + 1)",
}


def rank_by_learned_relevance(
    pages: DataFrame,
    edges: DataFrame,
    terms: DataFrame,
    gains: DataFrame,
    candidates: DataFrame,
    model_path: str,
) -> DataFrame:
    """Train on ``(term_id, page_id, gain)``, save the model, and rank candidate pages per term.

    Returns ``(term_id, page_id, score, rank)`` for the ``candidates``.
    """
    join_keys = ["term_id", "page_id"]
    pairs = materialize(
        gains.select(*join_keys).union(candidates.select(*join_keys)).distinct()
    )
    features = materialize(build_relevance_features(pages, edges, terms, pairs))
    training_data = features.join(gains.withColumnRenamed("gain", "label"), join_keys)
    train_regressor(training_data, list(FEATURES), model_path)
    predictions = apply_model(
        features.join(candidates, join_keys, "semi"), model_path
    ).select(*join_keys, "score")
    return number_rows_per_group(
        materialize(predictions), ["term_id"], [F.desc("score"), "page_id"], "rank"
    )


def build_relevance_features(
    pages: DataFrame, edges: DataFrame, terms: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Build the features for distinct ``(term_id, page_id)`` pairs."""
    key_columns = ["term_id", "page_id"]
    referenced_terms = terms.join(pairs.select("term_id").distinct(), "term_id", "semi")
    term_sets = search_sets(pages, edges, referenced_terms)
    counts = lookup_join(
        term_sets.tally_pairs(edges, pairs),
        term_sets.masks,
        ["word", "page_id"],
        "left",
    )
    is_root = F.expr("coalesce(bit_get(roots, bit) = 1, false)")
    return counts.withColumn("is_root", is_root).select(
        *key_columns, *feature_columns(FEATURES)
    )
