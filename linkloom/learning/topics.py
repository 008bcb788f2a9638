"""Infer page topics from a few seed labels, using label propagation with confidence decay.

I. Leung et al., "Towards Real-Time Community Detection in Large Networks", 2009.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.learning.models import agreed_labels
from linkloom.operators.graph import all_page_ids, distinct_links
from linkloom.plans.combiners import KeyedSumCombiner
from linkloom.plans.iteration import STEPS_PER_CHECKPOINT
from linkloom.plans.lineage import materialize
from linkloom.plans.link_blocks import BOTH_WAYS, Superstep, link_blocks
from linkloom.plans.ordering import number_rows
from linkloom.plans.packed import Arrays
from linkloom.plans.skew import lookup_join

# A page adopts a topic only if its support improves by this factor, which prevents oscillation.
_MIN_GAIN_RATIO = 1.05
_VOTE_SIZE_FACTOR = 4


def infer_topics(pages: DataFrame, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(page_id, topic, confidence)`` for every page.

    Labeled pages keep their topic. Every other page adopts the topic with the most support among
    its neighbors, with high-degree neighbors down-weighted, until the topics converge. The state
    has one row per page, regardless of the number of topics. Pages unreachable from any labeled
    page get the most frequent topic with confidence 0. Topic and confidence are null only when
    there are no labels at all.
    """
    page_ids = all_page_ids(pages, edges)
    page_labels = materialize(
        page_ids.join(agreed_labels(labels, "topic"), "page_id", "left")
    )
    topic_counts = page_labels.filter("topic IS NOT NULL").groupBy("topic").count()
    most_frequent = topic_counts.orderBy(F.desc("count"), "topic").first()
    if most_frequent is None:
        return page_labels.withColumn("confidence", F.lit(None).cast("double"))

    topic_lookup = number_rows(
        materialize(topic_counts.select("topic")), ["topic"], "number"
    )
    initial_state = lookup_join(
        page_labels.filter("topic IS NOT NULL"), topic_lookup, "topic"
    ).selectExpr("page_id", "number", "1D AS confidence")
    weight_step = Superstep(
        lambda pages: {"voices": 1 / _degree_penalty(pages)},
        _store_vote_weights,
        BOTH_WAYS,
    )
    vote_steps = [
        Superstep(_send_label_votes, _update_labels, BOTH_WAYS, KeyedSumCombiner())
    ] * STEPS_PER_CHECKPOINT
    with link_blocks(materialize(distinct_links(edges)), _VOTE_SIZE_FACTOR) as graph:
        state, active = graph.advance(initial_state, [weight_step, *vote_steps])
        while active:
            state, active = graph.advance(state, vote_steps)
        converged = materialize(
            graph.run(state, [], "page_id long, number long, confidence double")
        )
    page_topics = lookup_join(converged.filter("number > 0"), topic_lookup, "number")
    return (
        page_labels.select("page_id")
        .join(page_topics, "page_id", "left")
        .fillna({"topic": most_frequent.topic, "confidence": 0.0})
        .select("page_id", "topic", "confidence")
    )


def _degree_penalty(pages: Arrays) -> np.ndarray:
    """Return the divisor that down-weights each page's vote by its degree."""
    return np.sqrt(np.maximum(pages["out_links"] + pages["in_links"], 1))


def _store_vote_weights(pages: Arrays, received: Arrays) -> Arrays:
    return {"number": pages["number"], "confidence": pages["confidence"], **received}


def _send_label_votes(pages: Arrays) -> Arrays:
    weights = pages["confidence"] / _degree_penalty(pages)
    return {"senders": pages["number"] > 0, "keys": pages["number"], "weights": weights}


def _update_labels(pages: Arrays, offers: Arrays) -> Arrays:
    """Apply one round of votes. Support is rounded so that summation order cannot break ties."""
    topic_id = pages["number"]
    confidence = pages["confidence"]
    total_weight = pages["voices"]
    support = offers["weights"].astype(np.float32)
    max_support = np.zeros(len(topic_id), np.float32)
    best_topic_id = np.zeros_like(topic_id)
    np.maximum.at(max_support, offers["pages"], support)
    np.maximum.at(
        best_topic_id,
        offers["pages"],
        offers["keys"] * (support == max_support[offers["pages"]]),
    )
    vote_share = max_support / np.where(best_topic_id > 0, total_weight, 1)
    should_update = (best_topic_id > 0) & (
        (topic_id == 0) | (vote_share > _MIN_GAIN_RATIO * confidence)
    )
    return {
        "number": np.where(should_update, best_topic_id, topic_id),
        "confidence": np.where(should_update, np.minimum(vote_share, 1), confidence),
        "voices": total_weight,
        "active": should_update & (best_topic_id != topic_id),
    }
