"""Tests evaluating the models on held-out data."""

from collections import Counter

import numpy as np
import pytest
from linkloom.learning.topics import infer_topics
from tests import brute_force
from tests.support import (
    collect_by_page,
    edges_of,
    make_df,
    make_pages_df,
    query_duckdb,
)


def read_unanimous_labels(site, column):
    labels_sql = f"SELECT page_id, min({column}) FROM page_labels GROUP BY 1"
    return dict(query_duckdb(site, f"{labels_sql} HAVING count(DISTINCT {column}) = 1"))


def get_candidate_targets(links):
    """Map each held-out source to the targets it does not link to, by descending in-degree."""
    in_degrees = Counter(dst for _, dst in links)
    ranked_targets = sorted(in_degrees, key=lambda page: (-in_degrees[page], page))
    return {
        src: [
            page
            for page in ranked_targets
            if page != src and page not in existing_targets
        ]
        for src, existing_targets in brute_force.targets_by_source(links).items()
        if src % 5 == 0
    }


def test_topic_propagation_handles_many_topics_and_long_paths(spark):
    labels_df = make_df(
        spark, [(-n, f"topic {n}") for n in range(1, 1002)], "page_labels"
    )
    links = [(-n, 100 + n) for n in range(1, 1002)] + [
        (-7, 0),
        *((n, n + 1) for n in range(11)),
    ]
    topics = collect_by_page(
        infer_topics(make_pages_df(spark, []), edges_of(spark, links), labels_df),
        "topic",
    )
    assert all(topics[100 + n] == f"topic {n}" for n in range(1, 1002))
    assert topics[11] == "topic 7"
