"""Test connected components via local contraction against breadth-first search."""

import random
from collections import defaultdict

import pytest

from linkloom.llm.clusters import cluster_labels
from linkloom.plans.limits import BROADCAST_BYTES, GROUP_ROWS
from tests import brute_force
from tests.support import make_df, settings


def make_shuffled_links():
    rng = random.Random(5)
    chain = [(node, node + 1) for node in range(300)]
    star = [(-(2**63), leaf) for leaf in range(1000, 1200)]
    random_links = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    links = [*chain, *star, *random_links, *chain[:20], (2**63 - 1, -1)]
    return rng.sample(links, len(links))


@pytest.mark.parametrize("limits", [{}, {GROUP_ROWS: "100", BROADCAST_BYTES: "0"}])
def test_labels_match_bfs_regardless_of_task_size_limits(spark, limits):
    links = [(src, dst) for src, dst in make_shuffled_links() if src != dst]
    with settings(spark, limits):
        rows = cluster_labels(make_df(spark, links, "src long, dst long")).collect()
    components = defaultdict(set)
    for node, label in rows:
        components[label].add(node)
    neighbors = brute_force.neighbors_by_page(links)
    assert len(rows) == len({endpoint for link in links for endpoint in link})
    for label, nodes in components.items():
        assert nodes == set(brute_force.bfs_distances(neighbors, label))


def test_self_loop_node_is_its_own_label(spark):
    assert cluster_labels(make_df(spark, [(7, 7)], "src long, dst long")).collect() == [
        (7, 7)
    ]


def test_empty_input_returns_no_labels(spark):
    assert cluster_labels(make_df(spark, [], "src long, dst long")).isEmpty()
