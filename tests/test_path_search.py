"""Tests for bidirectional shortest-path search on synthetic graphs."""

from itertools import pairwise

from linkloom.operators.betweenness import top_pages_by_betweenness
from linkloom.operators.graph import with_reverse_edges
from linkloom.operators.path_search import bidirectional_search
from linkloom.plans.link_shelves import shelve_links
from tests.support import (
    edges_of,
    make_uniform_graph,
    make_df,
    shuffled_records,
    task_metrics,
)


def test_search_avoids_shuffling_one_row_per_traversed_edge(spark, tmp_path):
    _, edges_df = make_uniform_graph(spark, 2000, 40_000)
    with task_metrics(spark, tmp_path) as metrics:
        assert (
            top_pages_by_betweenness(edges_df, top=2000, first_sample=2000).count()
            == 2000
        )
    assert shuffled_records(metrics) < 500_000


def test_counts_all_paths_across_split_adjacency_lists_and_search_batches(spark):
    intermediate_ids = range(100, 1600)
    links = {
        (-1, 0),
        (1, 2),
        (3, 4),
        *((0, n) for n in intermediate_ids),
        *((n, 1) for n in intermediate_ids),
    }
    query_pairs = [(-1, 2)] * 240 + [(2, -1), (-1, 4), (3, 4)]
    endpoints = [
        (n, direction == 0, pair[direction])
        for n, pair in enumerate(query_pairs)
        for direction in (0, 1)
    ]
    endpoints_df = make_df(spark, endpoints, "pair long, forward boolean, page_id long")
    with shelve_links(
        with_reverse_edges(edges_of(spark, sorted(links))), ["forward"], 100
    ) as adjacency_shards:
        paths_df = bidirectional_search(adjacency_shards, endpoints_df)
    path_counts = dict(paths_df.groupBy("pair").sum("paths").collect())
    assert path_counts == {**dict.fromkeys(range(240), 1500), 242: 1}
    for pair, _, path in paths_df.collect():
        path = path if path[0] == query_pairs[pair][0] else path[::-1]
        assert (path[0], path[-1]) == query_pairs[pair] and set(pairwise(path)) <= links
