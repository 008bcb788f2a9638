"""Check hop distances, components, cores and communities against brute-force implementations."""

from collections import defaultdict

import pytest

from linkloom.operators import cohesion
from linkloom.operators.traversal import compute_hop_distances
from tests import brute_force
from tests.support import (
    collect_by_page,
    edges_of,
    make_ids_df,
    collect_sorted_rows,
    query_duckdb,
)


@pytest.fixture(params=["small_site", "odd_site"])
def site(request):
    if request.param == "odd_site":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)


def build_simple_graph(site):
    edges = query_duckdb(site, "FROM page_links")
    ids = sorted(
        {*brute_force.page_ids(edges), *dict(query_duckdb(site, "FROM page_titles"))}
    )
    return ids, brute_force.simple_edges(edges)


def find_strongly_connected_components(ids, links):
    components = {}
    for page in ids:
        if page not in components:
            component = brute_force.strong_component(links, page)
            components.update(dict.fromkeys(component, component))
    return components


def test_hop_distances_are_exact_on_long_paths_and_cycles(spark):
    links = {(n, n + 1) for n in range(2_000)} | {(n + 1, n) for n in range(500, 1_500)}
    links |= {(2_000, 1_700), (100, 300), (650, 1_400), (-1, 1_000), (800, 800)}
    roots = [-1, 0, 1_201]
    hops_by_root = {
        root: brute_force.bfs_distances(brute_force.targets_by_source(links), root)
        for root in roots
    }
    expected = [
        (
            page,
            *min(
                (hops[page], root)
                for root, hops in hops_by_root.items()
                if page in hops
            ),
        )
        for page in range(-1, 2_001)
    ]
    assert (
        collect_sorted_rows(
            compute_hop_distances(
                edges_of(spark, sorted(links)), make_ids_df(spark, roots)
            )
        )
        == expected
    )


def test_path_attached_to_cycle_is_excluded_from_2_core(spark):
    edges = edges_of(spark, [(n, n + 1) for n in range(2_000)] + [(49, 0)])
    core_numbers = collect_by_page(cohesion.core_numbers(edges), "core_number")
    assert core_numbers == {n: 2 if n < 50 else 1 for n in range(2_001)}


def test_nearest_root_ties_are_broken_by_smallest_id(spark):
    edges = edges_of(spark, [(1, 2), (2, 3), (9, 3), (8, 3), (3, 4), (4, 9), (7, 1)])
    assert collect_sorted_rows(
        compute_hop_distances(edges, make_ids_df(spark, [1, 8, 9, 50]))
    ) == [
        *[(1, 0, 1), (2, 1, 1), (3, 1, 8), (4, 2, 8)],
        *[(8, 0, 8), (9, 0, 9), (50, 0, 50)],
    ]


def test_bfs_preserves_distances_of_visited_pages_in_late_iterations(
    spark, tight_limits
):
    star_edges = [(0, page) for page in range(100, 140)]
    chain_edges = [
        link for n in range(12) for link in ((n, n + 1), (n + 1, n), (n, 100))
    ]
    hops = collect_by_page(
        compute_hop_distances(
            edges_of(spark, star_edges + chain_edges), make_ids_df(spark, [0])
        ),
        "hops",
    )
    assert hops == {**{n: n for n in range(13)}, **dict.fromkeys(range(100, 140), 1)}


def collect_cores(result):
    cores = defaultdict(lambda: defaultdict(set))
    for row in result.collect():
        cores[row.core_id][row.role].add(row.page_id)
    distinct_cores = {
        (frozenset(core["hub"]), frozenset(core["authority"]))
        for core in cores.values()
    }
    assert len(distinct_cores) == len(cores)
    return distinct_cores
