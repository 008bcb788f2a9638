"""Tests comparing approximate graph metrics with their exact values."""

import numpy as np
import pytest
from linkloom.operators.betweenness import top_pages_by_betweenness
from tests import brute_force
from tests.support import collect_by_page, edges_of, query_duckdb


@pytest.fixture(params=["small_site", "odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


def read_simple_links(site):
    return brute_force.simple_edges(query_duckdb(site, "FROM page_links"))


def distances_to_each_page(site):
    links = read_simple_links(site)
    sources = brute_force.sources_by_target(links)
    return {
        page: [
            hops for hops in brute_force.bfs_distances(sources, page).values() if hops
        ]
        for page in brute_force.page_ids(links)
    }


def test_samples_paths_uniformly_with_uneven_branching(spark):
    fan_out_links = [(0, 1), (0, 2), (0, 3), (1, 4), (2, 4), (3, 4), (4, 7)]
    links = {*fan_out_links, (0, 5), (5, 6), (6, 7)}
    links |= {(src, 0) for src in range(10, 20)} | {(7, dst) for dst in range(20, 30)}
    estimated = collect_by_page(
        top_pages_by_betweenness(edges_of(spark, sorted(links))), "betweenness"
    )
    assert estimated == pytest.approx(brute_force.betweenness(links), abs=0.012)


def test_finds_bridge_pages_when_few_pairs_are_connected(spark):
    links = {
        (100 * star + leaf, 100 * star)
        for star in range(1, 201)
        for leaf in range(1, 26)
    }
    links |= {(page, page + 1) for page in range(9)}
    exact = brute_force.betweenness(links)
    estimated = collect_by_page(
        top_pages_by_betweenness(edges_of(spark, sorted(links))), "betweenness"
    )
    assert len(estimated) == 100 and estimated.keys() >= set(range(1, 9))
    assert estimated == pytest.approx(
        {page: exact[page] for page in estimated}, rel=0.15
    )


def test_adaptive_sampling_identifies_top_pages(spark):
    links = {
        (10 * chain + step, 10 * chain + step + 1)
        for chain in range(300)
        for step in (0, 1)
    }
    links |= {(-10 * chain - 1, 10 * chain + 1) for chain in range(280, 300)}
    top_pages_df = top_pages_by_betweenness(
        edges_of(spark, sorted(links)), top=20, first_sample=400
    )
    exact = brute_force.betweenness(links)
    total_betweenness = sum(
        exact[page] for page in collect_by_page(top_pages_df, "rank")
    )
    assert total_betweenness >= 0.9 * sum(sorted(exact.values())[-20:])
