"""Check iterative scores against dense linear algebra, using edge-case data and salted plans."""

import numpy as np
import pytest
from linkloom.operators import walks
from linkloom.operators.spectral import compute_hub_authority_sets
from linkloom.queries import scores as queries
from tests import brute_force
from tests.odd_site import EDGES, PAGES
from tests.support import (
    collect_by_page,
    edges_of,
    make_ids_df,
    make_pages_df,
    collect_sorted_rows,
    query_duckdb,
)

NODE_IDS = sorted({*brute_force.page_ids(EDGES), *dict(PAGES)})
ADJACENCY_MATRIX = brute_force.adjacency_matrix(EDGES, NODE_IDS)
TRANSITION_MATRIX = ADJACENCY_MATRIX / np.maximum(
    ADJACENCY_MATRIX.sum(axis=1, keepdims=True), 1
)


def assert_vectors_close(result, ids, **expected):
    rows = sorted(result.collect(), key=lambda row: row.page_id)
    assert [row.page_id for row in rows] == ids
    for name, vector in expected.items():
        np.testing.assert_allclose([row[name] for row in rows], vector, rtol=1e-10)


def assert_singular_triples(result, edges):
    rows = collect_sorted_rows(result)
    ids = sorted({row[1] for row in rows})
    matrix = brute_force.adjacency_matrix(edges, ids)
    expected_values = np.linalg.svd(matrix, compute_uv=False)[:3]
    triples = np.array([row[2:] for row in rows]).reshape(-1, len(ids), 3)
    singular_values = triples[:, 0, 0]
    authorities = triples[:, :, 1].T
    hubs = triples[:, :, 2].T
    np.testing.assert_allclose(
        singular_values, expected_values[expected_values > 1e-9], rtol=0.001
    )
    for vectors in (authorities, hubs):
        np.testing.assert_allclose(
            vectors.T @ vectors, np.eye(len(singular_values)), atol=1e-6
        )
    assert (
        np.linalg.norm(matrix @ authorities / singular_values - hubs, axis=0).max()
        < 0.01
    )
    assert (
        np.linalg.norm(matrix.T @ hubs / singular_values - authorities, axis=0).max()
        < 0.01
    )


@pytest.mark.parametrize(
    "starts", [NODE_IDS, [0, 8, 10]], ids=["all pages", "some pages"]
)
def test_random_walk_matches_dense_power_iteration(spark, tight_limits, starts):
    score = restart = np.isin(NODE_IDS, starts) / len(starts)
    for _ in range(7):
        dangling_mass = score[ADJACENCY_MATRIX.sum(axis=1) == 0].sum()
        score = 0.15 * restart + 0.85 * (
            TRANSITION_MATRIX.T @ score + dangling_mass * restart
        )
    result = walks.random_walk_with_restart(
        edges_of(spark, EDGES), make_ids_df(spark, starts), iterations=7
    )
    expected = {page: value for page, value in zip(NODE_IDS, score) if value > 0}
    assert collect_by_page(result, "score") == pytest.approx(expected, rel=1e-10)


def test_trust_propagates_only_from_seed_pages(spark, tight_limits):
    trust = seed = np.isin(NODE_IDS, [0, 10]) * 1.0
    weight = np.ones(len(NODE_IDS))
    for _ in range(3):
        weight = 0.15 + 0.85 * TRANSITION_MATRIX.T @ weight
        trust = 0.15 * seed + 0.85 * TRANSITION_MATRIX.T @ trust
    graph = make_pages_df(spark, PAGES), edges_of(spark, EDGES)
    result = walks.propagate_trust(
        *graph, make_ids_df(spark, [0, 10, 999]), iterations=3
    )
    assert_vectors_close(
        result, NODE_IDS, weight=weight, trust=trust, trust_share=trust / weight
    )


def test_secondary_sets_are_singular_vectors(spark, small_site):
    result = queries.secondary_hubs_and_authorities(spark, small_site)
    assert_singular_triples(result, query_duckdb(small_site, "FROM page_links"))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [(hub, page) for hub in range(4) for page in range(4, 9)], id="one set"
        ),
        pytest.param([(1, 2), (2, 3), (3, 4), (4, 1)], id="equal strengths"),
        pytest.param([(1, 2)] * 20_000 + EDGES, id="one overwhelming link"),
    ],
)
def test_secondary_sets_of_degenerate_graphs(spark, edges):
    result = compute_hub_authority_sets(
        edges_of(spark, edges), make_ids_df(spark, brute_force.page_ids(edges))
    )
    assert_singular_triples(result, edges)
