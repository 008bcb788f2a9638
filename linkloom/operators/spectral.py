"""Compute independent hub and authority sets from the link matrix's leading singular vectors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.hits import reinforcement, with_zeros
from linkloom.operators.neighborhood import induced_subgraph_edges
from linkloom.plans.lineage import materialize, materialize_with_metrics, count_rows
from linkloom.plans.link_index import LinkIndex
from linkloom.sources.tables import empty_frame

_SCHEMA = "set_no int, page_id long, strength double, authority double, hub double"
# Oversampling keeps convergence fast when the gap after the requested singular values is small.
_OVERSAMPLING_VECTORS = 7
# Eigenvalues of the scaled Gram matrix below this fraction of the largest are rounding noise.
_RANK_TOLERANCE = 1e-13


def compute_hub_authority_sets(
    edges: DataFrame, base: DataFrame, num_sets: int = 3, tolerance: float = 0.005
) -> DataFrame:
    """Return ``(set_no, page_id, strength, authority, hub)`` for the strongest sets in ``base``.

    The first set is the standard HITS solution; later ones often represent other meanings of the
    search term. Vectors have unit norm and arbitrary sign. A graph may yield fewer than
    ``num_sets`` sets.

    Uses subspace iteration. The vectors stay distributed as columns, and only their small Gram
    matrix is collected to orthonormalize them. Iteration stops when each set's residual, relative
    to its singular value (``strength``), is within ``tolerance``. This takes on the order of
    ``1 / tolerance`` iterations even when singular values are clustered.
    """
    base = materialize(base)
    links = materialize(induced_subgraph_edges(edges, base))
    if not count_rows(links):
        return empty_frame(edges.sparkSession, _SCHEMA)
    init_exprs = (
        f"xxhash64(page_id, {n}) / 9e18 AS v{n}"
        for n in range(num_sets + _OVERSAMPLING_VECTORS)
    )
    authorities = base.selectExpr("page_id", *init_exprs)
    with reinforcement(links) as graph:
        for iteration in count():
            raw_hubs, gram = _multiply_by_adjacency(graph.backward, authorities)
            singular_values, rotation = _svd_from_gram(gram)
            hubs = _transform_vectors(raw_hubs, rotation / singular_values)
            raw_authorities, gram = _multiply_by_adjacency(graph.forward, hubs)
            squared_residuals = np.diag(gram) / singular_values**2 - 1
            if iteration > 0 and np.all(squared_residuals[:num_sets] <= tolerance**2):
                return _build_score_rows(
                    base,
                    singular_values[:num_sets],
                    _transform_vectors(authorities, rotation),
                    hubs,
                )
            norms, basis = _svd_from_gram(gram)
            authorities = _transform_vectors(raw_authorities, basis / norms)


def _multiply_by_adjacency(
    index: LinkIndex, vectors: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Multiply the vectors by the adjacency matrix. Return the products and their Gram matrix."""
    vector_cols = vectors.columns[1:]
    pairs = list(combinations_with_replacement(range(len(vector_cols)), 2))
    products, metrics = materialize_with_metrics(
        index.sums(vectors, {name: name for name in vector_cols}),
        **{f"g{i}_{j}": F.expr(f"sum(v{i} * v{j})") for i, j in pairs},
    )
    gram = np.empty((len(vector_cols), len(vector_cols)))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = metrics[f"g{i}_{j}"]
    return products, gram


def _svd_from_gram(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a matrix's non-zero singular values and right singular vectors from its Gram matrix.

    Columns are scaled to unit norm first, so a weak component is not lost next to a dominant one.
    """
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_significant = eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
    factor = (
        eigenvectors[:, is_significant] * np.sqrt(eigenvalues[is_significant])
    ).T * norms
    _, singular_values, rotation = np.linalg.svd(factor, full_matrices=False)
    return singular_values, rotation.T


def _transform_vectors(vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Multiply the columns of ``vectors`` by a small matrix."""
    weighted_sums = (
        " + ".join(f"v{i} * {weight:.17e}" for i, weight in enumerate(column))
        + f" AS v{j}"
        for j, column in enumerate(weights.T)
    )
    return vectors.selectExpr("page_id", *weighted_sums)


def _build_score_rows(
    base: DataFrame,
    singular_values: Sequence[float],
    authorities: DataFrame,
    hubs: DataFrame,
) -> DataFrame:
    set_indices = range(len(singular_values))
    scores = authorities.selectExpr(
        "page_id", *(f"v{n} AS a{n}" for n in set_indices)
    ).join(
        hubs.selectExpr("page_id", *(f"v{n} AS h{n}" for n in set_indices)),
        "page_id",
        "full",
    )
    stack_args = ", ".join(
        f"{n + 1}, {singular_values[n]:.17e}, a{n}, h{n}" for n in set_indices
    )
    unpivoted = with_zeros(scores, base).selectExpr(
        "page_id",
        f"stack({len(set_indices)}, {stack_args}) AS (set_no, strength, authority, hub)",
    )
    return unpivoted.select("set_no", "page_id", "strength", "authority", "hub")
