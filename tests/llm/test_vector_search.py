"""Tests comparing branch-and-bound vector search with a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import queries
from linkloom.llm.vector_search import quantize, search_tile, top_inner_products
from tests.llm.corpus import read_sample_rows
from tests.support import make_df, collect_sorted_rows


def brute_force_top_k(query_vectors, candidates, k):
    rows = []
    for query_id, query in query_vectors:
        scored = [
            (-sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    "largest, width, decay", [(1, 20, 1), (99, 64, 1), (999, 50, 0.9), (2**28, 40, 1)]
)
def test_search_tile_is_exact_with_ties_and_scores_beyond_double_precision(
    largest, width, decay
):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-largest, largest + 1, (5000, width)) * decay ** np.arange(
        width
    )
    vectors = vectors.astype(np.int64)
    ids = rng.permutation(5000)
    vectors[::3] = vectors[0]
    table = pa.table({"row": np.arange(5000), "vec_id": ids, "vector": list(vectors)})
    actual = search_tile(table.slice(0, 140), table, 4)
    expected = []
    for row, scores in enumerate(vectors[:140] @ vectors.T):
        top_k = [
            neighbor for neighbor in np.lexsort((ids, -scores))[:5] if neighbor != row
        ][:4]
        expected += [
            (row, ids[row], ids[neighbor], scores[neighbor]) for neighbor in top_k
        ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_search_tile_raises_on_potential_score_overflow():
    table = pa.table({"row": [0, 1], "vec_id": [0, 1], "vector": [[2**40], [2**40]]})
    with pytest.raises(OverflowError):
        search_tile(table, table, 1)


def test_handles_edge_case_vectors_across_tiles(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (-4, [0.0, 2.5, 1.0]),
        (5, [-1.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = make_df(
        spark,
        valid_rows + invalid_rows,
        "vec_id long, embedding array<float>, row int, tile int",
    )
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding"))
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    for k in (2, 9):
        assert collect_sorted_rows(
            top_inner_products(vectors_df, vectors_df, k, 2)
        ) == brute_force_top_k(quantized, quantized, k)
    assert top_inner_products(vectors_df, vectors_df.limit(0), 2).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 2).isEmpty()


def test_nearest_vectors_match_brute_force_on_sample_data(spark, small_site):
    rows = read_sample_rows(small_site, "embeddings", ["vec_id", "embedding"])
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert collect_sorted_rows(queries.nearest_vectors(spark, small_site)) == expected
