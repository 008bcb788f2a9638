"""Exact top-k inner product search, using branch and bound over vector dimensions.

A. de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002.

Scores are accumulated one block of dimensions at a time. The remaining dimensions contribute at
most the product of the two vectors' remaining norms. A candidate whose upper bound is below the
query's k-th best score is pruned before those dimensions are read.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize, count_rows
from linkloom.plans.ordering import top_per_group
from linkloom.plans.tasks import ship_package

BLOCK_DIMENSIONS = 16

_MAX_TASKS = 100_000
_QUERIES_PER_BATCH = 128
_CANDIDATES_PER_BATCH = 2048
# Below this fraction of active pairs, scoring them individually is faster than a matrix product.
_SPARSE_SHARE = 0.05
# Bounds are widened by this fraction of the maximum possible score, well above any rounding error.
_ROUNDING_MARGIN = 1e-9


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(scale * value))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = 32_768
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, vector)`` with integer components. Ties go to the smaller id, and a
    candidate with the query's own id is skipped. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Duplicate candidates can occupy several ranks, and
    each query row is ranked independently. The job fails if a vector's norm is large enough that
    scores could overflow 64 bits.

    Both sides are hash-partitioned by row id into blocks of about ``tile_rows``, so duplicate
    vectors cause no skew. Each task searches one pair of blocks and emits ``k`` rows per query.
    """
    if k < 1:
        raise ValueError(f"At least one result per query is needed, not {k}.")
    spark = queries.sparkSession
    ship_package(spark)
    queries = _materialize_valid_vectors(queries)
    candidates = _materialize_valid_vectors(candidates)
    num_query_blocks = max(1, math.ceil(count_rows(queries) / tile_rows))
    min_candidate_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / num_query_blocks
    )
    num_candidate_blocks = max(
        min_candidate_blocks, math.ceil(count_rows(candidates) / tile_rows)
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search_tile(query_table, candidate_table, k)

    def group_by_tile(df: DataFrame, tiles_expr: str):
        replicated_df = df.withColumn("tile", F.explode(F.expr(tiles_expr)))
        return replicated_df.repartition(
            min(num_query_blocks * num_candidate_blocks, _MAX_TASKS), "tile"
        ).groupBy("tile")

    first_query_tile = (
        f"pmod(xxhash64(row), {num_query_blocks}) * {num_candidate_blocks}"
    )
    first_candidate_tile = f"pmod(xxhash64(row), {num_candidate_blocks})"
    tile_hits_df = (
        group_by_tile(
            queries,
            f"sequence({first_query_tile}, {first_query_tile} + {num_candidate_blocks - 1})",
        )
        .cogroup(
            group_by_tile(
                candidates,
                f"sequence({first_candidate_tile}, {num_query_blocks * num_candidate_blocks - 1}L, {num_candidate_blocks}L)",
            )
        )
        .applyInArrow(search, "row long, query_id long, vec_id long, score long")
    )
    ranked_df = top_per_group(tile_hits_df, ["row"], [F.desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in one candidate block for each query in one query block."""
    num_dimensions = max(_max_dimension(queries), _max_dimension(candidates), 1)
    candidates = candidates.sort_by("vec_id")
    candidate_batches = [
        _BlockedVectors.of(
            candidates.slice(start, _CANDIDATES_PER_BATCH), num_dimensions
        )
        for start in range(0, len(candidates), _CANDIDATES_PER_BATCH)
    ]
    batch_hits = [_Hits.none()]
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_batch = _BlockedVectors.of(
            queries.slice(start, _QUERIES_PER_BATCH), num_dimensions
        )
        top_hits = _Hits.none()
        thresholds = np.full(len(query_batch.ids), -np.inf)
        for candidate_batch in candidate_batches:
            top_hits, ranks = _Hits.concat(
                [
                    top_hits,
                    _branch_and_bound(query_batch, candidate_batch, thresholds, k),
                ]
            ).top(k)
            # Later batches have larger ids and lose ties, so they need a strictly higher score.
            thresholds[top_hits.query[ranks == k - 1]] = (
                top_hits.score[ranks == k - 1] + 1
            )
        batch_hits.append(top_hits._replace(query=top_hits.query + start))
    hits = _Hits.concat(batch_hits)
    query_keys = queries.select(["row", "vec_id"]).take(hits.query)
    return pa.table(
        [*query_keys.columns, hits.vec_id, hits.score],
        ["row", "query_id", "vec_id", "score"],
    )


class _Hits(NamedTuple):
    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls) -> _Hits:
        return cls(*np.zeros((3, 0), np.int64))

    @classmethod
    def concat(cls, parts: list[_Hits]) -> _Hits:
        return cls(*map(np.concatenate, zip(*parts)))

    def top(self, k: int) -> tuple[_Hits, np.ndarray]:
        """Return the top ``k`` hits for each query and their 0-based ranks."""
        order = np.lexsort((self.vec_id, -self.score, self.query))
        ranks = np.arange(len(order)) - np.searchsorted(
            self.query[order], self.query[order]
        )
        return _Hits(*(column[order[ranks < k]] for column in self)), ranks[ranks < k]


class _BlockedVectors(NamedTuple):
    """Vectors stored as ``blocks[block, vector]``, with their L2 norms from each block onwards."""

    ids: np.ndarray
    blocks: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, num_dimensions: int) -> _BlockedVectors:
        vectors = table["vector"].combine_chunks()
        num_blocks = -(-num_dimensions // BLOCK_DIMENSIONS)
        matrix = np.zeros((len(table), num_blocks * BLOCK_DIMENSIONS), np.int64)
        value_mask = (
            np.arange(matrix.shape[1])
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[value_mask] = vectors.flatten().to_numpy()
        blocks = np.ascontiguousarray(
            matrix.reshape(len(table), num_blocks, -1).swapaxes(0, 1)
        )
        squared_norms = np.cumsum(
            np.square(blocks, dtype=np.float64).sum(axis=2)[::-1], axis=0
        )[::-1]
        if squared_norms.max() >= 2.0**63:
            raise OverflowError("A vector is too long for its scores to fit 64 bits.")
        return cls(
            table["vec_id"].to_numpy(),
            blocks,
            np.sqrt(np.pad(squared_norms, ((0, 1), (0, 0)))),
        )


def _branch_and_bound(
    queries: _BlockedVectors,
    candidates: _BlockedVectors,
    thresholds: np.ndarray,
    k: int,
) -> _Hits:
    """Return exact scores for the pairs whose upper bounds reach their query's threshold."""
    max_scores = queries.remaining[0] * candidates.remaining[0].max()
    # Doubles represent sums of this size exactly, and multiply much faster than integers.
    dtype = np.float64 if max_scores.max() < 2.0**52 else np.int64
    margin = _ROUNDING_MARGIN * max_scores
    active_indices = np.arange(len(candidates.ids))
    is_active = queries.ids[:, None] != candidates.ids
    partial_scores = np.zeros(is_active.shape, dtype)
    next_block = 0

    while (
        next_block < len(candidates.blocks)
        and is_active.sum() > _SPARSE_SHARE * is_active.size
    ):
        partial_scores += (
            queries.blocks[next_block].astype(dtype)
            @ candidates.blocks[next_block, active_indices].astype(dtype).T
        )
        next_block += 1
        if next_block == 1 and np.isneginf(thresholds).any():
            thresholds = np.maximum(
                thresholds,
                _initial_thresholds(queries, candidates, partial_scores, is_active, k),
            )
        upper_bounds = partial_scores + np.outer(
            queries.remaining[next_block],
            candidates.remaining[next_block, active_indices],
        )
        is_active &= upper_bounds >= (thresholds - margin)[:, None]
        if not (column_mask := is_active.any(axis=0)).all():
            active_indices = active_indices[column_mask]
            partial_scores = partial_scores[:, column_mask]
            is_active = is_active[:, column_mask]

    query_idx, column_idx = np.nonzero(is_active)
    candidate_idx = active_indices[column_idx]
    scores = partial_scores[query_idx, column_idx].astype(np.int64)
    for block in range(next_block, len(candidates.blocks)):
        scores += np.einsum(
            "ij,ij->i",
            queries.blocks[block, query_idx],
            candidates.blocks[block, candidate_idx],
        )
        upper_bounds = (
            scores
            + queries.remaining[block + 1, query_idx]
            * candidates.remaining[block + 1, candidate_idx]
        )
        pair_mask = upper_bounds >= (thresholds - margin)[query_idx]
        query_idx = query_idx[pair_mask]
        candidate_idx = candidate_idx[pair_mask]
        scores = scores[pair_mask]
    return _Hits(query_idx, candidates.ids[candidate_idx], scores)


def _initial_thresholds(
    queries: _BlockedVectors,
    candidates: _BlockedVectors,
    partial_scores: np.ndarray,
    is_active: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute a lower bound on each query's k-th best score by fully scoring a shortlist."""
    shortlist_size = min(4 * k, len(candidates.ids))
    if shortlist_size < k:
        return np.full(len(partial_scores), -np.inf)
    shortlist = np.argpartition(partial_scores, -shortlist_size, axis=1)[
        :, -shortlist_size:
    ]
    scores = sum(
        np.einsum("qd,qcd->qc", query_block, candidate_block[shortlist])
        for query_block, candidate_block in zip(queries.blocks, candidates.blocks)
    )
    is_eligible = np.take_along_axis(is_active, shortlist, axis=1)
    return np.sort(np.where(is_eligible, scores, -np.inf), axis=1)[:, -k]


def _materialize_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with nulls and materialize the rest so ``row`` ids are stable on executor loss."""
    typed_df = df.selectExpr("cast(vec_id AS long)", "cast(vector AS array<long>)")
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return materialize(valid_df.withColumn("row", F.monotonically_increasing_id()))


def _max_dimension(table: pa.Table) -> int:
    return pc.max(pc.list_value_length(table["vector"])).as_py() or 0
