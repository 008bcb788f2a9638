"""Batched bidirectional breadth-first search for shortest paths.

Each hop expands the frontier with the smaller fan-out, so a portal's in-links are rarely fetched.
Searches run in batches, keyed by ``party``, and each batch serializes its visited pages into one
binary value. In every iteration Spark joins the batch's requests, deduplicated by page, to the
adjacency lists and groups the responses by batch. A batch is split as its searches grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.limits import get_shuffle_partitions
from linkloom.plans.lineage import materialize_with_metrics
from linkloom.plans.link_shelves import LinkBuckets
from linkloom.plans.packed import (
    Arrays,
    concat,
    mark_run_starts,
    pack,
    ranges,
    take,
    unpack,
)
from linkloom.plans.tasks import reuse_freed_memory, ship_package

_PAIRS_PER_GROUP = 250
_VISITS_PER_GROUP = 1 << 18
# A frontier with this few pages prefetches short adjacency lists before a direction is chosen.
_FEW_PAGES = 32
_SHORT_LIST = 256
_ANY_LIST = 1 << 62
_HASH_SEED = 42
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
# A row holds either a batch's state and requests, or a path found where a pair's frontiers meet.
_SCHEMA = (
    "party long, visits binary, page_id array<long>, way array<byte>, longest array<long>,"
    " pair long, paths double, route array<long>"
)
_ARROW_SCHEMA = pa.schema(
    {
        "party": pa.int64(),
        "visits": pa.binary(),
        "page_id": pa.list_(pa.int64()),
        "way": pa.list_(pa.int8()),
        "longest": pa.list_(pa.int64()),
        "pair": pa.int64(),
        "paths": pa.float64(),
        "route": pa.list_(pa.int64()),
    }
)


def bidirectional_search(buckets: LinkBuckets, ends: DataFrame) -> DataFrame:
    """Return ``(pair, paths, route)`` for each page where a pair's two frontiers first meet.

    ``paths`` counts the shortest paths through that page. ``route`` is one of them, sampled
    uniformly, and may be listed from either endpoint.

    Args:
        buckets: All links in both directions, distinguished by ``forward``.
        ends: ``(pair, forward, page_id)`` for each pair's source and target, which must differ.
    """
    spark, results = ends.sparkSession, []
    ship_package(spark)
    batches = ends.withColumn("party", F.expr(f"pair DIV {_PAIRS_PER_GROUP}"))
    state = batches.groupBy("party").applyInArrow(_init_search_state, _SCHEMA)
    while True:
        materialized, metrics = materialize_with_metrics(
            state, parties=F.count("party")
        )
        results.append(
            materialized.filter("party IS NULL").select("pair", "paths", "route")
        )
        if not metrics["parties"]:
            return reduce(DataFrame.union, results).coalesce(
                get_shuffle_partitions(spark)
            )
        batches = materialized.filter("party IS NOT NULL")
        requests = batches.selectExpr(
            "party", "inline(arrays_zip(page_id, way, longest))"
        )
        responses = buckets.lists_of(
            requests.withColumn("forward", F.col("way") == 1), "longest"
        )
        messages = responses.drop("forward", "longest").unionByName(
            batches.select("party", "visits"), allowMissingColumns=True
        )
        state = messages.groupBy("party").applyInArrow(_advance_search, _SCHEMA)


def _init_search_state(ends: pa.Table) -> pa.Table:
    ends = ends.sort_by([("pair", "ascending"), ("forward", "ascending")])
    pair_ids, page_ids = (
        ends[name].to_numpy().astype(np.int64) for name in ("pair", "page_id")
    )
    visits = {
        "pair": pair_ids,
        "way": ends["forward"].to_numpy().astype(np.int8),
        "page_id": page_ids,
        "parent": np.full(len(ends), -1),
        "paths": np.ones(len(ends)),
        "hash": _xxhash64(np.full(len(ends), _HASH_SEED, np.uint64), pair_ids),
        "fan_out": np.full(len(ends), -1),
    }
    return pa.Table.from_pylist(
        [_build_search_state(visits, np.zeros(len(ends), bool))], _ARROW_SCHEMA
    )


def _advance_search(mail: pa.Table) -> pa.Table:
    """Expand each pair's cheaper frontier, or request its adjacency lists if any are missing.

    ``mail`` holds one batch's serialized state and its adjacency responses. A visit's ``fan_out``
    is -1 until it is known, and 0 once there are no links to follow.
    """
    reuse_freed_memory()
    visits = unpack(mail["visits"].drop_null()[0].as_py())
    responses = mail.filter(mail["visits"].is_null())
    responses = responses.sort_by([("way", "ascending"), ("page_id", "ascending")])
    adjacency = responses["targets"].combine_chunks()
    offsets, lengths = _read_adjacency_responses(
        visits, responses, adjacency.value_lengths().fill_null(0).to_numpy()
    )

    search_idx = np.cumsum(mark_run_starts(visits["pair"])) - 1
    backward_cost, forward_cost = (
        np.bincount(search_idx, visits["fan_out"] * (visits["way"] == n))
        for n in (0, 1)
    )
    is_scheduled = (visits["fan_out"] > 0) & (
        visits["way"] == (forward_cost <= backward_cost)[search_idx]
    )
    is_blocked = (
        np.bincount(search_idx, is_scheduled & (lengths < visits["fan_out"])) > 0
    )
    min_cost = np.minimum(backward_cost, forward_cost)
    sizes = (np.bincount(search_idx) + min_cost) * (min_cost > 0)
    batch_ids = np.where(min_cost > 0, np.cumsum(sizes) // _VISITS_PER_GROUP, -1)

    rows, targets = [], adjacency.flatten().to_numpy()
    for batch_id in np.unique(batch_ids[batch_ids >= 0]):
        in_batch = (batch_ids == batch_id)[search_idx]
        scheduled = is_scheduled[in_batch]
        blocked = is_blocked[search_idx[in_batch]]
        rows += _expand_frontier(
            _select_visits(visits, in_batch),
            scheduled & ~blocked,
            scheduled & blocked,
            offsets[in_batch],
            targets,
        )
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def _read_adjacency_responses(
    visits: Arrays, responses: pa.Table, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Set ``fan_out`` in place and return the offset and count of each visit's fetched targets."""
    offsets = np.append(0, np.cumsum(sizes))
    page_ids = responses["page_id"].to_numpy()
    fan_outs = responses["fan_out"].to_numpy()
    starts, ends = np.zeros((2, len(visits["pair"])), np.int64)
    for direction, (low, high) in enumerate(
        pairwise(responses["way"].to_numpy().searchsorted([0, 1, 2]))
    ):
        in_frontier = (visits["way"] == direction) & (visits["fan_out"] != 0)
        starts[in_frontier] = low + page_ids[low:high].searchsorted(
            visits["page_id"][in_frontier]
        )
        ends[in_frontier] = low + page_ids[low:high].searchsorted(
            visits["page_id"][in_frontier], "right"
        )
    is_new = visits["fan_out"] < 0
    visits["fan_out"][is_new] = fan_outs[starts[is_new]]
    return offsets[starts], offsets[ends] - offsets[starts]


def _expand_frontier(
    visits: Arrays,
    is_ready: np.ndarray,
    is_pending: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
) -> Iterator[dict]:
    """Expand the ready visits by one hop. Yield completed paths, then any remaining batch state.

    A new page's ``parent`` is the predecessor with the smallest exponential sampling key, which
    selects each predecessor with probability proportional to its ``paths``.
    """
    visit_count = len(is_ready)
    frontier = np.flatnonzero(is_ready)
    hashes = _xxhash64(visits["hash"], visits["page_id"])
    uniform = (hashes[frontier] % np.uint64(2**52) + 0.5) / 2**52
    sampling_keys = -np.log(uniform) / visits["paths"][frontier]
    frontier = frontier[np.lexsort([sampling_keys, visits["pair"][frontier]])]
    fan_outs = visits["fan_out"][frontier]
    source_idx = np.append(np.arange(visit_count), np.repeat(frontier, fan_outs))
    page_ids = np.append(
        visits["page_id"], targets[ranges(offsets[frontier], fan_outs)]
    )
    order = np.lexsort([page_ids, visits["pair"][source_idx]])
    source_idx = source_idx[order]
    page_ids = page_ids[order]
    starts = np.flatnonzero(mark_run_starts(visits["pair"][source_idx], page_ids))
    path_counts = np.add.reduceat(
        np.where(order < visit_count, 0, visits["paths"][source_idx]), starts
    )

    revisited = np.flatnonzero((order[starts] < visit_count) & (path_counts > 0))
    existing = source_idx[starts[revisited]]
    incoming = source_idx[starts[revisited] + 1]
    intersects = visits["way"][existing] != visits["way"][incoming]
    existing = existing[intersects]
    incoming = incoming[intersects]
    incoming_counts = path_counts[revisited[intersects]]
    half_paths = zip(
        _backtrack_paths(visits, incoming), _backtrack_paths(visits, existing)
    )
    finished_pairs = visits["pair"][existing]
    for pair, count, (head, tail) in zip(
        finished_pairs, incoming_counts * visits["paths"][existing], half_paths
    ):
        yield {"pair": pair, "paths": count, "route": head[::-1] + tail}

    is_new = order[starts] >= visit_count
    parents = source_idx[starts[is_new]]
    new_visits = take(visits, parents) | {
        "page_id": page_ids[starts[is_new]],
        "parent": parents,
        "paths": path_counts[is_new],
        "hash": hashes[parents],
        "fan_out": np.full(len(parents), -1),
    }
    visits["fan_out"][frontier] = visits["hash"][frontier] = 0
    visits = concat([visits, new_visits])
    is_pending = np.pad(is_pending, (0, len(parents)))
    remaining = np.flatnonzero(~np.isin(visits["pair"], finished_pairs))
    if len(remaining):
        remaining = remaining[visits["pair"][remaining].argsort(kind="stable")]
        yield _build_search_state(
            _select_visits(visits, remaining), is_pending[remaining]
        )


def _build_search_state(visits: Arrays, is_pending: np.ndarray) -> dict:
    """Serialize the visits and build deduplicated adjacency requests for new and pending pages."""
    is_new = visits["fan_out"] < 0
    search_idx = np.cumsum(mark_run_starts(visits["pair"])) - 1
    should_prefetch = np.bincount(search_idx, is_new) <= _FEW_PAGES
    max_lengths = np.where(
        is_pending, _ANY_LIST, _SHORT_LIST * should_prefetch[search_idx]
    )
    requests = {
        "longest": max_lengths,
        "page_id": visits["page_id"],
        "way": visits["way"],
    }
    requests = take(requests, is_new | is_pending)
    requests = take(requests, np.lexsort(list(requests.values()))[::-1])
    unique_requests = take(
        requests, mark_run_starts(requests["way"], requests["page_id"])
    )
    return {"party": visits["pair"][0], "visits": pack(visits), **unique_requests}


def _select_visits(visits: Arrays, rows: np.ndarray) -> Arrays:
    """Select visits and remap their parent indices. ``rows`` must cover whole searches."""
    selected = take(visits, rows)
    index_map = np.full(len(visits["pair"]) + 1, -1)
    index_map[:-1][rows] = np.arange(len(selected["pair"]))
    return selected | {"parent": index_map[selected["parent"]]}


def _backtrack_paths(visits: Arrays, rows: np.ndarray) -> Iterator[list[int]]:
    page_ids = visits["page_id"].data
    parents = visits["parent"].data
    for row in rows.tolist():
        path = []
        while row >= 0:
            path.append(page_ids[row])
            row = parents[row]
        yield path


def _xxhash64(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute XXH64 of each value with its own seed, to extend a path's hash by one page."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> 64 - shift

    mixed = rotate_left(values.view(np.uint64) * _PRIMES[1], 31) * _PRIMES[0]
    mixed = rotate_left((seeds + _PRIMES[4] + 8) ^ mixed, 27) * _PRIMES[0] + _PRIMES[3]
    mixed = (mixed ^ mixed >> 33) * _PRIMES[1]
    mixed = (mixed ^ mixed >> 29) * _PRIMES[2]
    return mixed ^ mixed >> 32
