"""A graph partitioned into page blocks for iterative message passing over all edges.

Edges between two blocks are grouped into *stars* by shared destination, or by shared source if
the source has more of those edges. Both blocks use the same star indices, so a superstep shuffles
one array per block pair, with one value per star and no IDs. A high-degree page has one star per
block in either edge direction, so it does not cause task skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.combiners import SUMS, Combiner
from linkloom.plans.iteration import static_planning
from linkloom.plans.limits import get_max_group_rows
from linkloom.plans.lineage import held_in_memory, materialize_with_metrics, count_rows
from linkloom.plans.packed import Arrays, mark_run_starts, pack, unpack
from linkloom.plans.tasks import reuse_freed_memory, ship_package

ALONG = ("out",)
AGAINST = ("in",)
BOTH_WAYS = ("out", "in")

_OPPOSITE_DIRECTION = {"out": "in", "in": "out"}
_PARTS_SCHEMA = "block int, origin int, part string, data binary, active long"
_PARTS_ARROW_SCHEMA = pa.schema(
    {
        "block": "int32",
        "origin": "int32",
        "part": "string",
        "data": "binary",
        "active": "int64",
    }
)
# Approximate number of packed edges that fit in the space of one row.
_LINKS_PER_ROW = 8
_MIN_LINKS_PER_TASK = 100_000
_MIN_LINKS_PER_BLOCK_PAIR = 64


class Superstep(NamedTuple):
    """One round of message passing. Its callbacks take arrays with one entry per page in a block.

    In addition to the state, they receive ``page_id``, ``out_links`` and ``in_links``.

    Attributes:
        send: Returns the outgoing values. Scalars are summed across blocks and broadcast to each.
        update: Returns the new state, given the previous state and the received values.
        ways: Edge directions in which messages are sent.
        combiner: Aggregates values sent to the same star or page.
        spent: State fields that ``update`` does not read, which can be dropped after sending.
    """

    send: Callable[[Arrays], Arrays]
    update: Callable[[Arrays, Arrays], Arrays]
    ways: Sequence[str] = ALONG
    combiner: Combiner = SUMS
    spent: Sequence[str] = ()


@contextmanager
def link_blocks(
    links: DataFrame, bulk: int = 1, words: int | None = None
) -> Iterator[LinkBlocks]:
    """Partition ``links`` into :class:`LinkBlocks` and cache them until the context exits.

    Args:
        links: ``(src, dst)`` rows, with a ``mask`` or ``weight`` if the combiner requires one.
            Duplicate edges each propagate the value.
        bulk: Factor by which to shrink blocks, relative to their size for scalar messages.
        words: Number of independent graphs, if a zero-based ``word`` column identifies them.
    """
    spark = links.sparkSession
    num_links = count_rows(links)
    ship_package(spark)
    graph = LinkBlocks(_choose_block_count(links, num_links, bulk, words or 1), words)
    attributes = [name for name in ("mask", "weight") if name in links.columns]
    block_columns = graph.block_of("src").alias("block"), graph.block_of("dst").alias(
        "origin"
    )
    stars = (
        links.where("src IS NOT NULL AND dst IS NOT NULL")
        .select(
            *block_columns,
            F.col("src").cast("long"),
            F.col("dst").cast("long"),
            *attributes,
        )
        .repartition(
            graph.count * min(4, 1 + num_links // graph.count // 1_000_000),
            "block",
            "origin",
        )
        .groupBy("block", "origin")
        .applyInArrow(_build_stars, _PARTS_SCHEMA)
    )
    layout = (
        graph.dealt(stars)
        .groupBy("block")
        .applyInArrow(_build_block_layout, _PARTS_SCHEMA)
    )
    with (
        static_planning(links),
        held_in_memory(
            graph.dealt(layout).sortWithinPartitions("block")
        ) as graph.layout,
    ):
        yield graph


def links_per_block(links: DataFrame) -> int:
    """Return the target number of edges per task for scalar messages."""
    return _LINKS_PER_ROW * get_max_group_rows(links.sparkSession)


class LinkBlocks:
    """The cached star layout of a graph, with one partition per block."""

    layout: DataFrame

    def __init__(self, blocks_per_graph: int, words: int | None) -> None:
        self.count = blocks_per_graph * (words or 1)
        self._per_graph = blocks_per_graph
        self._words = words

    def block_of(self, id_column: str) -> Column:
        """Return an expression that hashes the page ID in ``id_column`` to its block ID."""
        block = F.pmod(F.xxhash64(F.col(id_column).cast("long")), self._per_graph)
        return (block + F.col("word") * self._per_graph if self._words else block).cast(
            "int"
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` using ``block`` as the partition ID."""
        return df.repartitionById(self.count, "block")

    def run(
        self, state: DataFrame, steps: Sequence[Superstep], schema: str | None
    ) -> DataFrame:
        """Plan ``steps`` with one shuffle each, returning one row of ``schema`` per page.

        ``state`` is either the output of :meth:`advance`, or has a ``page_id`` plus numeric or
        fixed-length binary columns. Numeric values for duplicate page IDs are summed, and edge
        endpoints missing from ``state`` are initialized to 0.
        """
        if is_initial := "page_id" in state.columns:
            state = state.where("page_id IS NOT NULL").withColumn(
                "block", self.block_of("page_id")
            )
        arrow_schema = schema and to_arrow_schema(StructType.fromDDL(schema))
        layout = self.layout.groupBy(F.col("block"))
        for prev_step, next_step in pairwise([None, *steps, None]):
            cogrouped = layout.cogroup(self.dealt(state).groupBy(F.col("block")))
            step_udf = _make_superstep_udf(
                is_initial, prev_step, next_step, arrow_schema, self.count
            )
            state = cogrouped.applyInArrow(
                step_udf, _PARTS_SCHEMA if next_step else schema or _PARTS_SCHEMA
            )
            is_initial = False
        return state

    def advance(
        self, state: DataFrame, steps: Sequence[Superstep]
    ) -> tuple[DataFrame, int]:
        """Run ``steps`` and return the checkpointed, packed state and its ``active`` page count."""
        checkpoint_df, metrics = materialize_with_metrics(
            self.run(state, steps, None), active=F.sum("active")
        )
        return checkpoint_df, metrics["active"] or 0

    def blank(self) -> DataFrame:
        """Return an initial state with no values."""
        return self.layout.sparkSession.range(1).selectExpr("nullif(id, 0) AS page_id")


def _choose_block_count(
    links: DataFrame, num_links: int, bulk: int, num_graphs: int
) -> int:
    cores = links.sparkSession.sparkContext.defaultParallelism
    required_blocks = math.ceil(num_links * bulk / links_per_block(links))
    target_blocks = min(
        cores * math.ceil(required_blocks / cores),
        max(required_blocks, num_links // _MIN_LINKS_PER_TASK),
    )
    max_blocks = math.isqrt(num_links // num_graphs // _MIN_LINKS_PER_BLOCK_PAIR)
    return max(2, min(math.ceil(target_blocks / num_graphs), max_blocks))


def _build_stars(links: pa.Table) -> pa.Table:
    """Group the edges of one block pair into stars and emit the star membership for each block."""
    ids, endpoints, degrees = zip(
        *(
            np.unique(links[column], return_inverse=True, return_counts=True)
            for column in ("src", "dst")
        )
    )
    by_source = degrees[0][endpoints[0]] > degrees[1][endpoints[1]]
    centres = np.where(by_source, endpoints[0], len(ids[0]) + endpoints[1])
    order = np.argsort(centres << 32 | np.where(by_source, endpoints[1], endpoints[0]))
    by_source = by_source[order]
    is_star_start = mark_run_starts(centres[order])
    stars = np.cumsum(is_star_start, dtype=np.int32) - 1
    parts = []
    block_ids = links["block"][0].as_py(), links["origin"][0].as_py()
    for side, (direction, is_centre) in enumerate(
        zip(BOTH_WAYS, (by_source, ~by_source))
    ):
        member_mask = is_star_start | ~is_centre
        members = {
            "page_id": ids[side][endpoints[side][order[member_mask]]],
            "opens": is_star_start[member_mask],
            "links": np.where(is_centre, np.bincount(stars)[stars], 1)[member_mask],
        }
        if "weight" in links.column_names:
            members["weights"] = np.where(
                is_centre, 1, links["weight"].to_numpy()[order]
            )[member_mask]
        if "mask" in links.column_names:
            masks = links["mask"].to_numpy()[order]
            members["masks"] = np.bitwise_or.reduceat(
                masks, np.flatnonzero(is_star_start)
            )
        parts.append(
            (block_ids[side], block_ids[1 - side], direction, pack(members), 0)
        )
    return _parts_to_table(parts)


def _build_block_layout(stars: pa.Table) -> pa.Table:
    """Index a block's pages and replace the page IDs of star members with those local indices."""
    block = stars["block"][0].as_py()
    star_parts = _group_parts(stars)
    parts = []
    ids = [
        unpack(data.as_py())["page_id"]
        for direction in BOTH_WAYS
        for data in star_parts[direction].values()
    ]
    ids = np.sort(np.concatenate(ids))
    pages = {"page_id": ids[mark_run_starts(ids)]}
    for direction in BOTH_WAYS:
        pages[f"{direction}_links"] = degrees = np.zeros(
            len(pages["page_id"]), np.int64
        )
        for origin, data in star_parts[direction].items():
            members = unpack(data.as_py())
            members["pages"] = (
                pages["page_id"].searchsorted(members.pop("page_id")).astype("i4")
            )
            members["stars"] = np.cumsum(members.pop("opens"), dtype=np.int32) - 1
            np.add.at(degrees, members["pages"], members.pop("links"))
            parts.append((block, origin, direction, pack(members, compress=False), 0))
    return _parts_to_table(
        [*parts, (block, block, "pages", pack(pages, compress=False), 0)]
    )


def _make_superstep_udf(
    is_initial: bool,
    prev_step: Superstep | None,
    next_step: Superstep | None,
    schema: pa.Schema | None,
    num_blocks: int,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the block UDF run between shuffles: receive for ``prev_step``, send for ``next_step``."""

    def process_block(layout, input_table):
        reuse_freed_memory()
        stars = _group_parts(layout)
        incoming = None if is_initial else _group_parts(input_table)
        block = (layout if len(layout) else input_table)["block"][0].as_py()
        pages = dict.fromkeys(
            ("page_id", "out_links", "in_links"), np.zeros(0, np.int64)
        )
        pages |= _unpack_single_part(stars["pages"])
        if is_initial:
            isolated_ids = np.setdiff1d(
                input_table["page_id"].to_numpy(), pages["page_id"]
            )
        elif incoming["state"]:
            isolated_ids = _unpack_single_part(incoming["unlinked"])["page_id"]
        else:
            return (
                _PARTS_ARROW_SCHEMA if next_step else schema or _PARTS_ARROW_SCHEMA
            ).empty_table()
        for name, values in pages.items():
            pages[name] = np.append(
                values, isolated_ids if name == "page_id" else 0 * isolated_ids
            )

        state = (
            _rows_to_state(input_table, pages["page_id"])
            if is_initial
            else _unpack_single_part(incoming["state"])
        )
        if prev_step:
            received = _combine_messages(
                prev_step, stars, incoming, len(pages["page_id"])
            )
            state = prev_step.update(pages | state, received)
        if schema and not next_step:
            return _state_to_rows(pages | state, schema)
        num_active = int(np.count_nonzero(state.get("active", 0)))
        retained_state = {
            name: state[name]
            for name in state
            if not next_step or name not in next_step.spent
        }
        state_parts = [
            (block, block, "state", pack(retained_state), num_active),
            (block, block, "unlinked", pack({"page_id": isolated_ids}), 0),
        ]
        return _parts_to_table(
            [
                *state_parts,
                *(
                    _send_messages(next_step, pages | state, stars, block, num_blocks)
                    if next_step
                    else ()
                ),
            ]
        )

    return process_block


def _send_messages(
    step: Superstep, pages: Arrays, stars: dict, block: int, num_blocks: int
) -> Iterator[tuple]:
    outgoing = step.send(pages)
    if totals := {
        name: outgoing.pop(name) for name in list(outgoing) if not outgoing[name].ndim
    }:
        yield from (
            (dst_block, block, "totals", pack(totals), 0)
            for dst_block in range(num_blocks)
        )
    yield block, block, "kinds", pack(
        {name: values[:0] for name, values in outgoing.items()}
    ), 0
    for direction in step.ways:
        for dst_block, members in stars[direction].items():
            if values := step.combiner.collect(unpack(members.as_py()), outgoing):
                yield dst_block, block, _OPPOSITE_DIRECTION[direction], pack(values), 0


def _combine_messages(
    step: Superstep, stars: dict, incoming: dict, num_pages: int
) -> Arrays:
    messages = (
        (unpack(stars[direction][origin].as_py()), unpack(values.as_py()))
        for direction in BOTH_WAYS
        for origin, values in incoming[direction].items()
    )
    received = step.combiner.deliver(
        messages, _unpack_single_part(incoming["kinds"]), num_pages
    )
    for totals in incoming["totals"].values():
        for name, value in unpack(totals.as_py()).items():
            received[name] = received.get(name, 0) + value
    return received


def _rows_to_state(rows: pa.Table, ids: np.ndarray) -> Arrays:
    order, state = ids.argsort(kind="stable"), {}
    page_idx = order[ids[order].searchsorted(rows["page_id"].to_numpy())]
    for name in sorted(set(rows.column_names) - {"page_id", "block"}):
        if pa.types.is_binary(rows[name].type):
            values = np.frombuffer(b"".join(rows[name].to_pylist()), np.uint8)
            state[name] = np.zeros((len(ids), len(values) // len(rows)), np.uint8)
            state[name][page_idx] = values.reshape(len(rows), -1)
        else:
            values = rows[name].fill_null(pa.scalar(0).cast(rows[name].type)).to_numpy()
            state[name] = np.zeros(len(ids), values.dtype)
            np.add.at(state[name], page_idx, values)
    return state


def _state_to_rows(pages: Arrays, schema: pa.Schema) -> pa.Table:
    columns = (pages[name] for name in schema.names)
    flat_columns = [
        list(map(bytes, column)) if column.ndim > 1 else column for column in columns
    ]
    return pa.table(flat_columns, schema=schema)


def _parts_to_table(parts: Iterable[tuple]) -> pa.Table:
    return pa.table(list(zip(*parts)), schema=_PARTS_ARROW_SCHEMA)


def _group_parts(parts: pa.Table) -> dict[str, dict[int, pa.Scalar]]:
    """Group data by part and origin, sorted so that sums are deterministic across task retries."""
    grouped, data = defaultdict(dict), parts["data"]
    entries = zip(
        parts["part"].to_pylist(), parts["origin"].to_pylist(), range(len(parts))
    )
    for part, origin, row_idx in sorted(entries):
        grouped[part][origin] = data[row_idx]
    return grouped


def _unpack_single_part(parts: dict[int, pa.Scalar]) -> Arrays:
    return unpack(next(iter(parts.values())).as_py()) if parts else {}
