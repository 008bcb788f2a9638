"""An adjacency list index that is built once and reused across message-passing iterations."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.iteration import static_planning
from linkloom.plans.lineage import held_in_memory, project
from linkloom.plans.skew import SALT_COLUMN, HotKeys, find_hot_keys, lookup_join


@contextmanager
def index_links(
    links: DataFrame,
    scope: Sequence[str] = (),
    reverse: bool = False,
    attributes: Sequence[str] = (),
    slice_rows: int | None = None,
) -> Iterator[LinkIndex]:
    """Build a :class:`LinkIndex` from ``links`` and cache it until the context exits.

    Args:
        links: ``(src, dst)`` rows. Duplicate edges each propagate the value.
        scope: Additional columns of ``links`` that identify independent graphs, such as a search.
        reverse: Whether to send values from destination to source.
        attributes: Non-null columns of ``links`` to include in each message.
        slice_rows: Length above which an adjacency list is split, capped at the session's limit.
    """
    sender, receiver = map(F.col, ("dst", "src") if reverse else ("src", "dst"))
    endpoints = sender.alias("page_id"), receiver.alias("_receiver")
    edges = project(links, *scope, *endpoints, *attributes)
    keys = [*scope, "page_id"]
    with static_planning(links):
        hot_keys = find_hot_keys(edges, keys, slice_rows)
        with held_in_memory(
            _build_adjacency_lists(edges, keys, hot_keys)
        ) as adjacency_df:
            yield LinkIndex(adjacency_df, scope, attributes, hot_keys)


def _build_adjacency_lists(
    edges: DataFrame, keys: list[str], hot_keys: HotKeys | None
) -> DataFrame:
    partition_keys = keys if hot_keys is None else [*keys, SALT_COLUMN]
    list_aggs = (
        F.collect_list(name).alias(f"{name}s")
        for name in edges.columns
        if name not in keys
    )
    # Map-side collect_list does not reduce the data size, so shuffling raw rows first is cheaper.
    adjacency_df = (
        (edges if hot_keys is None else hot_keys.scatter(edges))
        .repartition(*partition_keys)
        .groupBy(*partition_keys)
        .agg(*list_aggs, F.count("*").alias("fan_out"))
    )
    if hot_keys is not None:
        hot_degrees = (
            hot_keys.hot_rows(edges).groupBy(*keys).agg(F.count("*").alias("_total"))
        )
        with_degrees_df = lookup_join(
            adjacency_df, hot_degrees, keys, "left"
        ).withColumn("fan_out", F.coalesce("_total", "fan_out"))
        adjacency_df = with_degrees_df.drop("_total").repartition(*partition_keys)
    return adjacency_df.sortWithinPartitions(*partition_keys)


class LinkIndex:
    """Cached adjacency lists, partitioned and sorted by sender.

    Values aggregated by page are already co-partitioned with the lists, so each iteration needs
    one shuffle of partially aggregated values and the edges are never reshuffled. The lists of
    hot keys are salted to spread them across partitions.

    Methods take SQL expressions as strings because iterative algorithms build hundreds of them.
    """

    def __init__(
        self,
        adjacency_df: DataFrame,
        scope: Sequence[str],
        attributes: Sequence[str],
        hot_keys: HotKeys | None,
    ):
        self.scope = list(scope)
        self.keys = [*scope, "page_id"]
        self._lists = adjacency_df.hint("merge")
        self._attributes = attributes
        self._hot = hot_keys
        self._list_keys = self.keys if hot_keys is None else [*self.keys, SALT_COLUMN]

    def senders(self) -> DataFrame:
        """Return one row per sending page, with its edge count as ``fan_out``."""
        senders = self._lists.select(*self.keys, "fan_out")
        return senders if self._hot is None else senders.distinct()

    def send(self, values: DataFrame) -> DataFrame:
        """Send each page's row as a message along each of its edges.

        In the result, ``page_id`` is the receiver and ``fan_out`` is the sender's edge count.
        """
        joined_df = self._lists.join(self._per_slice(values), self._list_keys)
        attribute_exprs = (f"{name}s[_place] AS {name}" for name in self._attributes)
        return joined_df.selectExpr(
            "*", "posexplode(_receivers) AS (_place, _receiver)"
        ).selectExpr(
            *self.scope,
            "_receiver AS page_id",
            "fan_out",
            *self._payload(values),
            *attribute_exprs,
        )

    def send_and_keep(
        self, values: DataFrame, send_condition: str = "true"
    ) -> DataFrame:
        """Like :meth:`send` for rows matching ``send_condition``, but also retain every input row.

        Retained rows are flagged with ``is_own``. Unlike a union, this reads ``values`` once, so
        the query plan grows linearly with the number of chained steps.
        """
        receivers_expr = (
            f"if(({send_condition}) AND _receivers IS NOT NULL,"
            " concat(array(page_id), _receivers), array(page_id))"
        )
        attribute_exprs = [
            f"get({name}s, _place - 1) AS {name}" for name in self._attributes
        ]
        payload = self._payload(values) + attribute_exprs
        messages = (
            self._per_slice(values)
            .join(self._lists, self._list_keys, "left")
            .selectExpr("*", f"posexplode({receivers_expr}) AS (_place, _receiver)")
        )
        if self._hot is not None:
            messages = messages.filter(f"_place > 0 OR {SALT_COLUMN} = 0")
        return messages.selectExpr(
            *self.scope,
            "_receiver AS page_id",
            "_place = 0 AS is_own",
            "fan_out",
            *payload,
        )

    def combine(self, messages: DataFrame, *aggregates: str) -> DataFrame:
        """Aggregate messages by receiver."""
        return messages.groupBy(*self.keys).agg(*map(F.expr, aggregates))

    def sums(self, values: DataFrame, message_exprs: Mapping[str, str]) -> DataFrame:
        """Sum each of ``message_exprs`` by receiver. Pages without messages are omitted."""
        sum_exprs = (f"sum({expr}) AS {name}" for name, expr in message_exprs.items())
        return self.combine(self.send(values), *sum_exprs)

    def with_sums(
        self, values: DataFrame, message_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Add the :meth:`sums` columns to the numeric ``values``, filling missing entries with 0."""
        retained_columns = (
            name for name in self._payload(values) if name not in message_exprs
        )
        return self.combine(
            self.send_and_keep(values),
            *(f"sum(if(is_own, {name}, 0)) AS {name}" for name in retained_columns),
            *(
                f"sum(if(is_own, 0, {expr})) AS {name}"
                for name, expr in message_exprs.items()
            ),
        )

    def _per_slice(self, values: DataFrame) -> DataFrame:
        return values if self._hot is None else self._hot.replicate(values)

    def _payload(self, values: DataFrame) -> list[str]:
        return [name for name in values.columns if name not in self.keys]
