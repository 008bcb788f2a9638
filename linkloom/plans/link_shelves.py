"""Bucketed adjacency lists for traversals that visit few pages at a time.

A join with one row per page scans the whole graph, however few pages it looks up. Here the lists
of many pages share one row, a *bucket*, so the join scans few rows and reads only the lists it
needs. The list of a hot page is salted across multiple buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.iteration import static_planning
from linkloom.plans.lineage import held_in_memory, materialize, count_rows
from linkloom.plans.skew import SALT_COLUMN, find_hot_keys, lookup_join

_LINKS_PER_BUCKET = 512


@contextmanager
def shelve_links(
    links: DataFrame, scope: Sequence[str], slice_rows: int
) -> Iterator[LinkBuckets]:
    """Cache ``links`` as :class:`LinkBuckets` for the duration of a ``with`` block.

    Args:
        links: ``(src, dst)`` rows without nulls.
        scope: Additional columns of ``links`` that identify independent graphs.
        slice_rows: The length above which a list is salted, capped at the session's limit.
    """
    with static_planning(links):
        buckets = LinkBuckets(links, scope, slice_rows)
        with held_in_memory(buckets.rows) as buckets.rows:
            yield buckets


class LinkBuckets:
    """Page-to-targets maps that are cached, partitioned and sorted by bucket."""

    def __init__(self, links: DataFrame, scope: Sequence[str], slice_rows: int) -> None:
        edges = links.selectExpr(*scope, "bigint(src) AS page_id", "bigint(dst) AS dst")
        self._page = [*scope, "page_id"]
        self._shelf = ["_shelf", *scope]
        self._count = 1 + count_rows(links) // _LINKS_PER_BUCKET
        self._hot = hot_keys = find_hot_keys(edges, self._page, slice_rows)
        self._hot_sizes = hot_keys and materialize(
            hot_keys.hot_rows(edges).groupBy(self._page).count()
        )
        self.rows = (
            self._placed(hot_keys.scatter(edges) if hot_keys else edges)
            .repartition(*self._shelf)
            .groupBy(*self._shelf, "page_id")
            .agg(F.collect_list("dst").alias("targets"))
            .groupBy(self._shelf)
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(page_id, targets))) AS _lists"
                )
            )
            .sortWithinPartitions(self._shelf)
        )

    def lists_of(self, df: DataFrame, limit_col: str) -> DataFrame:
        """Add each page's ``fan_out``, and its ``targets`` if the fan-out is at most ``limit_col``.

        A salted list is returned as one row per salt value.
        """
        hot_fan_out, requests = F.lit(None), df
        if self._hot:
            hot_fan_out = F.col("_total")
            with_totals = lookup_join(
                df, self._hot_sizes, self._page, "left", _total="count"
            )
            requests = self._hot.replicate(with_totals).filter(
                f"{SALT_COLUMN} = 0 OR _total <= {limit_col}"
            )
        joined = self._placed(requests).join(
            self.rows.hint("merge"), self._shelf, "left"
        )
        targets = F.try_element_at("_lists", "page_id")
        fan_out = F.coalesce(hot_fan_out, F.array_size(targets), F.lit(0))
        targets_within_limit = F.when(fan_out <= F.col(limit_col), targets)
        return joined.select(
            *df.columns, fan_out.alias("fan_out"), targets_within_limit.alias("targets")
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket_id = F.pmod(F.xxhash64(F.col("page_id").cast("long")), self._count)
        if SALT_COLUMN in df.columns:
            bucket_id += self._count * F.col(SALT_COLUMN)
        return df.withColumn("_shelf", bucket_id)
