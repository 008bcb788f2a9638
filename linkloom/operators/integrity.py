"""Integrity checks for the link files and title files of a dump."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions import link_lines as grammar
from linkloom.operators.graph import to_edges, weighted_links
from linkloom.plans.lineage import materialize


def integrity_report(link_lines: DataFrame, title_lines: DataFrame) -> DataFrame:
    """Return ``(check_name, n)`` for twelve integrity checks on the link and title lines.

    Line numbers are the only join key between the files, so ids with a title range from 1 to the
    title count.
    """
    title_count = title_lines.count()
    line = F.col("line")
    ids = F.struct(
        grammar.source_id(line).alias("src"),
        grammar.parse_target_ids(line).alias("dsts"),
    )
    parsed = materialize(
        link_lines.select(F.when(grammar.is_well_formed(line), ids).alias("ids"))
    )
    adjacency = parsed.select("ids.*")
    target_stats = (
        weighted_links(to_edges(adjacency))
        .groupBy("dst")
        .agg(
            F.sum("links").alias("links"),
            F.count("*").alias("sources"),
            F.expr("sum(if(src = dst, links, 0)) AS self_links"),
        )
    )
    check_results = (
        _aggregate_checks(
            title_lines.groupBy("line").count(),
            titles="sum(count)",
            blank_titles="sum(if(line = '', count, 0))",
            repeated_titles="sum(if(line = '', 0, count - 1))",
        ),
        _aggregate_checks(
            adjacency.groupBy("src").count(),
            link_lines="sum(count)",
            malformed_lines="sum(if(src IS NULL, count, 0))",
            split_sources="count_if(src IS NOT NULL AND count > 1)",
            untitled_sources=f"count_if(src NOT BETWEEN 1 AND {title_count})",
            pages_without_line=f"{title_count} - count_if(src BETWEEN 1 AND {title_count})",
        ),
        _aggregate_checks(
            target_stats,
            links="sum(links)",
            self_links="sum(self_links)",
            repeated_links="sum(links - sources)",
            untitled_targets=f"count_if(dst NOT BETWEEN 1 AND {title_count})",
        ),
    )
    return reduce(DataFrame.unionByName, check_results)


def _aggregate_checks(df: DataFrame, **checks: str) -> DataFrame:
    """Return one ``(check_name, n)`` row per named aggregate expression."""
    totals = df.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "n")
