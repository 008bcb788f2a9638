"""The reversed graph: which pages link to each page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import valid_links, distinct_links
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import collect_sorted, number_rows_per_group
from linkloom.plans.skew import lookup_join


def reverse_adjacency(edges: DataFrame) -> DataFrame:
    """Return ``(dst, srcs)``: each page's in-link sources in ascending order, keeping duplicates.

    A page's whole list is one value, and Spark limits a value to 2 GB, or about 250 million ids.
    :func:`paginate_backlinks` has no such limit.
    """
    return collect_sorted(valid_links(edges), "dst", "src", "srcs")


def paginate_backlinks(edges: DataFrame, chunk_size: int = 500) -> DataFrame:
    """Split each page's distinct in-link sources into chunks numbered by ``sheet``.

    Sources are sorted in ascending order, and self-links are excluded.
    """
    numbered = number_rows_per_group(
        materialize(distinct_links(edges)), ["dst"], ["src"], "place"
    )
    chunks = materialize(
        numbered.groupBy(
            "dst", F.expr(f"(place - 1) DIV {chunk_size} + 1").alias("sheet")
        ).agg(
            F.sort_array(F.collect_list("src")).alias("srcs"),
            F.max("place").alias("last_place"),
        )
    )
    # Most pages have a single chunk, whose last_place is already the total.
    totals = (
        chunks.filter("sheet > 1")
        .groupBy("dst")
        .agg(F.max("last_place").alias("total"))
    )
    return lookup_join(chunks, totals, "dst", "left").select(
        "dst", "sheet", "srcs", F.coalesce("total", "last_place").alias("total_sources")
    )
