"""Row numbering and ranking without moving a whole table or a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize, project
from linkloom.plans.skew import find_hot_keys, lookup_join

SortOrder = Sequence[Column | str]


def number_rows(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Sort ``df`` and add row numbers starting at 1. The result keeps the sort order.

    Rows are range-partitioned and numbered within each partition. Only one count per partition is
    collected to the driver, to compute the partition offsets.
    """
    indexed = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start = 1
    for partition_id, count, min_serial in partition_stats:
        offsets[partition_id] = start - min_serial
        start += count
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = F.expr(f"_serial + array({offsets_sql})[_part]")
    return project(indexed, *df.columns, row_number.alias(output_col))


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add row numbers starting at 1 within each group, regardless of group size.

    Regular groups use a window function. Hot groups are numbered together by a distributed sort,
    then each is offset by its minimum row number.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(output_col, row_number)
    numbered = number_rows(hot_keys.hot_rows(df), [*keys, *order_by], output_col)
    offsets = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    hot_df = lookup_join(numbered, offsets, keys).withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    )
    return (
        hot_keys.other_rows(df)
        .withColumn(output_col, row_number)
        .unionByName(hot_df.drop("_first"))
    )


def collect_sorted(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into an ascending array, for results that require complete lists.

    A hot key's values are sorted into runs in parallel; the final task only concatenates the runs.
    """
    sorted_values = F.sort_array(F.collect_list(value_col)).alias(output_col)
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return df.repartition(key).groupBy(key).agg(sorted_values)
    partitioned = hot_keys.hot_rows(df).repartitionByRange(key, value_col)
    runs = materialize(
        partitioned.select(key, value_col, F.spark_partition_id().alias("_run"))
    )
    merged_runs = F.flatten(
        F.sort_array(F.collect_list(F.struct("_run", output_col)))[output_col]
    ).alias(output_col)
    hot_df = runs.groupBy(key, "_run").agg(sorted_values).groupBy(key).agg(merged_runs)
    return (
        hot_keys.other_rows(df)
        .repartition(key)
        .groupBy(key)
        .agg(sorted_values)
        .unionByName(hot_df)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, top_k: int
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, with their ``rank``.

    Spark applies this limit inside each task before the shuffle (``WindowGroupLimit``), so a hot
    group reaches its window with at most ``top_k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= top_k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank")
