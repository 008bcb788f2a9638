"""Incremental updates to count tables from per-batch deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize
from linkloom.sources.versioned import VersionedTable


def apply_count_deltas(
    table: VersionedTable, version: int, deltas: DataFrame
) -> DataFrame:
    """Add signed ``deltas`` to the table's counts, deleting keys whose counts all reach 0.

    Returns the keys that were inserted (``sign`` 1) or deleted (``sign`` -1).
    """
    count_columns = [name for name in deltas.columns if name not in table.key]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    is_zero = F.expr(" AND ".join(f"{name} = 0" for name in count_columns))
    net_deltas = materialize(sum_by_key(deltas).filter(~is_zero))
    old_counts = table.read_matching(version - 1, net_deltas)
    new_counts = materialize(sum_by_key(old_counts.unionByName(net_deltas)))
    table.merge(
        version, new_counts.filter(~is_zero), cleared=new_counts.filter(is_zero)
    )
    inserted_keys = new_counts.join(old_counts, list(table.key), "anti").selectExpr(
        *table.key, "1L AS sign"
    )
    return inserted_keys.union(new_counts.filter(is_zero).selectExpr(*table.key, "-1L"))
