"""Skew-aware joins for tables in which one key, such as a portal page, has many of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.limits import (
    SHUFFLE_PARTITIONS,
    get_broadcast_bytes,
    get_max_group_rows,
    get_shuffle_partitions,
)
from linkloom.plans.lineage import (
    materialize,
    materialize_with_metrics,
    get_materialized_size,
    count_rows,
)
from linkloom.plans.settings import local_settings, get_planning_session

SALT_COLUMN = "_slice"
# With all of these enabled, Spark splits the skewed partitions of any join, whatever follows it.
AQE_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)

# Expected sample count for a key at the size limit, which gives an estimation error of about 6%.
_SAMPLED_ROWS_PER_SALT = 256
# More tasks than this per shuffle partition would fragment the next shuffle into tiny blocks.
_MAX_PARTITION_GROWTH = 8
# About a million compressed rows of a few ids each.
_TASK_BYTES = "16m"
_MIN_ROWS_PER_TASK = 2000


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Minimize disk usage for DataFrames materialized in a ``with`` block.

    Spark deletes shuffle files as soon as their result is materialized. Unless disabled in the
    session, AQE also splits skewed joins, so :func:`lookup_join` need not materialize its rows.
    """
    force_skew_join_key = AQE_SKEW_JOIN_SETTINGS[-1]
    return local_settings(
        spark,
        {
            force_skew_join_key: spark.conf.get(force_skew_join_key, "true"),
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        },
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``rows`` rows without spilling."""
    return max(1, math.ceil(rows / max(get_max_group_rows(spark), _MIN_ROWS_PER_TASK)))


def sized_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Size the partitions of DataFrames materialized in a ``with`` block for ``rows`` narrow rows.

    Such rows take many times their compressed size in memory, and Spark never exceeds the session's
    number of partitions. Tasks would otherwise grow with the data until they spill.
    """
    num_tasks = estimate_task_count(spark, rows)
    settings = {
        SHUFFLE_PARTITIONS: str(max(num_tasks, get_shuffle_partitions(spark))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
    }
    return local_settings(spark, settings if num_tasks > 1 else {})


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is materialized and within the broadcast threshold."""
    size = get_materialized_size(table)
    return size is not None and size.bytes <= get_broadcast_bytes(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``table`` is within the broadcast threshold."""
    return F.broadcast(table) if fits_broadcast(table) else table


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], num_groups: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into enough tasks to aggregate ``num_groups`` groups.

    Spark sizes tasks by compressed bytes, a poor predictor of the aggregation hash table's size.
    """
    num_tasks = math.ceil(num_groups / get_max_group_rows(rows.sparkSession))
    if num_tasks <= 1:
        return rows
    return rows.repartition(
        max(num_tasks, get_shuffle_partitions(rows.sparkSession)), *keys
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt values for each."""

    keys: list[str]
    table: DataFrame

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return rows.join(self.table, self.keys, "semi")

    def other_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return rows.join(self.table, self.keys, "anti")

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The hash includes the input partition id so that duplicate rows are spread as well. Unlike
        a random salt, it is deterministic across task retries.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
        # Null keys never match, so their rows can go to any partition.
        has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in self.keys))
        salt = F.when(has_null_key, row_hash).otherwise(
            F.pmod(row_hash, F.coalesce("_slices", F.lit(1)))
        )
        return self._with_slice(rows, salt)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_slice(
            rows, F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
        )

    def _with_slice(self, rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(self.table, self.keys, "left").select(
            *rows.columns, salt.alias(SALT_COLUMN)
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> HotKeys | None:
    """Detect hot keys from a sample of ``rows``. Return None if every key fits in one task.

    This evaluates ``rows``, so anything costlier than a scan should be materialized first.
    """
    max_rows = min(filter(None, [max_rows, get_max_group_rows(rows.sparkSession)]))
    size = get_materialized_size(rows)
    if size is not None and size.rows <= max_rows:
        return None
    samples_per_salt = min(max_rows, _SAMPLED_ROWS_PER_SALT)
    salt_counts = materialize(
        rows.select(*keys)
        .sample(samples_per_salt / max_rows, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / samples_per_salt).alias("_slices"))
        .filter("_slices > 1")
    )
    return (
        HotKeys(list(keys), broadcast_if_small(salt_counts))
        if count_rows(salt_counts)
        else None
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    **columns: Column | str,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    The table is materialized to measure its size. A small table is broadcast, so ``rows`` is not
    shuffled; a large one uses a shuffle join, with the hot keys of ``rows`` split. Either way
    ``rows`` is computed once: if it is not yet materialized, AQE handles the skew or, where that
    is disabled, ``rows`` is materialized before it is sampled and salted.

    Args:
        on: The join keys, or a mapping from key columns of ``rows`` to those of ``table``.
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        columns: Columns to select from the table, by output name. Defaults to all non-key columns.
    """
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}
    join_keys = list(on)
    materialized = materialize(table)
    value_cols = columns or {
        name: name for name in materialized.columns if name not in on.values()
    }
    lookup_df = materialized.select(
        *(_with_alias(column, name) for name, column in {**on, **value_cols}.items())
    )
    if fits_broadcast(materialized):
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys = None
    conf = get_planning_session(rows.sparkSession).conf
    if get_materialized_size(rows) or any(
        conf.get(name) != "true" for name in AQE_SKEW_JOIN_SETTINGS
    ):
        rows = materialize(rows)
        hot_keys = find_hot_keys(rows, join_keys)
    if hot_keys is None:
        return rows.join(lookup_df.hint("merge"), join_keys, how)
    replicated = hot_keys.replicate(lookup_df).hint("merge")
    return (
        hot_keys.scatter(rows)
        .join(replicated, [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def flag_matches(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    output_col: str,
) -> DataFrame:
    """Add a boolean column indicating whether a row's key is among the unique keys of ``table``."""
    flagged = lookup_join(rows, table, on, "left", **{output_col: F.lit(True)})
    return flagged.withColumn(output_col, F.col(output_col).isNotNull())


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    The cost of a key is its number of output rows. A key with too many is salted over a 2D grid,
    where each cell joins one subset of its left rows with one subset of its right rows.
    """
    left = materialize(left)
    right = materialize(right)
    max_pairs = get_max_group_rows(left.sparkSession)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    join_keys = [key]
    if count_rows(left) * count_rows(right) > max_pairs:
        pair_counts, metrics = materialize_with_metrics(
            _count_pairs_per_key(left, right, key),
            total=F.sum("pairs"),
            most=F.max("pairs"),
        )
        target_partitions = int(metrics["total"] or 0) // max_pairs
        planned_partitions = get_shuffle_partitions(
            get_planning_session(left.sparkSession)
        )
        num_partitions = min(
            max(num_partitions, target_partitions),
            max(_MAX_PARTITION_GROWTH * num_partitions, planned_partitions),
        )
        if (metrics["most"] or 0) > max_pairs:
            grids = materialize(_build_salt_grids(pair_counts, key, max_pairs))
            left = _salt_and_replicate(left, grids, "_row", "_column")
            right = _salt_and_replicate(right, grids, "_column", "_row")
            join_keys += ["_row", "_column"]
    # Spark would size partitions by the input, which is a poor predictor of the output size here.
    partitioned = left.repartition(num_partitions, *join_keys)
    return partitioned.join(right.hint("merge"), join_keys).drop("_row", "_column")


def _count_pairs_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return (
        left.selectExpr(key, "1D AS lefts", "0D AS rights")
        .union(right.selectExpr(key, "0D", "1D"))
        .groupBy(key)
        .agg(F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights"))
        .withColumn("pairs", F.col("lefts") * F.col("rights"))
        .filter("pairs > 0")
    )


def _build_salt_grids(pair_counts: DataFrame, key: str, max_pairs: int) -> DataFrame:
    """Size a salt grid for each key above ``max_pairs``, with about that many pairs per cell."""
    return pair_counts.filter(F.col("pairs") > max_pairs).selectExpr(
        key,
        f"ceil(lefts / greatest(sqrt({max_pairs}), {max_pairs} / rights)) AS _rows",
        f"ceil(rights / greatest(sqrt({max_pairs}), {max_pairs} / lefts)) AS _columns",
    )


def _salt_and_replicate(
    rows: DataFrame, grids: DataFrame, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Salt each row along one axis of the grid and replicate it along the other."""
    row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
    return rows.join(broadcast_if_small(grids), grids.columns[0], "left").select(
        *rows.columns,
        F.pmod(row_hash, F.coalesce(f"{salt_axis}s", F.lit(1))).alias(salt_axis),
        F.expr(
            f"explode(sequence(0, coalesce({replica_axis}s, 1) - 1)) AS {replica_axis}"
        ),
    )


def _with_alias(column: Column | str, name: str) -> Column | str:
    if isinstance(column, str):
        return column if column == name else F.col(column).alias(name)
    return column.alias(name)
