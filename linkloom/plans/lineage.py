"""Reliable checkpointing with size metrics.

Checkpoints are written to the shared ``spark.checkpoint.dir``, so an executor failure loses at
most the work since the last checkpoint. Sizes are observed in the same pass that writes the rows,
and are later used to decide whether a table can be broadcast.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from linkloom.plans.limits import get_max_group_rows
from linkloom.plans.settings import bind_to_session, bind_to_planning_session

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
WORK_DIR_SETTING = "spark.linkloom.workDir"
_ROW_OVERHEAD_BYTES = 16
_MAX_ESTIMATE_DIGITS = 300


class CheckpointSize(NamedTuple):
    """Row count and approximate in-memory size of a checkpoint."""

    rows: int
    bytes: int


_checkpoint_sizes: WeakKeyDictionary[DataFrame, CheckpointSize] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``WORK_DIR_SETTING``, or the checkpoint directory if unset."""
    configured_dir = spark.conf.get(WORK_DIR_SETTING, None) or spark.conf.get(
        CHECKPOINT_DIR_SETTING, None
    )
    parent_dir = configured_dir or get_checkpoint_dir(spark)
    return f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage, unless it is already materialized."""
    return frame if frame in _checkpoint_sizes else materialize_with_metrics(frame)[0]


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and evaluate aggregates over all its rows in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    size_exprs = [
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    ]
    observation = Observation()
    checkpoint_df = (
        bind_to_planning_session(frame)
        .observe(
            observation,
            F.expr("count(1) AS _rows"),
            F.expr(f"sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}) AS _bytes"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .checkpoint()
    )
    checkpoint_df = _reset_oversized_estimate(
        bind_to_session(checkpoint_df, frame.sparkSession)
    )
    metrics = dict(observation.get)
    _checkpoint_sizes[checkpoint_df] = CheckpointSize(
        metrics.pop("_rows"), metrics.pop("_bytes") or 0
    )
    return checkpoint_df, metrics


@contextmanager
def held_in_memory(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``frame`` and cache it on the executors until the context exits.

    ``DataFrame.persist`` would only apply to a plan's first reference to a partitioned checkpoint,
    so the underlying RDD is persisted instead. Lost cache blocks are reloaded from the checkpoint.
    """
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    checkpoint_df = bind_to_session(bind_to_planning_session(frame).checkpoint(), spark)
    rdd = checkpoint_df._jdf.logicalPlan().rdd()
    rdd.persist(spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK())
    try:
        yield checkpoint_df
    finally:
        rdd.unpersist(False)


def project(frame: DataFrame, *columns: Column | str) -> DataFrame:
    """Select existing or derived numeric columns, preserving the input's materialized status."""
    projected_df = frame.select(*columns)
    if size := _checkpoint_sizes.get(frame):
        num_added = max(len(projected_df.columns) - len(frame.columns), 0)
        _checkpoint_sizes[projected_df] = CheckpointSize(
            size.rows, size.bytes + 8 * num_added * size.rows
        )
    return projected_df


def materialize_and_coalesce(
    frame: DataFrame, least_tasks: int | None = None
) -> DataFrame:
    """Materialize ``frame`` and coalesce it to a partition count based on its row count.

    A checkpoint keeps the partitions of the stage that wrote it, however few rows remain, and each
    one adds a task to every later scan. The lower bound ``least_tasks`` defaults to one per core.
    """
    checkpoint_df = materialize(frame)
    spark = frame.sparkSession
    num_partitions = math.ceil(count_rows(checkpoint_df) / get_max_group_rows(spark))
    coalesced_df = checkpoint_df.coalesce(
        max(num_partitions, least_tasks or spark.sparkContext.defaultParallelism)
    )
    _checkpoint_sizes[coalesced_df] = _checkpoint_sizes[checkpoint_df]
    return coalesced_df


def get_materialized_size(frame: DataFrame) -> CheckpointSize | None:
    """Return the recorded size of ``frame``, or None if it is not materialized."""
    return _checkpoint_sizes.get(frame)


def count_rows(frame: DataFrame) -> int:
    """Return the row count, without triggering a Spark job if ``frame`` is materialized."""
    size = get_materialized_size(frame)
    return frame.count() if size is None else size.rows


def _reset_oversized_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate once its exponent exceeds ``_MAX_ESTIMATE_DIGITS``.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    Iterative self-joins double the digit count each time, until the optimizer spends hours on
    arithmetic. Wrapping the same RDD in a new DataFrame on the JVM side resets the statistics.
    """
    spark = checkpoint_df.sparkSession
    jdf = checkpoint_df._jdf
    exponent = re.search(
        r"E\+(\d+)", jdf.queryExecution().analyzed().stats().toString()
    )
    if exponent is None or int(exponent[1]) <= _MAX_ESTIMATE_DIGITS:
        return checkpoint_df
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * greatest(size({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _byte_size_sql(f"cast({expr} AS string)", StringType())
    return "8"
