"""Helpers for iterative DataFrame algorithms.

Checkpointing after every step would write and reshuffle the state each time, while never
checkpointing would let query plans grow without bound. Steps are therefore run in small batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.limits import (
    SHUFFLE_PARTITIONS,
    get_max_group_rows,
    get_shuffle_partitions,
)
from linkloom.plans.lineage import materialize_with_metrics, count_rows
from linkloom.plans.settings import local_settings

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 5

_LOOP_SETTINGS = {
    # AQE would re-optimize the whole batch after each stage, and it hides a checkpoint's output
    # partitioning from the next batch.
    "spark.sql.adaptive.enabled": "false",
    # Let identical steps reuse one generated class instead of each paying for JIT warm-up.
    "spark.sql.codegen.useIdInClassName": "false",
    # These two optimizations target low-cardinality keys. With one group per page they add overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Each batch ends in a checkpoint, so Spark can clean up its shuffle files immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def static_planning(df: DataFrame) -> AbstractContextManager[None]:
    """Disable AQE and size shuffles for ``df`` in queries materialized inside the context.

    Iterative algorithms handle skew themselves and rely on stable partitioning. Other queries,
    streams and loops in the session keep their own settings.
    """
    partition_settings = {SHUFFLE_PARTITIONS: str(_choose_partition_count(df))}
    return local_settings(df.sparkSession, {**_LOOP_SETTINGS, **partition_settings})


def blocks(
    num_steps: int, done: int = 0, size: int = STEPS_PER_CHECKPOINT
) -> Iterator[range]:
    """Split steps ``done + 1`` through ``num_steps`` into batches, one per checkpoint."""
    if num_steps < 1:
        raise ValueError(f"At least one iteration is needed, not {num_steps}.")
    for start in range(done + 1, num_steps + 1, size):
        yield range(start, min(start + size, num_steps + 1))


def iterate_with_checkpoints(
    state: DataFrame, step: Step
) -> Iterator[tuple[DataFrame, int]]:
    """Apply ``step`` indefinitely, yielding the state and ``active`` row count after each batch."""
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            state = step(state)
        state, metrics = materialize_with_metrics(state, active=F.count_if("active"))
        yield state, metrics["active"]


def iterate_until_converged(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until no row is ``active``. It must be a no-op after convergence."""
    return next(
        df for df, num_active in iterate_with_checkpoints(state, step) if not num_active
    ).drop("active")


def _choose_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or as few as one per core for small inputs."""
    spark = df.sparkSession
    max_partitions = get_shuffle_partitions(spark)
    cores = spark.sparkContext.defaultParallelism
    return (
        max_partitions
        if max_partitions <= cores
        else min(
            max_partitions, max(cores, count_rows(df) // get_max_group_rows(spark))
        )
    )
