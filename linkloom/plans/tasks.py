"""Helpers for running the library's array code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.lineage import new_work_dir
from linkloom.sources.filesystem import write_bytes

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors via a zip archive in the shared directory."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_work_dir(spark, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to array or list."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        reuse_freed_memory()
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def reuse_freed_memory() -> None:
    """Make the allocator reuse freed memory across batches to avoid page faults.

    glibc returns freed arrays to the OS unless a larger one, of up to 32 MB, has already raised
    its mmap threshold.
    """
    np.empty(31 << 20, np.uint8)
