"""Helpers for running this package's code in Spark tasks and staging intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.llm.arrays import as_list
from linkloom.plans.lineage import new_work_dir
from linkloom.plans.settings import bind_to_planning_session
from linkloom.plans.tasks import Batches, Columns, map_batches

BATCH_BYTES = 2 << 20


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches containing about ``batch_bytes`` bytes of ``text`` each."""
    return map_batches(
        df,
        lambda batches: map(func, split_batches_by_bytes(batches, batch_bytes)),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map rows with ``func``, which takes a row's values and yields zero or more rows."""
    output_cols = StructType.fromDDL(schema).names

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1)
            )
            for start in range(0, batch.num_rows, rows_per_slice):
                values = map(as_list, batch.slice(start, rows_per_slice).columns)
                if results := [result for row in zip(*values) for result in func(*row)]:
                    yield dict(zip(output_cols, zip(*results)))

    return map_batches(df, process_batches, schema)


def split_batches_by_bytes(
    batches: Batches, batch_bytes: int = BATCH_BYTES, column: str = "text"
) -> Batches:
    """Split batches to at most ``batch_bytes`` bytes in ``column``, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_run_ranges(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // batch_bytes
        ):
            yield batch.slice(start, end - start)


def iter_run_ranges(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` ranges of consecutive equal ``labels``."""
    boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(labels)] if len(labels) else [])


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return documents.select(F.col("doc_id").cast("long"), text, *extra_cols)


def join_to_documents(
    documents: DataFrame, digest: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join documents to ``results`` on a null-safe key of ``doc_id`` and ``digest``.

    All document columns are nested in the ``row`` struct to avoid column name collisions.
    """
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    )
    keyed_docs = documents.select(join_key.alias("key"), F.struct("*").alias("row"))
    keyed_results = results.withColumn("key", F.struct("doc_id", "digest")).drop(
        "doc_id", "digest"
    )
    return keyed_docs.join(keyed_results, "key", how)


def stage_to_storage(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared work directory as Parquet and read it back.

    Unlike a checkpoint, the output is columnar, so downstream steps benefit from column pruning.
    """
    path = new_work_dir(df.sparkSession, label)
    bind_to_planning_session(df).write.options(**options).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
