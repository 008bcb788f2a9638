"""File-based streaming sources, and replay of stored feeds for backfills."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.fetches import feed_version
from linkloom.sources import filesystem
from linkloom.sources.dumps import write_line_table
from linkloom.sources.tables import SCHEMAS, read_table, table_path
from linkloom.sources.text import read_lines

REPLAY_BATCHES = 3
_REPLAY_FILE_BYTES = 128 * 1024 * 1024


def stream_feed(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def replay_feed(
    spark: SparkSession,
    site_dir: str,
    table_name: str,
    landing_path: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Range-partition a stored feed by ``received_at`` into ``landing_path`` and stream the files.

    Files from earlier runs are kept so that the job can resume from its checkpoint. Rows received
    since the last run are appended as new files.
    """
    total_bytes = filesystem.get_total_bytes(spark, table_path(site_dir, table_name))
    files_per_batch = max(1, math.ceil(total_bytes / num_batches / _REPLAY_FILE_BYTES))
    feed = read_table(spark, site_dir, table_name)
    high_water_mark = max(
        map(int, filesystem.list_child_names(spark, landing_path)), default=None
    )
    if (version := feed_version(feed)) > (high_water_mark or 0):
        new_rows = (
            feed
            if high_water_mark is None
            else feed.filter(F.unix_micros("received_at") > high_water_mark)
        )
        partitioned = new_rows.repartitionByRange(
            num_batches * files_per_batch, "received_at", feed.columns[0]
        )
        _write_batch_atomically(spark, landing_path, version, partitioned.write.parquet)
    return stream_feed(spark, landing_path, table_name, files_per_batch)


def replay_line_table(
    lines: DataFrame, landing_path: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write any of a line table's files missing from ``landing_path``, then stream that path."""
    spark = lines.sparkSession
    batch_dirs = filesystem.list_child_names(spark, landing_path)
    existing_files = [
        unquote(partition_dir.removeprefix("file_name="))
        for batch_dir in batch_dirs
        for partition_dir in filesystem.list_child_names(
            spark, f"{landing_path}/{batch_dir}"
        )
        if partition_dir.startswith("file_name=")
    ]
    new_lines = lines.filter(~F.col("file_name").isin(existing_files))
    if not batch_dirs or not new_lines.isEmpty():
        _write_batch_atomically(
            spark, landing_path, len(batch_dirs), partial(write_line_table, new_lines)
        )
    num_files = len(read_lines(spark, [landing_path]).inputFiles())
    return stream_text_files(
        spark, landing_path, max(1, math.ceil(num_files / num_batches))
    )


def stream_text_files(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream text files from ``path`` as ``(file_name, line)``.

    Part files in a ``file_name=<name>`` partition are treated as a single file with that name.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        path, recursiveFileLookup=True
    )
    file_path = _percent_decode(F.col("_metadata.file_path"))
    partition_value = F.regexp_extract(file_path, r"/file_name=([^/]+)/[^/]+\z", 1)
    file_name = F.when(partition_value != "", _percent_decode(partition_value))
    file_name = file_name.otherwise(F.substring_index(file_path, "/", -1))
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line"))


def _write_batch_atomically(
    spark: SparkSession, path: str, batch_id: int, write: Callable[[str], None]
) -> None:
    """Write to a staging directory, then rename it into ``path`` so partial output is never read."""
    staging_path = f"{path}-{uuid.uuid4().hex}"
    write(staging_path)
    filesystem.make_folder(spark, path)
    filesystem.move(spark, staging_path, f"{path}/{batch_id}")


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving ``+``, which is literal in paths but not in form data."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
