"""Streaming ingestion of link files into an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.operators.graph import to_edges
from linkloom.sources.dumps import malformed_lines, parse_link_lines
from linkloom.streaming.runner import RunningJob, start


def ingest_link_files(
    lines: DataFrame, path: str, interval: str | None = None
) -> RunningJob:
    """Parse a ``(file_name, line)`` stream into ``edges``, routing malformed lines to ``quarantine``.

    The commit log of Spark's file sink ensures that each line is ingested exactly once.
    """
    edges = to_edges(parse_link_lines(lines))
    queries = [
        start(
            df.writeStream.format("parquet").option("path", f"{path}/{table_name}"),
            f"{path}/checkpoint/{table_name}",
            interval,
        )
        for table_name, df in (("edges", edges), ("quarantine", malformed_lines(lines)))
    ]
    reader = lines.sparkSession.read.schema(edges.schema)
    return RunningJob(queries, lambda: reader.parquet(f"{path}/edges"))
