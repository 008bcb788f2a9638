"""Read and write crawl dumps: link files (``src: dst dst ...``) and title files (one per line).

The two are related only by line number: a page's ID is the position of its title. A dump can
also be stored as a *line table* with columns ``(file_name, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import link_lines
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import lookup_join
from linkloom.sources.text import (
    BYTE_ORDER_MARK,
    Paths,
    read_lines,
    read_numbered_lines,
    write_lines,
)


def read_adjacency(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read link files as ``(src, dsts)``. A malformed line fails the job with an error quoting it."""
    line = F.col("value")
    error_message = F.concat(F.lit("Malformed link line: '"), line, F.lit("'"))
    validated_line = F.when(link_lines.is_well_formed(line), line).otherwise(
        F.raise_error(error_message)
    )
    return _parse_ids(read_lines(spark, paths).select(validated_line.alias("line")))


def read_titles(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read title files verbatim as ``(page_id, title)``. Blank lines are also assigned an ID."""
    return read_numbered_lines(spark, paths).toDF("page_id", "title")


def filter_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose ``line`` is a valid link line."""
    return lines.filter(link_lines.is_well_formed(F.col("line")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed link lines, each with its first invalid ``token`` and a ``reason``."""
    line = F.col("line")
    return (
        lines.filter(~link_lines.is_well_formed(line))
        .withColumn("token", link_lines.first_invalid_token(line))
        .withColumn("reason", link_lines.classify_parse_error(line, F.col("token")))
    )


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``src`` and ``dsts``, dropping malformed lines. Supports streaming."""
    return _parse_ids(filter_well_formed_lines(lines))


def number_title_lines(lines: DataFrame) -> DataFrame:
    """Convert a line table of titles to ``(page_id, title)``."""
    numbered = number_rows(lines, ["file_name", "line_no"], "page_id")
    return numbered.select("page_id", F.col("line").alias("title"))


def write_line_table(lines: DataFrame, path: str) -> None:
    """Write a line table back to its original text format.

    Each file becomes a ``file_name=...`` partition of ordered part files, so large files are
    written in parallel. The readers in this module accept such a directory in place of the file.
    """
    line, is_first_line = F.col("line"), False
    if not lines.filter(line.startswith(BYTE_ORDER_MARK)).isEmpty():
        first_lines = lines.groupBy("file_name").agg(
            F.min("line_no").alias("first_line_no")
        )
        lines = lookup_join(lines, first_lines, "file_name")
        is_first_line = F.expr("line_no = first_line_no")
    write_lines(lines, line, path, ["line_no"], ["file_name"], is_first_line)


def _parse_ids(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    id_columns = {
        "src": link_lines.source_id(line),
        "dsts": link_lines.parse_target_ids(line),
    }
    return lines.withColumns(id_columns).drop("line")
