"""Schemas and I/O helpers for a site's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "page_titles": "page_id long, title string",
    "page_links": "src long, dst long",
    "link_lines": "file_name string, line_no long, line string",
    "title_lines": "file_name string, line_no long, line string",
    "page_fetches": (
        "fetch_id long, page_id long, fetched_at timestamp, received_at timestamp,"
        " removed boolean, title string, dsts array<long>"
    ),
    "search_terms": "term_id long, term string",
    "search_requests": (
        "request_id long, term string, requested_at timestamp, received_at timestamp"
    ),
    "relevance_grades": "term_id long, page_id long, grade int",
    "page_labels": "page_id long, topic string, is_spam boolean",
}


def table_path(site_dir: str, table_name: str) -> str:
    """Return the path of a table in a site's directory."""
    return f"{site_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, site_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(site_dir, table_name)
    )


def read_graph(spark: SparkSession, site_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the pages and edges of the stored crawl."""
    return read_table(spark, site_dir, "page_titles"), read_table(
        spark, site_dir, "page_links"
    )


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)
