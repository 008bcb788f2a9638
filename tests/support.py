"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import random
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.limits import BROADCAST_BYTES, GROUP_ROWS
from linkloom.plans.skew import AQE_SKEW_JOIN_SETTINGS
from linkloom.sources.tables import SCHEMAS, table_path

# Force small inputs to use the plans for large inputs: disable broadcasts and salt hot keys.
TIGHT_LIMITS = {
    BROADCAST_BYTES: "0",
    GROUP_ROWS: "8",
    AQE_SKEW_JOIN_SETTINGS[-1]: "false",
}


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def edges_of(spark, rows):
    return make_df(spark, rows, "page_links")


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_titles")


def make_ids_df(spark, ids):
    return make_df(spark, [(page,) for page in ids], "page_id long")


def collect_sorted_rows(df):
    """Collect all rows as sorted tuples, with nulls first."""
    return sort_rows(df.collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_by_page(df, column):
    return {row.page_id: row[column] for row in df.collect()}


def read_part_lines(folder):
    """Read the lines of a folder's part files in filename order."""
    text = "".join(
        part.read_text("utf-8") for part in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def get_file_mtimes(folder):
    """Map each file under ``folder`` to its mtime, for asserting that no files changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def random_edges(seed, pages=40, links=90):
    """Generate the edges of a sparse random graph.

    Includes a high in-degree page, duplicate edges, self-links, empty adjacency lists, and
    negative, zero and positive IDs.
    """
    rng = random.Random(seed)
    ids = range(-5, pages - 5)
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(links)]
    edges += [(page, 3) for page in rng.sample(ids, pages // 3)]
    return edges + edges[:5] + [(1, 1), (2, None), (1000, None)]


@contextmanager
def settings(spark, values):
    """Override Spark session settings within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_metrics(spark, folder):
    """Capture the task metrics of a ``with`` block from Spark's event log.

    The yielded list is populated only after the block exits.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def shuffled_bytes(metrics):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in metrics
    )


def shuffled_records(metrics):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
    )


def make_uniform_graph(spark, pages, links):
    """Create DataFrames of synthetic page titles and uniformly distributed links."""
    endpoint_exprs = (
        f"pmod(xxhash64(id, '{column}'), {pages}) AS {column}"
        for column in ("src", "dst")
    )
    titles_df = spark.range(pages).selectExpr(
        "id AS page_id", "concat('Page ', id) AS title"
    )
    return titles_df, spark.range(links).selectExpr(*endpoint_exprs)


def connect_duckdb(site):
    """Open an in-process DuckDB connection with the site's tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{table_path(site, table_name)}'"
        )
    return connection


def query_duckdb(site, sql):
    return connect_duckdb(site).sql(sql).fetchall()


def assert_matches_sql(result, sql, site):
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query.

    Row order is ignored. Floating-point columns use a relative tolerance of 1e-9.
    """
    connection = connect_duckdb(site)
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    order_by = ", ".join(f'"{name}"' for name in exact_cols + float_cols)
    actual, expected = (
        connection.from_arrow(table).order(order_by).to_arrow_table()
        for table in (actual, expected)
    )
    assert actual.schema.types == expected.schema.types
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-15
        )


def scanned_files(df) -> set[str]:
    """Return the files that Spark would scan after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return {
        file.filePath().toString()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
        for partition in leaf.inputRDD().partitions()
        for file in partition.files()
    }
