"""Tuning settings that control query plan selection. They do not affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.linkloom.broadcastBytes"
GROUP_ROWS = "spark.linkloom.groupRows"
TABLE_BUCKETS = "spark.linkloom.tableBuckets"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS, "1000000"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of bucket directories for tables used in streaming key lookups."""
    return int(spark.conf.get(TABLE_BUCKETS, None) or get_shuffle_partitions(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before Spark coalesces them."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
