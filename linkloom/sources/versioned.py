"""Versioned Parquet tables with idempotent writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.plans.limits import get_table_buckets
from linkloom.plans.lineage import materialize
from linkloom.plans.skew import lookup_join
from linkloom.sources import filesystem
from linkloom.sources.tables import empty_frame

_VERSION_FOLDER_PATTERN = re.compile(
    r"v(\d+)-(changes|snapshot)-[0-9a-f]+(?:-(\d+)buckets)?"
)


class _VersionFolder(NamedTuple):
    version: int
    is_snapshot: bool
    buckets: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one Parquet folder per version: a full snapshot or a change set.

    A version is committed once its folder has a ``_SUCCESS`` marker. Rewriting a committed version
    is a no-op and partial writes are ignored, so jobs are safe to rerun. Files are never
    overwritten or deleted; folders older than the latest snapshot are no longer read and can be
    expired by the storage layer's retention policy.

    Attributes:
        schema: The table schema as a DDL string.
        key: The merge key columns. Without a key, changes are appended.
        partition_by: Columns to partition each version by.
        bucket_by: A column to hash-bucket snapshots by, so that :meth:`read_matching` can prune
            buckets that cannot contain a match.
        compact_after: How many change sets may accumulate before compaction into a snapshot;
            None disables compaction, for append-only logs.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    compact_after: int | None = 16

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((folder.version for folder in self._live_folders()), None)

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        if not self.has(version):
            self._write(version, "snapshot", df)

    def merge(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows whose key appears in ``df`` or ``cleared``.

        Only the changes are written, so the cost scales with their size rather than the table's.
        """
        if self.has(version):
            return
        if cleared is not None:
            tombstones = cleared.select(*self.key, F.lit(True).alias("_cleared"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write(version, "changes", df)
        if self.compact_after and len(list(self._live_folders())) > self.compact_after:
            self._write(version, "snapshot", self.read())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        folders = list(self._live_folders(version))
        if len(folders) <= 1 or not self.key:
            return self._present(self._scan(folders))
        changes = self._scan_by_version(
            [folder for folder in folders if not folder.is_snapshot]
        )
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("_version").alias("_last")
        )
        df = lookup_join(
            self._scan_by_version(folders), latest_versions, self.key, "left"
        )
        return self._present(df.filter("_last IS NULL OR _last = _version"))

    def read_matching(self, version: int, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows as of ``version`` that match ``lookup_keys`` on the key columns it contains.

        A table without a key is matched on ``bucket_by``. Versions are reconciled after filtering,
        so a small batch never shuffles a large table.
        """
        lookup_keys, folders = materialize(lookup_keys), list(
            self._live_folders(version)
        )
        stored = self._scan_by_version(
            [folder for folder in folders if not folder.buckets]
        )
        for folder in (folder for folder in folders if folder.buckets):
            (bucket_ids,) = lookup_keys.agg(
                F.collect_set(self._bucket(folder.buckets))
            ).first()
            pruned_scan = self._scan_by_version([folder]).filter(
                F.col("_bucket").isin(bucket_ids)
            )
            stored = stored.unionByName(pruned_scan)
        join_keys = [
            name for name in self.key or [self.bucket_by] if name in lookup_keys.columns
        ]
        df = lookup_join(stored, lookup_keys, join_keys, "semi")
        if self.key and len(folders) > 1:
            max_version = F.max("_version").over(Window.partitionBy(*self.key))
            df = df.withColumn("_last", max_version).filter("_last = _version")
        return self._present(df)

    def _live_folders(self, version: int | None = None) -> Iterator[_VersionFolder]:
        """Yield the committed folders from ``version`` back to the last snapshot, newest first."""
        folders = []
        for name in filesystem.list_child_names(self.spark, self.path):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                folder_version, kind, num_buckets = match.groups("0")
                path = f"{self.path}/{name}"
                folders.append(
                    _VersionFolder(
                        int(folder_version), kind == "snapshot", int(num_buckets), path
                    )
                )
        for folder in sorted(folders, reverse=True):
            if version is not None and folder.version > version:
                continue
            if filesystem.is_complete(self.spark, folder.path):
                yield folder
                if folder.is_snapshot:
                    return
                version = folder.version - 1

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(num_buckets))

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        schema = f"{self.schema}, _cleared boolean, _bucket long"
        if not folders:
            return empty_frame(self.spark, schema)
        # Spark's partition discovery supports only one root path per read.
        path_groups = [[folder.path] for folder in folders if folder.buckets]
        path_groups.append([folder.path for folder in folders if not folder.buckets])
        scans = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in path_groups
            if paths
        ]
        return reduce(DataFrame.unionByName, scans)

    def _scan_by_version(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        if not folders:
            return self._scan([]).withColumn("_version", F.lit(0))
        scans = [
            self._scan([folder]).withColumn("_version", F.lit(folder.version))
            for folder in folders
        ]
        return reduce(DataFrame.unionByName, scans)

    def _present(self, df: DataFrame) -> DataFrame:
        """Drop tombstones and internal columns."""
        return df.filter("_cleared IS NULL").select(
            *StructType.fromDDL(self.schema).names
        )

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        output_path = f"{self.path}/v{version:012d}-{kind}-{uuid.uuid4().hex}"
        partition_columns = list(self.partition_by)
        if self.bucket_by and kind == "snapshot":
            num_buckets = get_table_buckets(self.spark)
            partition_columns = ["_bucket"]
            output_path += f"-{num_buckets}buckets"
            # Rebalancing splits a skewed bucket across several tasks.
            df = df.withColumn("_bucket", self._bucket(num_buckets)).hint(
                "rebalance", "_bucket"
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_columns).parquet(output_path)
