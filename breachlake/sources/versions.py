"""Versioned Parquet tables for incremental writes, such as merges or streaming micro-batches."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, struct
from pyspark.sql.types import StructType

from breachlake.operators.dedup import keep_first_per_key
from breachlake.operators.joins import broadcast_if_small
from breachlake.sources.clustered import (
    BUCKET_COLUMN,
    prune_to_batch,
    with_bucket_field,
    write_clustered,
)
from breachlake.sources.files import (
    ManagedFiles,
    list_dir,
    exists,
    read_text,
    write_text,
)

# A keyed table compacts its changes once this many change sets have accumulated since the last snapshot.
CHANGES_PER_SNAPSHOT = 100

STORED = "stored"


class VersionedTable:
    """A table of ``version=<n>`` partitions, each visible only once its commit marker exists.

    Writes are atomic and idempotent: an interrupted write is never visible, and a retry creates no duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._cluster_by = cluster_by
        self._own = ManagedFiles(spark)

    def committed(self, before: float = math.inf) -> list[int]:
        versions = (
            int(name)
            for name in list_dir(self.spark, f"{self.path}/_commits")
            if name.isdigit()
        )
        return sorted(version for version in versions if version < before)

    def write(self, df: DataFrame, version: int, note: str = "") -> None:
        """Write and commit a version, unless it is already committed."""
        if exists(self.spark, self._marker(version)):
            return
        self._own.claim(self._marker(version), self._folder(version))
        if self._cluster_by:
            write_clustered(
                df.select(*self.schema.names), self._cluster_by, self._folder(version)
            )
        else:
            df.select(*self.schema.names).write.parquet(
                self._folder(version), mode="overwrite"
            )
        write_text(self.spark, self._marker(version), note)

    def note(self, version: int) -> str:
        return read_text(self.spark, self._marker(version))

    def discard(self, versions: Iterable[int]) -> None:
        """Delete the given versions if this instance wrote them. Versions from earlier runs are retained."""
        for version in versions:
            self._own.remove(self._marker(version), self._folder(version))

    def read_latest(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed version, for tables where each version is a full snapshot."""
        return self.read_numbered(self.committed(before)[-1:]).drop("version")

    def read_numbered(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        schema = with_bucket_field(self.schema) if self._cluster_by else self.schema
        if not versions:
            return (
                self.spark.createDataFrame([], schema)
                .limit(0)
                .withColumn("version", lit(0))
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _marker(self, version: int) -> str:
        return f"{self.path}/_commits/{version}"


class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    Each batch writes only its changes and reads only the row groups containing its keys. Changes are periodically
    compacted into a snapshot. An earlier snapshot is merged in only if it is no larger than the data being compacted,
    so a small batch never triggers a rewrite of a large table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.key = key
        self.snapshots = VersionedTable(spark, f"{path}/snapshots", schema, key)
        self.changes = VersionedTable(spark, f"{path}/changes", schema, key)

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the table already has a snapshot."""
        if not self.snapshots.committed():
            self.snapshots.write(df, 0)

    def next_version(self) -> int:
        return max([0, *self.snapshots.committed(), *self.changes.committed()]) + 1

    def read(self) -> DataFrame:
        """Read the current rows. The base snapshot is not shuffled as long as the changed keys can be broadcast."""
        snapshots, changes = self._current_versions(math.inf)
        base = self.snapshots.read_numbered(snapshots[:1])
        updates = self._history(snapshots[1:], changes)
        num_later_versions = len(snapshots[1:] + changes)
        if snapshots and num_later_versions:
            base = base.join(
                broadcast_if_small(updates.select(self.key)), self.key, "left_anti"
            )
        return (
            (self._latest(updates) if num_later_versions > 1 else updates)
            .unionByName(base)
            .drop("version", BUCKET_COLUMN)
        )

    def with_stored(self, df: DataFrame, version: int) -> DataFrame:
        """Add a ``stored`` struct holding each key's latest row before ``version``, or null for a new key.

        ``df`` must have one row per key, and should be cached or materialized.
        """
        snapshots, changes = self._current_versions(version)
        history = self._history(snapshots, changes)
        history = (
            prune_to_batch(df, history, self.key)
            if snapshots or changes
            else history.drop(BUCKET_COLUMN)
        )
        current = self._latest(history) if len(snapshots + changes) > 1 else history
        return df.join(
            current.select(self.key, struct("*").alias(STORED)), self.key, "left"
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have at most one row per key, and delete versions no longer needed for retries."""
        self.changes.write(df, version)
        for table, required_versions in zip(
            (self.snapshots, self.changes), self._current_versions(version)
        ):
            table.discard(set(table.committed(version)) - set(required_versions))
        snapshots, changes = self._current_versions(math.inf)
        if len(changes) >= CHANGES_PER_SNAPSHOT:
            self._fold(snapshots, changes)

    def _fold(self, snapshots: list[int], changes: list[int]) -> None:
        """Compact the changes into a new snapshot whose commit note lists the earlier snapshots it depends on."""
        total_rows = self.changes.read_numbered(changes).count()
        merged_snapshots = []
        while (
            snapshots
            and (snapshot_rows := self.snapshots.read_numbered(snapshots[-1:]).count())
            <= total_rows
        ):
            merged_snapshots.append(snapshots.pop())
            total_rows += snapshot_rows
        self.snapshots.write(
            self._latest(self._history(merged_snapshots, changes)),
            changes[-1],
            json.dumps(snapshots),
        )

    def _history(self, snapshots: Sequence[int], changes: Sequence[int]) -> DataFrame:
        return self.snapshots.read_numbered(snapshots).unionByName(
            self.changes.read_numbered(changes)
        )

    def _latest(self, history: DataFrame) -> DataFrame:
        return keep_first_per_key(history, [self.key], desc("version"))

    def _current_versions(self, before: float) -> tuple[list[int], list[int]]:
        snapshots = self.snapshots.committed(before)
        # If the commit note is empty, e.g. after an interrupted write, reading all earlier snapshots gives the same rows.
        if len(snapshots) > 1 and (note := self.snapshots.note(snapshots[-1])):
            snapshots = [*json.loads(note), snapshots[-1]]
        return snapshots, [
            version
            for version in self.changes.committed(before)
            if version > max(snapshots, default=0)
        ]
