"""Helpers for running streaming queries with exactly-once micro-batch semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.session import default_settings
from breachlake.sources.lake import META, Lake
from breachlake.sources.versions import VersionedTable

# Without a watermark, state is unbounded. RocksDB keeps it off-heap and checkpoints only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` (e.g. '1 minute'), a job processes the available files and stops."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    lake: Lake,
    name: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and the table version it should write.

    Versions start at 1. After a restart, Spark replays an interrupted batch with the same rows and version,
    and versioned tables skip versions that are already committed.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: process_batch(batch, batch_id + 1)
        )
        .option("checkpointLocation", lake.path(META, f"streams/{name}"))
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def increment_totals(
    totals: VersionedTable, increments: DataFrame, keys: Sequence[str], version: int
) -> None:
    """Add ``increments`` to the previous totals, summing all non-key columns, and write the result as ``version``."""
    combined = totals.read_latest(before=version).unionByName(increments)
    sums = (F.sum(name).alias(name) for name in combined.columns if name not in keys)
    totals.write(combined.groupBy(*keys).agg(*sums), version)
    # Retain the previous version in case this batch is replayed.
    totals.discard(totals.committed(before=version)[:-1])
