"""Streaming ingestion of CSV deliveries into Bronze, loading each distinct file exactly once."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count
from pyspark.sql.types import StructType

from breachlake.datasets import DELIVERIES, EXTRACTS, Dataset
from breachlake.operators.frames import create_literal_table
from breachlake.operators.joins import broadcast_if_small
from breachlake.plans.bronze.ingest import delivered_rows, undeclared_rows
from breachlake.plans.bronze.load_records import UNDECLARED
from breachlake.session import cached, run_in_parallel
from breachlake.sources import deliveries
from breachlake.sources.lake import BRONZE, META, Lake
from breachlake.sources.tables import stream_table
from breachlake.sources.versions import STORED, KeyedTable, VersionedTable
from breachlake.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# One row per dataset and content hash: the file that was loaded, its load statistics and its delivery count.
LEDGER = Dataset(
    "delivery_ledger",
    {
        "content": "string",
        "dataset": "string",
        "file_id": "bigint",
        "file_name": "string",
        "file_hash_sha256": "string",
        "file_size_bytes": "bigint",
        "num_rows": "bigint",
        "rejected_rows": "bigint",
        "deliveries": "bigint",
    },
)

# Bronze subdirectory for append-only streaming tables, separate from the tables that each full load overwrites.
STREAMED = "streamed"


def stream_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append the records of each new file to Bronze, and return per-dataset statistics on loaded and skipped files."""
    lake = Lake(spark, output_dir)
    ledger = delivery_ledger(lake)
    files = deliveries.with_fingerprint(
        stream_table(spark, source_dir, DELIVERIES, pace.files_per_batch)
    )
    run_stream(files, lake, "bronze_ingest", pace, partial(_load_batch, lake, ledger))
    files_seen = F.sum("deliveries")
    files_loaded = count("*")
    return (
        ledger.read()
        .groupBy("dataset")
        .agg(
            files_seen.alias("files_seen"),
            files_loaded.alias("files_loaded"),
            (files_seen - files_loaded).alias("files_skipped"),
            F.sum("num_rows").alias("num_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
            F.sum("file_size_bytes").alias("bytes_loaded"),
        )
    )


def delivery_ledger(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake.spark,
        lake.path(META, LEDGER.name),
        StructType.fromDDL(LEDGER.schema),
        "content",
    )


def read_streamed_bronze(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a dataset's Bronze rows from all committed micro-batches. The result can be used to build Silver."""
    empty_files = deliveries.parse_deliveries(
        deliveries.with_fingerprint(
            create_literal_table(lake.spark, [], DELIVERIES.schema)
        )
    )
    table = _open_streamed_table(
        lake,
        dataset.name,
        delivered_rows(empty_files, dataset, datetime.now(UTC)).schema,
    )
    return table.read_numbered(table.committed())


def _open_streamed_table(lake: Lake, name: str, schema: StructType) -> VersionedTable:
    return VersionedTable(lake.spark, lake.path(BRONZE, f"{STREAMED}/{name}"), schema)


def _load_batch(lake: Lake, ledger: KeyedTable, files: DataFrame, version: int) -> None:
    """Load a micro-batch, deduplicating by fingerprint so that only the text of new files is shuffled or parsed."""
    content_key = concat_ws("/", "dataset", "file_hash_sha256").alias("content")
    delivery_counts = files.groupBy(content_key).agg(
        deliveries.earliest_file_id().alias("file_id"), count("*").alias("deliveries")
    )
    with cached(delivery_counts) as batch_counts:
        joined = ledger.with_stored(batch_counts, version)
        previous_count = col(STORED)["deliveries"]
        updated_entry = (
            col(STORED)
            .withField("deliveries", previous_count + col("deliveries"))
            .alias(STORED)
        )
        duplicates = (
            joined.where(previous_count.isNotNull())
            .select(updated_entry)
            .select(f"{STORED}.*")
        )
        new_entries = broadcast_if_small(
            joined.where(previous_count.isNull()).drop(STORED)
        )
        new_files = deliveries.repartition_for_parsing(
            files.join(new_entries, "file_id"), files.rdd.getNumPartitions()
        )
        with cached(deliveries.parse_deliveries(new_files)) as parsed_files:
            _append_rows(lake, parsed_files, version)
            ledger.upsert(
                parsed_files.select(*LEDGER.columns).unionByName(
                    duplicates.select(*LEDGER.columns)
                ),
                version,
            )


def _append_rows(lake: Lake, files: DataFrame, version: int) -> None:
    loaded_at = datetime.now(UTC)

    def append(name: str, df: DataFrame) -> None:
        _open_streamed_table(lake, name, df.schema).write(df, version)

    tables = {
        dataset.name: delivered_rows(files, dataset, loaded_at) for dataset in EXTRACTS
    }
    tables[UNDECLARED] = undeclared_rows(files, loaded_at)
    run_in_parallel(
        lake.spark, *(partial(append, name, df) for name, df in tables.items())
    )
