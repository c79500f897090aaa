"""Sequential reads of arbitrarily large files on executors, using the session's configured file systems.

Spark's text source reads line by line, so no task holds a whole file in memory. It strips a leading byte-order mark
(BOM) and a trailing line feed; whether each was present is inferred from the file size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from breachlake.session import clone_session, distribute_library

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Prevent Spark from splitting a file or packing multiple files into one partition.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class FileScan:
    """A single-pass file scan. ``chunks`` yields the file's bytes, excluding any leading BOM and trailing line feed."""

    def __init__(self, batches: Iterator[pa.RecordBatch], first: pa.RecordBatch):
        self.path = first["file_path"][0].as_py()
        self.size = first["file_size"][0].as_py()
        self.chunks = chain(
            [_join_lines(first)], (b"\n" + _join_lines(batch) for batch in batches)
        )


class FileHash:
    """Computes the SHA-256 of a scanned file. Other consumers of the scan must read from this object's ``chunks``."""

    def __init__(self, scan: FileScan):
        self._scan, self._unseen = scan, scan.size
        self._plain = hashlib.sha256()
        self._marked = hashlib.sha256(_BYTE_ORDER_MARK)
        self.chunks = map(self._take_in, scan.chunks)

    def finish(self) -> str:
        for _ in self.chunks:
            pass
        bom_count, line_feed_count = divmod(self._unseen, len(_BYTE_ORDER_MARK))
        if bom_count not in (0, 1) or line_feed_count > 1:
            raise ValueError(
                f"{self._scan.path} is compressed, or has changed while it was read."
            )
        digest = self._marked if bom_count else self._plain
        digest.update(b"\n" * line_feed_count)
        return digest.hexdigest()

    def _take_in(self, chunk: bytes) -> bytes:
        self._plain.update(chunk)
        self._marked.update(chunk)
        self._unseen -= len(chunk)
        return chunk


def scan_files(
    spark: SparkSession,
    path: str,
    process_file: Callable[[FileScan], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``process_file`` to each file under ``path`` that has at least one line, using one task per file."""
    distribute_library(spark)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from process_file(FileScan(batches, first_batch))

    lines = clone_session(spark, _ONE_FILE_PER_TASK).read.text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    lines_with_metadata = lines.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )
    return lines_with_metadata.mapInArrow(scan_partition, schema)


def _join_lines(batch: pa.RecordBatch) -> bytes:
    return b"\n".join(batch["value"].to_numpy(zero_copy_only=False))
