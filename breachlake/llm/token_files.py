"""Read and write compact binary token files, with ids ranked by frequency and encoded in one to four bytes each.

The encoding is Stream VByte (Lemire, Kurz and Rupp, 2018). A control byte holds the byte widths of four values.
Control bytes are stored separately from the values, so a table lookup can decode a whole block at once.

A corpus is a directory containing:

- ``shards/``: files that hold the documents in ascending order of ``doc_id``, as a sequence of blocks;
- ``index/``: a Parquet table with each shard's ``file``, ``documents``, ``tokens`` and ``start``;
- ``manifest.json``: the rank-to-id mapping. It is written last and acts as the completion marker.

The block layout (little-endian) is: the header; document ids (int64); a null flag per document id (uint8); a token
count per document (uint32); the control bytes; the value bytes; and a line feed.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from struct import Struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from breachlake.llm.arrays import RaggedArray, as_numpy, lengths_to_offsets
from breachlake.llm.tasks import select_id_and_text, prepare_workers, split_text_batches
from breachlake.llm.vocabularies import TOKEN_ID_DTYPE, load_vocabulary
from breachlake.operators.joins import broadcast_if_small
from breachlake.operators.ranks import with_running_totals
from breachlake.session import materialize, get_parallelism, scratch_scope
from breachlake.sources.files import read_text, read_binary_files, write_text

# Oversized shards roll over into additional files, because readers load a whole file into memory.
BLOCKS_PER_FILE = 128

# Magic bytes, shard number, document count, token count and value byte count.
_HEADER = Struct("<4sIQQQ")
_MAGIC = b"TOK1"
_BLOCK_TERMINATOR = "\n"

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_WIDTHS_BY_CONTROL = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1
_MASKS_BY_CONTROL = (256 ** _WIDTHS_BY_CONTROL.astype(np.int64) - 1).astype(
    TOKEN_ID_DTYPE
)
_USED_BYTES_BY_CONTROL = _MASKS_BY_CONTROL.view(np.uint8) > 0


class Block(NamedTuple):
    shard: int
    doc_ids: pa.Array
    lengths: np.ndarray
    control: np.ndarray
    data: np.ndarray


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, shard_tokens: int = 2**25
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write a new corpus with about ``shard_tokens`` tokens per shard.

    Uses one scan to count token ids and one shuffle to sort the documents. A null or empty text yields only ``end_id``.
    Null document ids sort first, and rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored, and an empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    prepare_workers(spark)
    counts = _count_token_ids(texts, vocabulary, end_id)
    ids_by_rank = np.argsort(-counts, kind="stable")
    ranks = np.argsort(ids_by_rank).astype(TOKEN_ID_DTYPE)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids = load_vocabulary(vocabulary).encode(batch["text"], end_id)
            block = Block(
                batch["shard"][0].as_py(),
                batch["doc_id"],
                ids.lengths,
                *encode_values(ranks[ids.values]),
            )
            yield pa.record_batch({"block": [_serialize_block(block)]})

    sort_keys = ("doc_id", xxhash64("text"))
    num_shards = max(math.ceil(counts.sum() / shard_tokens), get_parallelism(spark))
    sorted_df = texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = sorted_df.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_blocks, "block binary"
    )
    # The text sink writes bytes unchanged, supports any file system, and commits a retried task only once.
    writer = blocks.select(col("block").cast("string")).write.option(
        "maxRecordsPerFile", BLOCKS_PER_FILE
    )
    writer.text(f"{path}/shards", "none", _BLOCK_TERMINATOR)
    _write_index(spark, path)
    manifest = {
        "vocabulary": os.path.basename(vocabulary),
        "end_id": end_id,
        "ids_by_rank": ids_by_rank.tolist(),
    }
    write_text(spark, f"{path}/manifest.json", json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    prepare_workers(spark)
    ids_by_rank = np.array(
        json.loads(read_text(spark, f"{path}/manifest.json"))["ids_by_rank"],
        TOKEN_ID_DTYPE,
    )

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                for block in read_blocks(content.as_buffer()):
                    offsets = lengths_to_offsets(block.lengths)
                    ids = RaggedArray(
                        ids_by_rank[
                            decode_values(block.control, block.data, offsets[-1])
                        ],
                        offsets,
                    )
                    columns = [
                        block.doc_ids,
                        start + offsets[:-1],
                        ids.lengths,
                        ids.to_binary(),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += offsets[-1]

    file_offsets = broadcast_if_small(
        spark.read.parquet(f"{path}/index").select("file", "start")
    )
    shards = _read_shard_files(spark, path).join(file_offsets, "file")
    return shards.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control bytes and value bytes. The last group of four is zero-padded."""
    groups = np.pad(
        values.astype(TOKEN_ID_DTYPE, copy=False), (0, -len(values) % 4)
    ).reshape(-1, 4)
    codes = (
        (groups >= 1 << 8).astype(np.uint8) + (groups >= 1 << 16) + (groups >= 1 << 24)
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, groups.view(np.uint8).ravel().compress(
        _USED_BYTES_BY_CONTROL.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    starts = lengths_to_offsets(_WIDTHS_BY_CONTROL.take(control, axis=0).ravel())[
        :count
    ]
    uint32_at_offset = np.ndarray(
        len(data), TOKEN_ID_DTYPE, np.pad(data, (0, 4)), strides=1
    )
    return (
        uint32_at_offset[starts]
        & _MASKS_BY_CONTROL.take(control, axis=0).ravel()[:count]
    )


def read_blocks(content: bytes | pa.Buffer) -> Iterator[Block]:
    """Yield a shard's blocks as views of its bytes. A data loader can call this on a memory-mapped file."""
    remaining = np.frombuffer(content, np.uint8)
    while len(remaining):
        magic, shard, num_docs, num_tokens, data_size = _HEADER.unpack_from(remaining)
        sizes = [
            _HEADER.size,
            8 * num_docs,
            num_docs,
            4 * num_docs,
            (num_tokens + 3) // 4,
            data_size,
            len(_BLOCK_TERMINATOR),
        ]
        if magic != _MAGIC or sum(sizes) > len(remaining):
            raise ValueError("This is not a complete shard of token ids.")
        _, doc_ids, is_null, lengths, control, data, _, remaining = np.split(
            remaining, np.cumsum(sizes)
        )
        yield Block(
            shard,
            pa.array(doc_ids.view("<i8").copy(), mask=is_null > 0),
            lengths.view("<u4"),
            control,
            data,
        )


def _serialize_block(block: Block) -> bytes:
    header = _HEADER.pack(
        _MAGIC, block.shard, len(block.doc_ids), block.lengths.sum(), len(block.data)
    )
    doc_ids = as_numpy(block.doc_ids.fill_null(0)).astype("<i8")
    is_null = as_numpy(block.doc_ids.is_null())
    return b"".join(
        [
            header,
            doc_ids,
            is_null,
            block.lengths.astype("<u4"),
            block.control,
            block.data,
        ]
    )


def _count_token_ids(texts: DataFrame, vocabulary: str, end_id: int) -> np.ndarray:
    """Count occurrences of each token id. Each task emits, and the driver collects, at most one row per id."""
    vocab_size = max(load_vocabulary(vocabulary).size, end_id + 1)

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in split_text_batches(batches):
            partial_counts += np.bincount(
                load_vocabulary(vocabulary).encode(batch["text"], end_id).values,
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        texts.mapInArrow(count_ids, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[as_numpy(totals["id"])] = as_numpy(totals["n"])
    return counts


def _write_index(spark: SparkSession, path: str) -> None:
    def compute_shard_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                blocks = list(read_blocks(content.as_buffer()))
                lengths = np.concatenate([block.lengths for block in blocks])
                row = {
                    "file": name,
                    "shard": blocks[0].shard,
                    "documents": len(lengths),
                    "tokens": int(lengths.sum()),
                }
                yield pa.RecordBatch.from_pylist([row])

    with scratch_scope(spark):
        schema = "file string, shard long, documents long, tokens long"
        sizes = _read_shard_files(spark, path).mapInArrow(compute_shard_sizes, schema)
        index_df = with_running_totals(
            materialize(sizes), [], ["shard", length("file"), "file"], ["tokens"]
        )
        index_df.select(
            *sizes.columns, col("tokens_before").alias("start")
        ).write.parquet(f"{path}/index")


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = read_binary_files(spark, f"{path}/shards").where(col("length") > 0)
    return files.select(substring_index("path", "/", -1).alias("file"), "content")
