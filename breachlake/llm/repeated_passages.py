"""Exact substring deduplication across documents, using sharded run-length indexes.

The corpus is too large for a single index, so identical passages are colocated first:

1. Identical byte windows have identical anchors, so a window whose anchor occurs in only one document can't be a
   duplicate. This filters out most text and only requires shuffling the distinct anchors of each block of documents.
2. The remaining windows are shuffled as text spans, partitioned by their anchors' routing keys. A passage and all its
   copies therefore reach the same shard as long contiguous spans.
3. Each shard builds a run-length Burrows-Wheeler index, streams its matching statistics, and marks the long matches
   that also occur in a document with a smaller id.
4. A skewed routing key is salted across several shards. Each shard marks all but its earliest copy of a window, and
   those earliest copies are then compared directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from breachlake.llm.anchors import (
    find_anchor_runs,
    extract_routed_spans,
    route_shared_anchors,
    pack_anchor_occurrences,
)
from breachlake.llm.arrays import (
    WORD_PATTERN,
    RaggedArray,
    as_numpy,
    as_pylist,
    changes,
    dictionary_encode,
    batch_slices,
    concat_ranges,
    splitmix64,
    find_true_runs,
    has_full_window,
)
from breachlake.llm.records import pack_records, unpack_records
from breachlake.llm.run_length_index import MAX_BYTES, find_repeated_windows
from breachlake.llm.tasks import (
    select_distinct_texts,
    prepare_workers,
    split_text_batches,
    total_text_bytes,
    temp_column_name,
    iter_complete_groups,
    with_computed_columns,
    with_lookup_column,
)
from breachlake.operators.joins import join_lookup
from breachlake.session import materialize, get_parallelism, scratch_scope

_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "shard": pa.int32(), "records": pa.binary()}
)

# ``version`` is a hash of the document's text, which distinguishes rows with the same id.
_POSITION_FIELDS = {"doc_id": pa.int64(), "version": pa.int64(), "start": pa.int64()}
_ROUTED_SPAN_SCHEMA = pa.schema(
    {"route": pa.int64(), **_POSITION_FIELDS, "text": pa.binary()}
)
_SPAN_SCHEMA = pa.schema({**_POSITION_FIELDS, "end": pa.int64()})

# A span with null ``text`` is a confirmed duplicate. Any other span is pending a cross-shard comparison.
_MARKED_SPAN_SCHEMA = _SPAN_SCHEMA.append(pa.field("text", pa.binary()))


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    width: minimum passage length in bytes. This is the only setting that affects the result.
    segment_bytes: longer documents are split into overlapping segments of this size.
    block_bytes: amount of text a task scans for anchors at once.
    shard_bytes: approximate amount of text per index.
    """

    width: int = 50
    segment_bytes: int = 32 * 1024
    block_bytes: int = 8 * 1024 * 1024
    shard_bytes: int = 512 * 1024

    def __post_init__(self) -> None:
        if (
            self.width < 2
            or max(self.shard_bytes, self.segment_bytes + self.width) > MAX_BYTES
        ):
            raise ValueError(
                f"A passage has at least two bytes, and a shard or segment at most {MAX_BYTES}."
            )


def with_repeats_removed(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove every byte of ``text`` covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``kept_bytes``, which may contain partial characters, and ``removed_spans``, the maximal removed ranges as
    ``start`` and ``end``. Windows are matched against the original input and never cross document boundaries. Repeats
    within a single document are ignored.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. All rows are preserved, and existing columns with the output names are replaced.
    """
    schema = "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
    return with_computed_columns(
        _with_repeated_spans(docs, "removed_spans", config),
        _remove_spans_from_bytes,
        schema,
        "text",
        "removed_spans",
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the same columns. Partially covered characters are removed too.

    Documents with no words left after removal are dropped. Unaffected documents are kept as is, even if null or empty.
    """
    spans_col = temp_column_name()
    original_col = temp_column_name()
    marked = _with_repeated_spans(docs, spans_col, config).withColumn(
        original_col, col("text")
    )
    has_repeats = size(spans_col) > 0
    deduplicated = with_computed_columns(
        marked,
        _remove_spans_from_text,
        "text string",
        when(has_repeats, col("text")),
        spans_col,
    )
    remaining = deduplicated.where(~has_repeats | col("text").rlike(WORD_PATTERN))
    return remaining.withColumn(
        "text", when(has_repeats, col("text")).otherwise(col(original_col))
    ).drop(spans_col, original_col)


def _with_repeated_spans(
    docs: DataFrame, output_col: str, config: PassageDedupConfig
) -> DataFrame:
    """Add an array of each document's repeated spans, which may overlap. Each is packed as ``(start << 32) + end``."""
    prepare_workers(docs.sparkSession)
    with scratch_scope(docs.sparkSession) as materialize_result:
        marked_spans = materialize(
            _marked(materialize(_find_candidate_spans(docs, config)), config)
        )
        repeats = (
            marked_spans.where(isnull("text"))
            .drop("text")
            .union(
                _resolve_pending_windows(marked_spans.where(isnotnull("text")), config)
            )
        )
        by_document = repeats.groupBy(struct("doc_id", "version").alias("document"))
        spans = materialize_result(
            by_document.agg(
                collect_set(shiftleft("start", 32) + col("end")).alias("spans")
            )
        )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )
    return with_lookup_column(docs, output_col, join_key, spans, array(), "text")


def _find_candidate_spans(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the spans of windows whose anchors occur in multiple documents, each with its routing key."""
    width = config.width
    num_blocks = num_shards = max(
        1, math.ceil(total_text_bytes(docs) / config.block_bytes)
    )

    def emit_anchors(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
        shards, records = pack_anchor_occurrences(
            block, find_anchor_runs(block["text"], width, num_shards)
        )
        return pa.table(
            [pa.repeat(key[0], len(shards)), shards, records], schema=_MESSAGE_SCHEMA
        )

    def assign_routes(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        blocks, records = route_shared_anchors(shard)
        return pa.table(
            [blocks, pa.repeat(key[0], len(blocks)), records], schema=_MESSAGE_SCHEMA
        )

    def extract_spans(block: pa.Table, routes: pa.Table) -> pa.Table:
        if not len(routes):
            return _ROUTED_SPAN_SCHEMA.empty_table()
        return extract_routed_spans(
            block, find_anchor_runs(block["text"], width, num_shards), routes, width
        )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(
            min(num_blocks, get_parallelism(docs.sparkSession)), id_col
        ).groupBy(id_col)

    blocks = repartition_and_group(
        _split_into_segments(docs, config, num_blocks), "block"
    )
    occurrences = blocks.applyInArrow(emit_anchors, from_arrow_schema(_MESSAGE_SCHEMA))
    routes = repartition_and_group(occurrences, "shard").applyInArrow(
        assign_routes, occurrences.schema
    )
    return blocks.cogroup(repartition_and_group(routes, "block")).applyInArrow(
        extract_spans, from_arrow_schema(_ROUTED_SPAN_SCHEMA)
    )


def _split_into_segments(
    docs: DataFrame, config: PassageDedupConfig, num_blocks: int
) -> DataFrame:
    """Split documents so that every window lies in exactly one segment, and hash each segment to a ``block``."""
    texts = select_distinct_texts(docs).select(
        "doc_id", xxhash64("text").alias("version"), col("text").cast("binary")
    )
    last_window_start = length("text") - config.width
    offsets = explode(sequence(lit(0), last_window_start, lit(config.segment_bytes)))
    segment = substring(
        "text", col("offset") + 1, config.segment_bytes + config.width - 1
    )
    block = pmod(xxhash64("doc_id", "version", "offset"), lit(num_blocks)).cast("int")
    eligible_docs = texts.where(isnotnull("doc_id") & (last_window_start >= 0))
    return eligible_docs.withColumn("offset", offsets).withColumns(
        {"text": segment, "block": block}
    )


def _marked(candidates: DataFrame, config: PassageDedupConfig) -> DataFrame:
    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches, "unit"):
            group_starts = np.flatnonzero(
                changes(as_numpy(table["unit"])) | as_numpy(table["is_spread"])
            )
            group_sizes = np.add.reduceat(
                as_numpy(pc.binary_length(table["text"])) + 1, group_starts
            )
            bounds = [*group_starts, len(table)]
            for shard_slice in batch_slices(group_sizes, config.shard_bytes):
                yield from _mark_shard_spans(
                    table[bounds[shard_slice.start] : bounds[shard_slice.stop]],
                    config.width,
                )

    shard_counts = candidates.groupBy("route").agg(
        ceil(F.sum(length("text") + 1) / config.shard_bytes).alias("parts")
    )
    routed = join_lookup(
        candidates,
        materialize(shard_counts.where(col("parts") > 1)),
        ["route"],
        "doc_id",
    )
    salted_key = xxhash64("route", pmod(xxhash64(*_POSITION_FIELDS), "parts"))
    salted = routed.select(
        salted_key.alias("unit"),
        isnotnull("parts").alias("is_spread"),
        *_POSITION_FIELDS,
        "text",
    )
    sorted_spans = salted.repartition(
        get_parallelism(candidates.sparkSession), "unit"
    ).sortWithinPartitions("unit")
    return sorted_spans.mapInArrow(
        mark_partition, from_arrow_schema(_MARKED_SPAN_SCHEMA)
    )


def _mark_shard_spans(shard: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    texts = RaggedArray.of_bytes(shard["text"])
    repeated_mask = find_repeated_windows(texts, as_numpy(shard["doc_id"]), width)
    pending_mask = (
        np.repeat(as_numpy(shard["is_spread"]), texts.lengths)
        & has_full_window(texts, width)
        & ~repeated_mask
    )
    for mask in (repeated_mask, pending_mask):
        run_starts, run_ends = find_true_runs(mask, texts.offsets)
        rows, lengths = run_starts.rows, run_ends - run_starts.values + width - 1
        doc_ids, versions, starts = (
            as_numpy(shard[name])[rows] for name in _POSITION_FIELDS
        )
        starts += run_starts.values - texts.offsets[rows]
        is_confirmed = mask is repeated_mask
        text = (
            pa.nulls(len(rows), pa.binary())
            if is_confirmed
            else texts.stretches(run_starts.values, lengths).to_binary()
        )
        yield pa.record_batch(
            [doc_ids, versions, starts, starts + lengths, text],
            schema=_MARKED_SPAN_SCHEMA,
        )


def _resolve_pending_windows(
    pending_spans: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return the spans of pending windows that also occur in a document with a smaller id."""
    width = config.width
    record_dtype = np.dtype(
        [("window", "u1", width), *((name, "<i8") for name in _POSITION_FIELDS)]
    )
    num_shards = math.ceil(
        total_text_bytes(pending_spans)
        * record_dtype.itemsize
        / (2 * config.block_bytes)
    )
    if not num_shards:
        return pending_spans.drop("text")

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, config.block_bytes // width):
            texts = RaggedArray.of_bytes(batch["text"])
            window_starts = np.flatnonzero(has_full_window(texts, width))
            rows = texts.rows[window_starts]
            records = np.empty(len(window_starts), record_dtype)
            records["window"] = sliding_window_view(texts.values, width)[window_starts]
            for name in _POSITION_FIELDS:
                records[name] = as_numpy(batch[name])[rows]
            records["start"] += window_starts - texts.offsets[rows]
            hashes = splitmix64(
                records["window"] @ splitmix64(np.arange(1, width + 1, dtype=np.uint64))
            )
            yield pa.record_batch(
                list(pack_records(hashes % num_shards, records)), ["shard", "records"]
            )

    def find_duplicates(shard: pa.Table) -> pa.Table:
        _, records = unpack_records(shard["shard"], shard["records"], record_dtype)
        codes, distinct = dictionary_encode(
            RaggedArray(
                records["window"].ravel(), np.arange(len(records) + 1) * width
            ).to_binary()
        )
        min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, records["doc_id"])
        doc_ids, versions, starts = (
            records[name][records["doc_id"] > min_doc_ids[codes]]
            for name in _POSITION_FIELDS
        )
        return pa.table(
            [doc_ids, versions, starts, starts + width], schema=_SPAN_SCHEMA
        )

    packed_windows = pending_spans.mapInArrow(
        partition_windows, "shard long, records binary"
    )
    return packed_windows.groupBy("shard").applyInArrow(
        find_duplicates, from_arrow_schema(_SPAN_SCHEMA)
    )


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
    data, is_removed = _build_span_mask(texts, spans)
    starts, ends = find_true_runs(is_removed, data.offsets)
    row_offsets = data.offsets[starts.rows]
    merged = pa.StructArray.from_arrays(
        [starts.values - row_offsets, ends - row_offsets], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(
        pa.array(starts.offsets, pa.int32()), merged
    )
    return {
        "kept_bytes": data.where(~is_removed).to_binary(),
        "removed_spans": removed_spans,
    }


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> dict[str, list[str]]:
    data, is_removed = _build_span_mask(texts, spans)
    return {
        "text": [
            text_bytes.decode(errors="ignore")
            for text_bytes in as_pylist(data.where(~is_removed).to_binary())
        ]
    }


def _build_span_mask(
    texts: pa.Array, spans: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return the bytes of the texts and a mask of the bytes covered by each text's spans."""
    data, (starts, ends) = RaggedArray.of_bytes(texts), np.divmod(
        as_numpy(spans.flatten()), 2**32
    )
    is_covered = np.zeros(len(data.values), bool)
    is_covered[
        concat_ranges(
            np.repeat(data.offsets[:-1], as_numpy(spans.value_lengths())) + starts,
            ends - starts,
        )
    ] = True
    return data, is_covered
