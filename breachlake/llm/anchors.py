"""Minimizer hashes (anchors), shared by identical byte windows and usually by adjacent ones.

A window's anchor is the minimum hash over its substrings of about half the window length (Roberts et al., 2004).
An anchor's *route* is a routing key derived from its first occurrence. It depends only on the anchor, so identical
windows have the same route, and consecutive windows of a duplicated passage usually do too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from breachlake.llm.arrays import (
    RaggedArray,
    as_numpy,
    changes,
    splitmix64,
    unaligned_uint64_view,
    has_full_window,
)
from breachlake.llm.records import pack_records, unpack_records
from breachlake.llm.tasks import text_batch_slices

# An anchor's first occurrence in a block, and whether it appears in multiple documents there. Anchors whose 32-bit
# keys collide within a shard are treated as one, which adds a little work but does not affect the result.
OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u4"), ("doc_id", "<i8"), ("section", "<u2"), ("shared", "u1")]
)
ROUTE_DTYPE = np.dtype([("key", "<u4"), ("route", "<i8")])

# Anchors that first occur in the same section of a document share a route.
_SECTION_BYTES = 512

# Hashing is fastest on batches that fit in the CPU cache.
_HASH_BATCH_SIZE = 64 * 1024


class AnchorRuns(NamedTuple):
    """Maximal runs of windows sharing an anchor: row index, byte offset in that row, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    texts: pa.Array | pa.ChunkedArray, window_size: int, num_shards: int
) -> AnchorRuns:
    """Find each text's anchor runs. An anchor packs its shard into the high 32 bits and its key into the low 32."""
    batch_runs = []
    for batch_slice in text_batch_slices(texts, _HASH_BATCH_SIZE):
        data = RaggedArray.of_bytes(texts[batch_slice])
        minimizers = _rolling_min_hashes(data.values, window_size)
        is_full = has_full_window(data, window_size)
        starts = np.flatnonzero(changes(minimizers, is_full))
        counts = np.diff(starts, append=len(is_full))[is_full[starts]]
        starts = starts[is_full[starts]]
        rows = RaggedArray(starts, np.searchsorted(starts, data.offsets)).rows
        batch_runs.append(
            (
                rows + batch_slice.start,
                starts - data.offsets[rows],
                counts,
                splitmix64(minimizers[starts]),
            )
        )
    row, start, counts, hashes = map(np.concatenate, zip(*batch_runs))
    return AnchorRuns(
        row,
        start,
        counts,
        (hashes >> 32) * np.uint64(num_shards) >> 32 << 32 | hashes & 0xFFFFFFFF,
    )


def pack_anchor_occurrences(
    block: pa.Table, runs: AnchorRuns
) -> tuple[pa.Array, pa.Array]:
    """Pack a block's distinct anchors by shard. The block must be sorted by ``doc_id`` and ``offset``."""
    order = np.argsort(runs.anchor)
    group_starts = np.flatnonzero(changes(runs.anchor[order]))
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    # Sort by text position so that adjacent records differ mainly in their keys.
    text_order = np.argsort(first)
    first, last = first[text_order], last[text_order]
    doc_ids = as_numpy(block["doc_id"])
    rows = runs.row[first]
    records = np.empty(len(group_starts), OCCURRENCE_DTYPE)
    records["key"], records["doc_id"] = runs.anchor[first], doc_ids[rows]
    records["section"] = (
        as_numpy(block["offset"])[rows] + runs.start[first]
    ) // _SECTION_BYTES
    records["shared"] = doc_ids[runs.row[last]] != doc_ids[rows]
    return pack_records(runs.anchor[first] >> 32, records)


def route_shared_anchors(shard: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Given all occurrences in a shard, return routes for anchors found in multiple documents, packed by block."""
    blocks, occurrences = unpack_records(
        shard["block"], shard["records"], OCCURRENCE_DTYPE
    )
    packed_keys = np.sort(
        occurrences["key"].astype(np.uint64) << 32
        | np.arange(len(occurrences), dtype=np.uint64)
    )
    order = (packed_keys & 0xFFFFFFFF).astype(np.int64)
    is_first = changes(packed_keys >> 32)
    order = order[
        ~(is_first & np.roll(is_first, -1)) | (occurrences["shared"][order] > 0)
    ]
    blocks = blocks[order]
    occurrences = occurrences.take(order)
    group_starts = np.flatnonzero(changes(occurrences["key"]))
    group_sizes = np.diff(group_starts, append=len(occurrences))
    first_doc_ids = np.repeat(
        np.minimum.reduceat(occurrences["doc_id"], group_starts), group_sizes
    )
    first_doc_sections = np.where(
        occurrences["doc_id"] == first_doc_ids, occurrences["section"], 0xFFFF
    )
    sections = np.repeat(
        np.minimum.reduceat(first_doc_sections, group_starts), group_sizes
    )
    records = np.empty(len(occurrences), ROUTE_DTYPE)
    records["key"], records["route"] = occurrences["key"], splitmix64(
        splitmix64(first_doc_ids.view(np.uint64)) + sections
    )
    return pack_records(blocks, records)


def extract_routed_spans(
    block: pa.Table, runs: AnchorRuns, route_table: pa.Table, window_size: int
) -> pa.Table:
    """Extract maximal spans of windows sharing a ``route``, with ``doc_id``, ``version``, ``start`` and ``text``."""
    shards, records = unpack_records(
        route_table["shard"], route_table["records"], ROUTE_DTYPE
    )
    anchors = shards.astype(np.uint64) << 32 | records["key"]
    indices = pc.index_in(pa.array(runs.anchor), pa.array(anchors))
    shared = np.flatnonzero(as_numpy(indices.is_valid()))
    routes = records["route"][as_numpy(indices.drop_null())]
    first_runs = np.flatnonzero(
        changes(shared - np.arange(len(shared)), runs.row[shared], routes)
    )
    rows = runs.row[shared[first_runs]]
    starts = runs.start[shared[first_runs]]
    texts = RaggedArray.of_bytes(block["text"])
    spans = texts.stretches(
        texts.offsets[rows] + starts,
        np.add.reduceat(runs.windows[shared], first_runs) + window_size - 1,
    )
    doc_columns = block.select(["doc_id", "version"]).take(rows).columns
    columns = [
        routes[first_runs],
        *doc_columns,
        as_numpy(block["offset"])[rows] + starts,
        spans.to_binary(),
    ]
    return pa.table(columns, ["route", "doc_id", "version", "start", "text"])


def _rolling_min_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum n-gram hash of the window starting at each byte."""
    ngram_size = min(window_size, max(8, window_size // 16 * 8))
    words = unaligned_uint64_view(
        np.concatenate([data, np.zeros(window_size, np.uint8)])
    ) & np.uint64(256 ** min(ngram_size, 8) - 1)
    num_hashes = len(data) + window_size - ngram_size
    ngrams_per_window = window_size - ngram_size + 1
    hashes = np.zeros(num_hashes, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + num_hashes]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while step := min(covered, ngrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
