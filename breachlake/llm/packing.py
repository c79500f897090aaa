"""Pack documents into training sequences of several context sizes, grouped into load-balanced steps.

Documents are hash-partitioned into pools of bounded size. Each is a random sample of the corpus, packed by one task:

1. Assign each document to the smallest tier that fits. Documents over the longest tier are first split into windows.
2. Pack each tier with best-fit decreasing, starting from the longest tier.
3. Fill the remaining gaps with whole documents from shorter tiers, then by splitting the shortest remaining
   document. Every sequence ends up full, except for one per pool in the shortest tier.
4. Group sequences of the same tier and similar attention cost into steps, and distribute them evenly across devices.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from breachlake.llm.arrays import RaggedArray, batch_slices, combine_chunks
from breachlake.llm.tasks import (
    select_id_and_text,
    prepare_workers,
    split_text_batches,
    total_text_bytes,
)
from breachlake.llm.vocabularies import TOKEN_ID_DTYPE, load_vocabulary
from breachlake.session import get_parallelism

PIECE_SCHEMA = (
    "doc_id long, doc_no long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, tier long, step_id long, device long, ids binary"
)

# A pool's document, sequence and step ids start at its pool id times this value.
_IDS_PER_POOL = 2**36
_TOKENS_PER_BATCH = 2**19


@dataclass(frozen=True)
class PackingConfig:
    """tiers: context sizes in ascending order.
    devices: number of devices per step. Each has a token budget equal to the longest tier.
    pool_bytes: target number of text bytes packed together in one pool.
    """

    tiers: Sequence[int] = (256, 1024, 4096)
    devices: int = 8
    pool_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("Tiers must be positive and ascending.")


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    vocab_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and its ``ids`` as little-endian uint32.

    Each ``text`` is tokenized and terminated with ``end_id``, and every token belongs to exactly one piece. ``start``
    is the piece's offset in its document, and ``offset`` in its sequence. The result is deterministic across clusters.

    Null or empty text yields only ``end_id``. Every row is a document, even with a null or duplicate ``doc_id``;
    ``doc_no`` identifies it uniquely. Other columns are ignored, and empty input yields no pieces.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_id = key[0].as_py() * _IDS_PER_POOL
        for tokenized in _tokenize_pool(
            batches, vocab_path, end_id, 2 * config.pool_bytes
        ):
            ids = RaggedArray.of_bytes(tokenized["ids"], TOKEN_ID_DTYPE)
            yield from _build_piece_batches(
                combine_chunks(tokenized["doc_id"]), ids, config, base_id
            )
            base_id += len(ids.values)

    num_pools = max(1, math.ceil(total_text_bytes(docs) / config.pool_bytes))
    pool_id = pmod(xxhash64("doc_id", "text"), lit(num_pools)).cast("int")
    partitioned = (
        select_id_and_text(docs)
        .withColumn("pool", pool_id)
        .repartitionById(min(num_pools, get_parallelism(spark)), "pool")
    )
    ordered = partitioned.sortWithinPartitions("pool", "doc_id", "text")
    return ordered.groupBy("pool").applyInArrow(pack_pool, PIECE_SCHEMA)


def build_padded_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per training sequence, with ``ids`` padded to its ``tier``.

    ``doc_ids`` and ``lengths`` list the pieces in order, so that attention can be masked across pieces. A group has at
    most ``tier`` pieces. Null ``doc_id`` values are preserved in the list, and empty input yields no sequences.
    """
    group_cols = ["step_id", "device", "sequence_id", "tier"]
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    num_bytes = (col("tier") * TOKEN_ID_DTYPE.itemsize).cast("int")
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    sequences = pieces.groupBy(*group_cols).agg(parts.alias("parts"))
    with_metadata = sequences.withColumns(
        {"doc_ids": col("parts.doc_id"), "lengths": col("parts.length")}
    )
    return with_metadata.withColumn("ids", rpad(ids, num_bytes, padding)).drop("parts")


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths and return the sequences for each tier."""
    pending = [Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    packed = {}
    for shorter_tier, tier in reversed(list(zip([0, *tiers], tiers))):
        pending = sorted(
            part for piece in pending for part in _split_piece(piece, tier)
        )
        tier_start = bisect_left(pending, (shorter_tier + 1,))
        windows, pending = (
            _pack_best_fit(pending[tier_start:], tier),
            pending[:tier_start],
        )
        for window in sorted(windows, key=_used_tokens):
            _add_whole_pieces(window, tier, pending)
        packed[tier] = _fill_gaps(windows, tier, pending)
        if shorter_tier and packed[tier] and _used_tokens(packed[tier][-1]) < tier:
            pending += packed[tier].pop()
    # Any pieces left over from unpacking a window of the shortest tier fit into a single window.
    packed[tiers[0]] += [pending] if pending else []
    return packed


def schedule_balanced_steps(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[list[tuple[int, int, list[Piece]]]]:
    """Yield each step's sequences with their tier and device. Attention cost is the sum of squared piece lengths."""
    snake_order = [*range(config.devices), *reversed(range(config.devices))]
    for tier, sequences in pack_tiers(lengths, config.tiers).items():
        by_cost = sorted(
            sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
        )
        for step in batched(by_cost, config.devices * (config.tiers[-1] // tier)):
            yield [
                (tier, snake_order[index % len(snake_order)], pieces)
                for index, pieces in enumerate(step)
            ]


def _split_piece(piece: Piece, max_length: int) -> Iterator[Piece]:
    for offset in range(0, piece.length, max_length):
        yield Piece(
            min(max_length, piece.length - offset), piece.document, piece.start + offset
        )


def _used_tokens(window: Sequence[Piece]) -> int:
    return sum(piece.length for piece in window)


def _pack_best_fit(sorted_pieces: Sequence[Piece], capacity: int) -> list[list[Piece]]:
    windows: list[list[Piece]] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        best_fit_index = bisect_left(gaps, (piece.length,))
        if best_fit_index == len(gaps):
            gaps.append((capacity, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(best_fit_index)
        windows[window_index].append(piece)
        insort(gaps, (gap - piece.length, window_index))
    return windows


def _add_whole_pieces(window: list[Piece], capacity: int, pending: list[Piece]) -> int:
    """Move the longest pending pieces that fit into the window, and return its remaining capacity."""
    gap = capacity - _used_tokens(window)
    while num_candidates := bisect_left(pending, (gap + 1,)):
        window.append(pending.pop(num_candidates - 1))
        gap -= window[-1].length
    return gap


def _fill_gaps(
    windows: list[list[Piece]], capacity: int, pending: list[Piece]
) -> list[list[Piece]]:
    """Fill all but the last window to capacity. When no pieces are pending, unpack the least full window for more."""
    open_windows = deque(sorted(windows, key=_used_tokens))
    closed_windows = []
    while open_windows:
        window = open_windows.pop()
        while (gap := _add_whole_pieces(window, capacity, pending)) and (
            pending or open_windows
        ):
            if pending:
                length, doc_index, start = pending[0]
                window.append(Piece(gap, doc_index, start))
                pending[0] = Piece(length - gap, doc_index, start + gap)
            else:
                pending += sorted(open_windows.popleft())
        closed_windows.append(window)
    return closed_windows


def _tokenize_pool(
    batches: Iterable[pa.RecordBatch], vocab_path: str, end_id: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pool's ``doc_id`` and ``ids``, in multiple chunks only if duplicate rows push it over ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in split_text_batches(batches):
        ids = load_vocabulary(vocab_path).encode(batch["text"], end_id)
        buffer.append(
            pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_binary()})
        )
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_piece_batches(
    doc_ids: pa.Array, ids: RaggedArray, config: PackingConfig, base_id: int
) -> Iterator[pa.RecordBatch]:
    records, sequence_id = [], base_id
    for step_id, step in enumerate(
        schedule_balanced_steps(ids.lengths.tolist(), config), base_id
    ):
        for tier, device, pieces in step:
            offset = 0
            for length, doc_index, start in pieces:
                records.append(
                    (
                        doc_index,
                        start,
                        length,
                        sequence_id,
                        offset,
                        tier,
                        step_id,
                        device,
                    )
                )
                offset += length
            sequence_id += 1
    columns = np.array(records, np.int64).T
    for batch_slice in batch_slices(columns[2], _TOKENS_PER_BATCH):
        doc_index, start, length, *placement_cols = columns[:, batch_slice]
        doc_cols = [
            doc_ids.take(doc_index),
            base_id + doc_index,
            ids.lengths[doc_index],
        ]
        piece_ids = ids.stretches(ids.offsets[doc_index] + start, length).to_binary()
        yield pa.record_batch(
            [*doc_cols, start, length, *placement_cols, piece_ids],
            PIECE_SCHEMA.split()[::2],
        )
