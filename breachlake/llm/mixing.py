"""Mix sources to target weights by sampling blocks with a fixed word count.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard samples its
per-source slot counts from a multinomial distribution. A keyed permutation maps a source's k-th slot to a block, with
a new permutation for each pass over the source, so blocks are sampled without replacement within a pass. Slots are
joined to blocks on the block index.

Sampling probabilities are proportional to each source's remaining quota, and its last slot is truncated, so every
source meets its word target exactly. Planning shuffles only ids and sizes; text is shuffled once, on demand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from breachlake.functions.columns import column
from breachlake.llm.arrays import (
    WORD_PATTERN,
    RaggedArray,
    concat_ranges,
    splitmix64,
    word_bounds,
)
from breachlake.llm.tasks import (
    prepare_workers,
    temp_column_name,
    with_computed_columns,
)
from breachlake.operators.frames import create_literal_table
from breachlake.operators.joins import join_null_safe, join_lookup
from breachlake.session import materialize, get_parallelism, scratch_scope

Source = str | None

# Maps all sources, sorted by code point with nulls last, to their weights. Omitted sources have zero weight.
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]

# Maximum number of shards whose slots one task samples. These shards share a quota for each source.
_SHARDS_PER_TASK = 64

# A source's documents are sorted in buckets of about this many rows, so that no task sorts a whole source.
_ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class MixConfig:
    """share: output size as a multiple of the total size of all sources.
    max_passes: maximum number of times the same word may be sampled.
    block_words, shard_blocks: words per block, and approximate blocks per shard.
    """

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``placed`` holds each document's offset in its source, and ``slots`` maps slots to blocks."""

    docs: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def taken(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size`` and words ``taken``, with its ``source_size`` and ``target``."""
        doc_cols = ["doc_id", "size", "source_size", "target"]
        totals = (
            self._pieces()
            .groupBy("source", "stretch", "row", *doc_cols)
            .agg(F.sum("length").alias("taken"))
        )
        return totals.select(*doc_cols, "taken", "source")

    def documents(self) -> DataFrame:
        """Return each input row once per pass that samples it, with ``text`` reduced to the sampled words.

        A fully sampled document keeps its original text. Non-contiguous spans are joined with a newline.
        """
        by_pass = self._pieces().where(col("length") > 0).groupBy("key", "row", "pass")
        spans = by_pass.agg(
            sort_array(collect_list(struct("first", "length"))).alias("spans")
        )
        excerpts, _ = self._excerpts(spans)
        return excerpts.select(*map(column, self.docs.columns))

    def blocks(self) -> DataFrame:
        """Return the training blocks: one row per ``shard`` and ``slot``, with its ``source`` and ``texts``."""
        pieces = (
            self._pieces()
            .where(col("length") > 0)
            .withColumn("spans", array(struct("first", "length")))
        )
        excerpts, piece = self._excerpts(pieces)
        parts = sort_array(collect_list(struct(piece["start"].alias("start"), "text")))
        group_cols = (piece[name].alias(name) for name in ("shard", "slot", "source"))
        return excerpts.groupBy(*group_cols).agg(parts["text"].alias("texts"))

    def _pieces(self) -> DataFrame:
        """Return each document's span in each slot as its ``first`` word and ``length`` (0 if not sampled)."""
        start = col("start")
        end = col("start") + col("size")
        first_block = _integer_divide(start, self.block_words)
        last_block = _integer_divide(greatest(start, end - 1), self.block_words)
        exploded = self.placed.withColumn(
            "block", explode(sequence(first_block, last_block))
        )
        block_start = col("block") * self.block_words
        low = greatest(start, block_start)
        high = least(end, block_start + zeroifnull("words"))
        joined = exploded.join(self.slots, ["source_no", "block"], "left")
        return joined.withColumns(
            {"first": low - start, "length": greatest(high - low, lit(0))}
        )

    def _excerpts(self, requests: DataFrame) -> tuple[DataFrame, Column]:
        """Return each request's document reduced to its ``spans``, and the struct column holding the request row."""
        key_col = temp_column_name()
        row_num_col = temp_column_name()
        request_col = temp_column_name()
        # Cast to the stored key's exact type so that deduplication and the join share one shuffle.
        keyed = self.docs.withColumn(
            key_col, _document_key().cast(requests.schema["key"].dataType)
        )
        row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        deduped = keyed.withColumn(row_num_col, row_num).where(col(row_num_col) == 1)
        joined = deduped.join(
            requests.select(col("key").alias(key_col), struct("*").alias(request_col)),
            key_col,
        )
        return with_computed_columns(
            joined, _extract_spans, "text string", "text", col(request_col)["spans"]
        ), col(request_col)


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a weighted mix of the words in ``text`` by ``source``. The plan is deterministic across runs and clusters.

    Null is treated as a regular source. Null or blank text has no words and is never sampled. Every row is a document,
    even with a null or duplicate ``doc_id``; rows with the same id, source and text count as copies of one such row.
    Empty input yields an empty mix. The driver holds only one number per source, as it does for the weights.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    with scratch_scope(spark) as keep:
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                _document_key().alias("key"),
                word_count.alias("size"),
            )
        )
        totals = dict(doc_sizes.groupBy("source").agg(F.sum("size")).collect())
        sizes = {
            source: totals[source]
            for source in sorted(totals, key=lambda source: (source is None, source))
        }
        targets = compute_capped_targets(
            sizes, weight_fn(list(sizes)), config.share, config.max_passes
        )
        records = [
            (source, source_no, sizes[source], float(targets[source]))
            for source_no, source in enumerate(sizes)
        ]
        sources = create_literal_table(
            spark,
            records,
            "source string, source_no long, source_size long, target double",
        )
        doc_offsets = keep(
            join_lookup(
                _with_start_offsets(doc_sizes, config.seed), sources, ["source"], "key"
            )
        )
    slots = _slots(
        spark,
        list(sizes.values()),
        [round(targets[source]) for source in sizes],
        config,
    )
    return MixPlan(docs, doc_offsets, slots, config.block_words)


def repeating_weights(*pattern: float) -> WeightFunction:
    """Return a weight function that cycles through ``pattern`` in source order."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_passes: int,
) -> dict[Source, Fraction]:
    """Allocate words by weight, capping each source at ``max_passes`` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def permute_indexes(
    indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index in ``[0, count)`` through the permutation of that range selected by its key.

    Uses cycle walking: a Feistel network over the next larger power of four is reapplied until the result is in range.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(6):
            key = splitmix64(key + 1)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.astype(np.int64)


def sample_slot_counts(
    quotas: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a shard's per-source slot counts from a quota-weighted multinomial, resampling any slots over quota."""
    counts = np.zeros_like(quotas)
    while unassigned := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _slots(
    spark: SparkSession,
    source_sizes: list[int],
    source_targets: list[int],
    config: MixConfig,
) -> DataFrame:
    """Return one row per shard and slot, with its source, pass, block and the number of words used from that block."""
    sizes = np.array(source_sizes, np.int64)
    targets = np.array(source_targets, np.int64)
    block_size = config.block_words
    num_blocks = -(-sizes // block_size)
    full_passes, remainder = np.divmod(targets, np.maximum(sizes, 1))
    total_slots = full_passes * num_blocks - (-remainder // block_size)
    num_shards = math.ceil(total_slots.sum() / config.shard_blocks)
    num_tasks = max(1, math.ceil(num_shards / _SHARDS_PER_TASK))
    shards_per_task = math.ceil(num_shards / num_tasks)

    def build_shard_batch(
        shard: int, starts: np.ndarray, counts: np.ndarray, slot_order: np.ndarray
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(sizes)), counts)
        passes, position = np.divmod(concat_ranges(starts, counts), num_blocks[source])
        words = np.minimum(
            np.minimum(sizes[source], targets[source] - passes * sizes[source])
            - position * block_size,
            block_size,
        )
        keys = splitmix64(
            splitmix64((source + (config.seed << 32)).astype(np.uint64))
            + passes.astype(np.uint64)
        )
        # Keep a source's partial block last, so the cumulative word count can be derived from the position in the pass.
        block = position.copy()
        full_blocks = sizes[source] // block_size
        is_full = position < full_blocks
        block[is_full] = permute_indexes(
            position[is_full], full_blocks[is_full], keys[is_full]
        )
        columns = [
            np.full(len(source), shard),
            slot_order,
            source,
            passes,
            block,
            words,
        ]
        return pa.record_batch(
            columns, ["shard", "slot", "source_no", "pass", "block", "words"]
        )

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch["id"].to_pylist()):
            rng = np.random.default_rng([config.seed, task])
            starts = total_slots * task // num_tasks
            ends = total_slots * (task + 1) // num_tasks
            for shard in range(shards_per_task):
                num_slots = (ends - starts).sum() // (shards_per_task - shard)
                counts = sample_slot_counts(ends - starts, num_slots, rng)
                yield build_shard_batch(
                    task * shards_per_task + shard,
                    starts,
                    counts,
                    rng.permutation(num_slots),
                )
                starts = starts + counts

    tasks = spark.range(0, num_tasks, 1, min(num_tasks, get_parallelism(spark)))
    return tasks.mapInArrow(
        sample_shards,
        "shard long, slot long, source_no long, pass long, block long, words long",
    )


def _with_start_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the word offset within the source. ``stretch`` (bucket) and ``row`` identify a source's rows."""
    bucket_bits = max(
        doc_sizes.count() // _ROWS_PER_BUCKET,
        4 * get_parallelism(doc_sizes.sparkSession),
    ).bit_length()
    sort_key = xxhash64(lit(seed), "key")
    bucketed = doc_sizes.withColumn("stretch", shiftright(sort_key, 64 - bucket_bits))
    bucket_totals = bucketed.groupBy("source", "stretch").agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - col("words")
    bucket_offsets = bucket_totals.select(
        "source", "stretch", preceding_words.alias("start")
    )
    joined = join_null_safe(bucketed, bucket_offsets, ["source", "stretch"], "inner")
    window = (
        Window.partitionBy("source", "stretch")
        .orderBy(sort_key, "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("start") + F.sum("size").over(window) - col("size")
    return joined.withColumns({"start": start, "row": row_number().over(window)})


def _extract_spans(texts: pa.Array, spans: pa.Array) -> dict[str, list[bytes]]:
    text_bytes = RaggedArray.of_bytes(texts)
    starts, _ = word_bounds(text_bytes)
    excerpts = []
    for row, row_spans in enumerate(spans.to_pylist()):
        # Each word includes its trailing whitespace; the first word also includes any leading whitespace.
        bounds = np.concatenate(
            [
                text_bytes.offsets[row : row + 1],
                starts[row][1:],
                text_bytes.offsets[row + 1 : row + 2],
            ]
        )
        excerpt, end = bytearray(), None
        for span in row_spans:
            if excerpt and span["first"] != end:
                excerpt[-1:] = b"\n"
            end = span["first"] + span["length"]
            excerpt += text_bytes.values[bounds[span["first"]] : bounds[end]].data
        excerpts.append(bytes(excerpt))
    return {"text": excerpts}


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
