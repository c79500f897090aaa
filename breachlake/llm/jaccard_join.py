"""Exact near-duplicate document clustering, using a Jaccard join over size-banded tiles with bitmap signatures.

Within a tile, only sets of compatible sizes are paired. The Hamming distance between their signatures gives an upper
bound on their overlap, and only pairs that pass this filter have their sorted shingles intersected. Tiles are built
from small groups rather than the whole corpus, in two phases with no false negatives:

1. Prefix filtering: similar sets share one of their rarest shingles. Documents that share one are compared by
   signature alone and merged into candidate groups.
2. Verification: each candidate's text is shuffled to its group and checked by signature, then by exact intersection.

Identical sets are deduplicated before the join. A tile skips pairs that it has already connected, and returns one edge
per document instead of all pairs. A skewed group is first compared with a single pivot, which resolves a large cluster
of near-duplicates in linear time; only the remaining comparisons are partitioned into size bands.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    min_by,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from breachlake.llm.arrays import as_numpy, changes, batch_slices
from breachlake.llm.components import connected_components
from breachlake.llm.jaccard_tiles import TileRows
from breachlake.llm.shingles import (
    ShingleOrder,
    build_bitmap_signatures,
    build_shingle_sets,
)
from breachlake.llm.tasks import (
    select_distinct_texts,
    select_id_and_text,
    prepare_workers,
    split_text_batches,
    temp_column_name,
    iter_complete_groups,
    with_computed_columns,
    with_lookup_column,
)
from breachlake.llm.tiles import TILE_KEYS, find_skewed_cells, with_tiles
from breachlake.operators.dedup import keep_first_per_key
from breachlake.operators.joins import join_lookup
from breachlake.session import materialize, get_parallelism, scratch_scope

_CELL_KEYS = ("group", "band")

# Each set counts as at least this many shingles, which bounds the number of sets in a tile.
_MIN_ROW_WEIGHT = 512

# A shingle is reported as frequent if at least _COMMON_DOCUMENTS documents contain it in _COMMON_SLICES text slices.
_COMMON_DOCUMENTS, _COMMON_SLICES = 3, 8


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard similarity join. Only ``shingle_words`` and ``threshold`` affect which documents match.

    shingle_words: number of words per shingle.
    threshold: minimum Jaccard similarity for two documents to match.
    count_links: whether to count each document's neighbours. This intersects every pair in a near-duplicate cluster.
    tile_shingles: approximate total number of shingles in a tile's build-side (``resident``) rows.
    common_shingles: how many of the most frequent shingles are broadcast for tasks to avoid as join keys.
    hot_documents: document frequency at which a join key is hot, so that its rows are never gathered in one task.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    count_links: bool = False
    tile_shingles: int = 2**19
    common_shingles: int = 2**19
    hot_documents: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold lies above 0 and up to 1, and a shingle has at least one word."
            )
        # Treat a float such as 0.8 as its decimal value, so that a similarity exactly at the threshold matches.
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents match if the Jaccard similarity of their shingle sets meets the threshold. A null or blank text has
    no shingles and never matches. Rows that share an id share a component, and a row with a null id never matches
    and has a null component. Other columns are ignored. With ``count_links``, ``n_links`` holds the number of other
    rows that match directly.
    """
    sizes, components = _compute_sizes_and_components(docs, config)
    return with_lookup_column(
        sizes, "component_id", col("doc_id"), components, col("doc_id"), "n_shingles"
    )


def without_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest ``doc_id``. All columns and null-id rows are preserved."""
    sizes, components = _compute_sizes_and_components(docs, config)
    component_col = temp_column_name()
    id_count_col = temp_column_name()
    row_number_col = temp_column_name()
    doc_id = col("doc_id").cast("long")
    null_default = lit(None)
    clustered_df = with_lookup_column(
        docs, component_col, doc_id, components, null_default, "text"
    )
    representatives = clustered_df.where(isnull(component_col)).drop(component_col)
    duplicate_ids = materialize(
        sizes.dropna().groupBy("doc_id").count().where(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return representatives
    # Deduplicate by id, shuffling only the rows that have a duplicate id.
    flagged_df = with_lookup_column(
        representatives, id_count_col, doc_id, duplicate_ids, null_default, "text"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    ranked_df = flagged_df.where(isnotnull(id_count_col)).withColumn(
        row_number_col, row_number
    )
    return (
        flagged_df.where(isnull(id_count_col))
        .union(ranked_df.where(col(row_number_col) == 1).drop(row_number_col))
        .drop(id_count_col)
    )


def _compute_sizes_and_components(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: each row's ``doc_id`` with its counts, and each non-root id's component."""
    prepare_workers(docs.sparkSession)
    # The text hash distinguishes rows with the same id.
    versioned_cols = [
        col("doc_id").alias("id"),
        xxhash64("text").alias("version"),
        "text",
    ]
    texts = select_id_and_text(docs).select(versioned_cols)
    distinct_texts = select_distinct_texts(docs).select(versioned_cols)
    with scratch_scope(docs.sparkSession) as retain:
        frequent_shingles, num_hot_keys = _find_frequent_shingles(texts, config)
        summaries = materialize(
            _summarise_shingle_sets(texts, frequent_shingles, config)
        )
        is_valid = isnotnull("id") & (col("size") > 0)
        by_digest = summaries.where(is_valid).groupBy("digest")
        duplicate_sets = materialize(
            by_digest.agg(
                F.min("id").alias("partner"), count("*").alias("copies")
            ).where("copies > 1")
        )
        flagged_df = join_lookup(
            summaries.where(is_valid), duplicate_sets, ["digest"], "id"
        )
        shingle_sets = flagged_df.where(
            coalesce("partner", "id") == col("id")
        ).withColumn("set", xxhash64("digest"))
        candidates = materialize(_group_candidates(shingle_sets, num_hot_keys, config))
        candidate_texts = materialize(
            join_lookup(distinct_texts, candidates, ["id", "version"], "text", "inner")
        )
        edges = _find_edges_within_groups(candidate_texts, "text", config).union(
            flagged_df.select("id", "partner")
        )
        output_cols = [col("id").alias("doc_id"), col("size").alias("n_shingles")]
        if config.count_links:
            neighbour_counts = materialize(
                _count_neighbours(candidate_texts, duplicate_sets, config)
            )
            digest = col("digest")
            summaries = with_lookup_column(
                summaries,
                "n_links",
                when(is_valid, digest),
                neighbour_counts,
                lit(0),
                "id",
            )
            output_cols.append(col("n_links"))
        return retain(summaries.select(*output_cols)), retain(
            connected_components(edges)
        )


def _count_neighbours(
    candidates: DataFrame, duplicate_sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Count the other rows with an identical or similar set, per ``digest``. Each pair is compared in just one tile."""
    shingle_sets = (
        keep_first_per_key(candidates, ["digest"], "id")
        .withColumn("id", col("digest"))
        .fillna({"copies": 1})
    )
    is_skewed = F.sum(_row_weight()) > config.tile_shingles
    skewed_groups = (
        candidates.groupBy("group")
        .agg(is_skewed.alias("is_crowded"))
        .where("is_crowded")
    )
    flagged_df = join_lookup(shingle_sets, materialize(skewed_groups), ["group"], "id")
    tiles = _assign_tiles(
        _assign_size_bands(flagged_df, isnull("is_crowded"), lit(True), config), config
    )
    partial_counts = _map_tiles(
        tiles,
        ["text", "copies", "visitor_part"],
        TileRows.link_counts,
        "id binary, n_links long",
        config,
    )
    return (
        partial_counts.union(duplicate_sets.select("digest", col("copies") - 1))
        .groupBy("id")
        .agg(F.sum("n_links").alias("n"))
    )


def _find_frequent_shingles(
    texts: DataFrame, config: JaccardJoinConfig
) -> tuple[np.ndarray, int]:
    """Return the most frequent shingles in descending order of frequency, and how many of them are hot keys.

    This only affects performance: any list of shingles would produce the same matches.
    """

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_slices in batched(split_text_batches(batches), _COMMON_SLICES):
            shingle_arrays = [
                build_shingle_sets(text_slice["text"], config.shingle_words).values
                for text_slice in text_slices
            ]
            sorted_shingles = np.sort(np.concatenate(shingle_arrays))
            shifted = sorted_shingles[_COMMON_DOCUMENTS - 1 :]
            shingles, counts = np.unique(
                shifted[shifted == sorted_shingles[: len(shifted)]], return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "n": counts + _COMMON_DOCUMENTS - 1,
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_frequent_shingles, "shingle long, n long"
    )
    total_counts = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    top_shingles = (
        total_counts.orderBy(desc("n"), "shingle")
        .limit(config.common_shingles)
        .toArrow()
    )
    return as_numpy(top_shingles["shingle"]).view(np.uint64), int(
        (as_numpy(top_shingles["n"]) >= config.hot_documents).sum()
    )


def _summarise_shingle_sets(
    texts: DataFrame, frequent_shingles: np.ndarray, config: JaccardJoinConfig
) -> DataFrame:
    """Replace each text with the ``size``, ``digest``, ``signature`` and ``prefix`` of its shingle set."""
    broadcast_order = texts.sparkSession.sparkContext.broadcast(
        ShingleOrder(frequent_shingles)
    )

    def summarise(batch: pa.Array) -> dict[str, pa.Array | np.ndarray | list[bytes]]:
        shingle_sets = build_shingle_sets(batch, config.shingle_words)
        return {
            "size": shingle_sets.lengths,
            "digest": [
                xxh3_128_digest(shingle_sets[i]) for i in range(len(shingle_sets))
            ],
            "signature": build_bitmap_signatures(
                shingle_sets, config.threshold
            ).to_binary(),
            "prefix": broadcast_order.value.prefixes(
                shingle_sets, config.threshold
            ).to_lists(),
        }

    schema = "size long, digest binary, signature binary, prefix array<long>"
    return with_computed_columns(texts, summarise, schema, "text").drop("text")


def _group_candidates(
    shingle_sets: DataFrame, num_hot_keys: int, config: JaccardJoinConfig
) -> DataFrame:
    """Return the sets that may have a match, each with its candidate ``group``. Matches never cross groups."""
    postings = shingle_sets.select("set", explode("prefix").alias("key"))
    is_hot_key = col("key").between(0, num_hot_keys - 1)
    key_window = Window.partitionBy("key")
    # Near-duplicates share most of their keys. Deriving a bucket's id from its members deduplicates those buckets.
    bucket_id = when(
        count("*").over(key_window) > 1, F.sum(shiftright("set", 24)).over(key_window)
    )
    cold_buckets = (
        postings.where(~is_hot_key).select("set", bucket_id.alias("group")).dropna()
    )
    buckets = cold_buckets.union(postings.where(is_hot_key)).distinct()
    signatures = (
        buckets.join(shingle_sets, "set")
        .select("group", col("set").alias("id"), "size", "signature")
        .distinct()
    )
    groups = connected_components(
        _find_edges_within_groups(materialize(signatures), "signature", config)
    ).toDF("set", "group")
    groups_with_roots = groups.union(
        groups.select("group").distinct().select("group", "group")
    )
    return (
        shingle_sets.join(groups_with_roots, "set")
        .select("id", "version", "size", "digest", "copies", "group")
        .distinct()
    )


def _find_edges_within_groups(
    df: DataFrame, compare_col: str, config: JaccardJoinConfig
) -> DataFrame:
    """Return edges connecting similar rows in each ``group`` of a materialized DataFrame, comparing ``compare_col``."""
    pivot = min_by("id", xxhash64("id")).alias("pivot")
    group_stats = df.groupBy("group").agg(pivot, F.sum(_row_weight()).alias("weight"))
    skewed_groups = materialize(
        group_stats.where(col("weight") > config.tile_shingles).drop("weight")
    )
    if skewed_groups.isEmpty():
        group_tiles = df.withColumns({"tile": col("group"), "resident": lit(True)})
        return _compare_within_tiles(group_tiles, compare_col, config).drop("group")
    with_pivot_df = join_lookup(df, skewed_groups, ["group"], "id")
    pivot_cells = with_pivot_df.dropna(subset="pivot").withColumns(
        {"band": lit(0), "home": col("id") == col("pivot")}
    )
    pivot_edges = materialize(
        _compare_within_tiles(_assign_tiles(pivot_cells, config), compare_col, config)
    )
    resolved_ids = (
        pivot_edges.select("group", "id").distinct().withColumn("is_settled", lit(True))
    )
    flagged_df = join_lookup(
        with_pivot_df, materialize(resolved_ids), ["group", "id"], "size"
    )
    banded_df = _assign_size_bands(
        flagged_df, isnull("pivot"), isnull("is_settled"), config
    )
    return pivot_edges.union(
        _compare_within_tiles(_assign_tiles(banded_df, config), compare_col, config)
    ).drop("group")


def _assign_size_bands(
    df: DataFrame,
    is_single_band: Column,
    is_unresolved: Column,
    config: JaccardJoinConfig,
) -> DataFrame:
    """Assign rows to size bands, such that similar sets fall in the same or adjacent bands.

    Groups flagged by ``is_single_band`` are not split. Otherwise, an unresolved row is assigned to its home band and
    replicated to the next. Resolved rows are already connected, so they only probe their own and both adjacent bands.
    """
    size_band = floor(log("size") / math.log(1.01 / config.threshold))
    bands = when(is_single_band, array(lit(0))).otherwise(
        sequence(when(is_unresolved, size_band).otherwise(size_band - 1), size_band + 1)
    )
    return df.withColumn("band", explode(bands)).withColumn(
        "home", is_single_band | (is_unresolved & (col("band") == size_band))
    )


def _assign_tiles(banded_df: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    skewed_cells = find_skewed_cells(
        banded_df, _CELL_KEYS, _row_weight(), config.tile_shingles
    )
    return with_tiles(banded_df, _CELL_KEYS, skewed_cells, "id").withColumn(
        "tile", xxhash64(*_CELL_KEYS, *TILE_KEYS)
    )


def _row_weight() -> Column:
    return greatest("size", lit(_MIN_ROW_WEIGHT))


def _compare_within_tiles(
    tiles: DataFrame, compare_col: str, config: JaccardJoinConfig
) -> DataFrame:
    return _map_tiles(
        tiles,
        ["group", compare_col],
        TileRows.connections,
        "group long, id long, partner long",
        config,
    )


def _map_tiles(
    tiles: DataFrame,
    columns: Sequence[str],
    func: Callable[[TileRows], pa.Table],
    schema: str,
    config: JaccardJoinConfig,
) -> DataFrame:
    """Repartition by tile and apply ``func`` to batches of complete tiles, about ``tile_shingles`` shingles each."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches, "tile"):
            tile_starts = np.flatnonzero(changes(as_numpy(table["tile"])))
            offsets = [*tile_starts, len(table)]
            for batch_slice in batch_slices(
                np.add.reduceat(as_numpy(table["size"]), tile_starts),
                config.tile_shingles,
            ):
                rows = table[offsets[batch_slice.start] : offsets[batch_slice.stop]]
                yield from func(
                    TileRows(rows, config.shingle_words, config.threshold)
                ).to_batches()

    projected_df = tiles.select("tile", "size", "id", "resident", *columns)
    partitioned_df = projected_df.repartition(
        get_parallelism(tiles.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile", "size", "id").mapInArrow(
        process_partition, schema
    )
