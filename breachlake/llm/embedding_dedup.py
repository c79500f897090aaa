"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Two unit vectors with cosine similarity at least t lie within squared distance 2 - 2t. After a rotation, their
coordinates are split into blocks, and each block gets a share of that bound in proportion to its dimensions. At least
one block must stay within its share, so range-joining every block finds all similar pairs. Candidates are verified by
exact cosine similarity, and a pair is counted only in the first block that finds it.

Each block's range join partitions its subspace into grid cells, with more cells for labels that have more rows. A
vector is assigned to its home cell and replicated to the higher-numbered cells within range. Pairs are never shuffled:
a task returns only each vector's neighbour count and one edge for computing connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    lit,
    lpad,
    size,
    unhex,
    when,
    xxhash64,
)

from breachlake.llm.arrays import as_numpy, combine_chunks
from breachlake.llm.components import connected_components, merge_labels
from breachlake.llm.tasks import prepare_workers, with_lookup_column
from breachlake.llm.tiles import TILE_KEYS, find_skewed_cells, with_tiles
from breachlake.operators.joins import join_lookup
from breachlake.session import materialize, get_parallelism, scratch_scope

# Rotated unit vectors are quantized to integers at this scale. This makes block distances exact, so all tasks agree
# on which block is the first to find a pair.
_QUANTIZATION_SCALE = 2**14

_SPACE_KEYS = ("label", "dimensions")
_CELL_KEYS = (*_SPACE_KEYS, "block", "cell")
_PROBE_BATCH_SIZE = 128
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CosineJoinConfig:
    """Settings for the cosine similarity join. Only ``threshold`` affects the result.

    threshold: minimum cosine similarity for two vectors to match.
    block_dimensions: approximate number of dimensions per block.
    cell_rows: target number of vectors per cell.
    """

    threshold: float = 0.93
    block_dimensions: int = 8
    cell_rows: int = 4096
    seed: int = 0

    def blocks(self, dimensions: int) -> list[slice]:
        num_blocks = math.ceil(dimensions / self.block_dimensions)
        return [
            slice(dimensions * i // num_blocks, dimensions * (i + 1) // num_blocks)
            for i in range(num_blocks)
        ]

    def budget(self, block: slice, dimensions: int) -> float:
        """Return the block's share of the squared distance bound, padded for quantization error."""
        radius = (
            _QUANTIZATION_SCALE * math.sqrt(max(2 - 2 * self.threshold, 0))
            + math.sqrt(dimensions)
            + 1
        )
        return radius**2 * (block.stop - block.start) / dimensions


def with_embedding_clusters(
    df: DataFrame, config: CosineJoinConfig = CosineJoinConfig()
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Similarity is computed in double precision. All rows are preserved, and these columns are added or replaced:

    - ``n_links``: the number of other rows that match directly.
    - ``component_id``: the smallest ``vec_id`` in the row's connected component.
    - ``kept``: whether ``component_id`` equals the row's ``vec_id``.

    A row never matches if its id or label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different lengths don't match. Duplicate rows match each other, and rows that share an id
    share a component. A row with a null id has a null component and is kept.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    with scratch_scope(spark) as retain:
        valid_df = df.where(_is_valid_embedding()).select(
            _dedup_key().alias("key"),
            col("vec_id").cast("long").alias("id"),
            "label",
            "embedding",
        )
        deduped_df = valid_df.groupBy("key", "label", "embedding").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
        distinct_df = materialize(
            deduped_df.withColumn("dimensions", size("embedding"))
        )
        edges = materialize(_find_similarity_edges(distinct_df, config))
        duplicate_counts = distinct_df.select(
            "key", "id", (col("copies") - 1).alias("n_links")
        )
        by_key = duplicate_counts.unionByName(edges.drop("partner")).groupBy("key")
        key_stats = materialize(
            by_key.agg(F.sum("n_links").alias("n_links"), F.min("id").alias("partner"))
        )
        duplicate_edges = join_lookup(
            valid_df.select("key", "id"), key_stats.drop("n_links"), ["key"], "id"
        )
        components = retain(
            connected_components(
                edges.select("id", "partner").union(
                    duplicate_edges.select("id", "partner")
                )
            )
        )
        neighbour_counts = retain(key_stats.where(col("n_links") > 0).drop("partner"))
    with_counts_df = with_lookup_column(
        df,
        "n_links",
        when(_is_valid_embedding(), _dedup_key()),
        neighbour_counts,
        lit(0),
        "vec_id",
    )
    vec_id = col("vec_id").cast("long")
    clustered_df = with_lookup_column(
        with_counts_df, "component_id", vec_id, components, vec_id, "embedding"
    )
    return clustered_df.withColumn("kept", vec_id.eqNullSafe(col("component_id")))


def _find_similarity_edges(
    distinct_df: DataFrame, config: CosineJoinConfig
) -> DataFrame:
    """Return each matched vector's ``key``, ``id``, ``n_links`` and a ``partner`` in its component, per tile."""
    passthrough_cols = distinct_df.columns

    def count_cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = pa.Table.from_batches(
                _assign_cells(batch, _SPACE_KEYS, config)
            )
            yield from assignments.group_by(
                [*_CELL_KEYS, "home"], use_threads=False
            ).aggregate([([], "count_all")]).to_batches()

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_cells(batch, passthrough_cols, config)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config)

    with_counts_df = join_lookup(
        distinct_df,
        materialize(distinct_df.groupBy(*_SPACE_KEYS).count()),
        _SPACE_KEYS,
        "key",
    )
    cell_cols = {
        "block": lit(0).cast("long"),
        "cell": lit(0).cast("long"),
        "home": lit(True),
    }
    counts_schema = (
        distinct_df.select(*_SPACE_KEYS)
        .withColumns({**cell_cols, "count_all": lit(0).cast("long")})
        .schema
    )
    skewed_cells = find_skewed_cells(
        with_counts_df.mapInArrow(count_cell_rows, counts_schema),
        _CELL_KEYS,
        col("count_all"),
        2 * config.cell_rows,
    )
    tiles = with_tiles(
        with_counts_df.mapInArrow(
            replicate_to_cells, distinct_df.withColumns(cell_cols).schema
        ),
        _CELL_KEYS,
        skewed_cells,
        "key",
    )
    partitioned_df = tiles.repartition(
        get_parallelism(distinct_df.sparkSession), *_CELL_KEYS, *TILE_KEYS
    )
    return partitioned_df.groupBy(*_CELL_KEYS, *TILE_KEYS).applyInArrow(
        find_edges, "key binary, id long, n_links long, partner long"
    )


def _assign_cells(
    batch: pa.RecordBatch, passthrough_cols: Sequence[str], config: CosineJoinConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each row's ``passthrough_cols`` once per assigned ``block`` and ``cell``, flagging its ``home`` cells."""
    depths = np.ceil(
        np.log2(np.maximum(as_numpy(batch["count"]) / config.cell_rows, 1))
    ).astype(int)
    grid_shapes = np.stack([as_numpy(batch["dimensions"]), depths], axis=1)
    for dimensions, depth in np.unique(grid_shapes, axis=0).tolist():
        grid_batch = batch.filter((grid_shapes == (dimensions, depth)).all(axis=1))
        for start in range(0, len(grid_batch), _ROW_BATCH_SIZE):
            rows = grid_batch.slice(start, _ROW_BATCH_SIZE)
            rotated = _rotate_and_quantize(
                _to_scaled_matrix(rows["embedding"]), config.seed
            )
            for block_idx, block in enumerate(config.blocks(dimensions)):
                max_sq_dist = config.budget(block, dimensions)
                stddev = _QUANTIZATION_SCALE / math.sqrt(dimensions)
                row_idx, cell_ids, is_home = cells_in_range(
                    rotated[:, block], max_sq_dist, depth, stddev
                )
                columns = [
                    *rows.select(list(passthrough_cols)).take(row_idx).columns,
                    np.full(len(row_idx), block_idx),
                    cell_ids,
                    is_home,
                ]
                yield pa.record_batch(
                    columns, [*passthrough_cols, "block", "cell", "home"]
                )


def cells_in_range(
    points: np.ndarray, max_sq_dist: float, depth: int, stddev: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's home cell and the higher-numbered cells within squared distance ``max_sq_dist``.

    The space is bisected ``depth`` times, axis by axis, at quantiles of a normal distribution with the given
    ``stddev``. Returns parallel arrays of point indices, cell ids and home-cell flags.
    """
    point_idx = np.arange(len(points))
    cell_ids = np.zeros(len(points), np.int64)
    sq_dist = np.zeros(len(points))
    is_home = np.ones(len(points), bool)
    for axis in range(min(depth, points.shape[1])):
        num_bins = 2 ** len(range(axis, depth, points.shape[1]))
        bin_edges = np.array(
            [-np.inf, *NormalDist(0, stddev).quantiles(num_bins), np.inf]
        )
        coords = points[point_idx, axis, None]
        next_sq_dist = (
            sq_dist[:, None]
            + np.maximum(np.maximum(bin_edges[:-1] - coords, coords - bin_edges[1:]), 0)
            ** 2
        )
        home_bin = np.searchsorted(bin_edges, coords, "right") - 1
        entry_idx, bin_idx = np.nonzero(
            (next_sq_dist <= max_sq_dist)
            & (~is_home[:, None] | (np.arange(num_bins) >= home_bin))
        )
        point_idx = point_idx[entry_idx]
        cell_ids = cell_ids[entry_idx] * num_bins + bin_idx
        sq_dist = next_sq_dist[entry_idx, bin_idx]
        is_home = is_home[entry_idx] & (bin_idx == home_bin[entry_idx, 0])
    return point_idx, cell_ids, is_home


def _find_tile_edges(tile: pa.Table, config: CosineJoinConfig) -> pa.Table:
    copies = as_numpy(tile["copies"])
    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for probe_idx, build_idx, matches in _verify_candidates(tile, config):
        n_links[probe_idx] += matches @ copies[build_idx]
        n_links[build_idx] += copies[probe_idx] @ matches
        probe_pos, build_pos = np.nonzero(
            matches & (labels[probe_idx, None] != labels[build_idx])
        )
        labels = merge_labels(labels, probe_idx[probe_pos], build_idx[build_pos])
    result = tile.select(["key", "id"]).append_column("n_links", pa.array(n_links))
    return result.append_column("partner", tile["id"].take(labels)).filter(n_links > 0)


def _verify_candidates(
    tile: pa.Table, config: CosineJoinConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Verify candidate pairs by exact cosine similarity, excluding pairs that an earlier block finds.

    Yields batches of probe indices, build-side (``resident``) indices and their boolean match matrix.
    """
    vectors = _to_scaled_matrix(tile["embedding"])
    rotated = _rotate_and_quantize(vectors, config.seed)
    norms = np.linalg.norm(vectors, axis=1)
    dimensions = vectors.shape[1]
    *prior_blocks, block = config.blocks(dimensions)[: tile["block"][0].as_py() + 1]
    is_build_side = as_numpy(tile["resident"])
    max_sq_dist = config.budget(block, dimensions)
    include_self_join = tile["visitor_part"][0].as_py() == 0
    for probe_idx, build_idx, matches in _range_join(
        rotated[:, block], max_sq_dist, is_build_side, include_self_join
    ):
        matches &= (
            vectors[probe_idx]
            @ vectors[build_idx].T
            / np.outer(norms[probe_idx], norms[build_idx])
            >= config.threshold
        )
        for prior_block in prior_blocks:
            probe_idx, build_idx, matches = _drop_empty_rows_and_columns(
                probe_idx, build_idx, matches
            )
            matches &= ~_within_distance(
                rotated[probe_idx, prior_block],
                rotated[build_idx, prior_block],
                config.budget(prior_block, dimensions),
            )
        yield probe_idx, build_idx, matches


def _range_join(
    points: np.ndarray,
    max_sq_dist: float,
    is_build_side: np.ndarray,
    include_self_join: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sweep along the first axis, comparing each probe batch with the build-side points in range on that axis."""
    order = np.argsort(points[:, 0], kind="stable")
    rank = np.argsort(order)
    all_build_idx = order[is_build_side[order]]
    all_probe_idx = order if include_self_join else order[~is_build_side[order]]
    build_coords = points[all_build_idx, 0]
    for start in range(0, len(all_probe_idx), _PROBE_BATCH_SIZE):
        probe_idx = all_probe_idx[start : start + _PROBE_BATCH_SIZE]
        radius = math.sqrt(max_sq_dist) + 1
        lookahead = 1 if is_build_side[probe_idx].all() else radius
        low, high = np.searchsorted(
            build_coords,
            [points[probe_idx[0], 0] - radius, points[probe_idx[-1], 0] + lookahead],
        )
        build_idx = all_build_idx[low:high]
        in_range = _within_distance(points[probe_idx], points[build_idx], max_sq_dist)
        probe_idx, build_idx, in_range = _drop_empty_rows_and_columns(
            probe_idx, build_idx, in_range
        )
        # Emit each pair of build-side points only once, with the later one in sort order as the probe.
        in_range &= ~is_build_side[probe_idx, None] | (
            rank[probe_idx, None] > rank[build_idx]
        )
        yield _drop_empty_rows_and_columns(probe_idx, build_idx, in_range)


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Return a mask of the pairs within squared distance ``max_sq_dist``, using a single matrix product."""
    augmented_left = np.column_stack(
        [left, np.square(left).sum(axis=1), np.ones(len(left))]
    )
    augmented_right = np.column_stack(
        [-2 * right, np.ones(len(right)), np.square(right).sum(axis=1)]
    )
    return augmented_left @ augmented_right.T <= max_sq_dist


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = matrix.any(axis=1)
    column_mask = matrix.any(axis=0)
    return rows[row_mask], columns[column_mask], matrix[row_mask][:, column_mask]


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each vector is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    vectors = (
        as_numpy(combine_chunks(column).flatten())
        .astype(np.float64)
        .reshape(len(column), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate_and_quantize(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Normalise and rotate the vectors, then quantize them at ``_QUANTIZATION_SCALE``.

    The matrix product has integer-valued operands, so the result does not depend on summation order.
    """
    unit_vectors = np.rint(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * 2**26
    )
    return np.rint(
        unit_vectors
        @ _rotation_matrix(vectors.shape[1], seed)
        * (_QUANTIZATION_SCALE / 2**52)
    )


@lru_cache(maxsize=4)
def _rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    orthogonal, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    return np.rint(orthogonal * 2**26)


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return (
        isnotnull("vec_id")
        & isnotnull("label")
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _dedup_key() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), "label", "embedding")), 16, "0")
        for seed in (1, 2)
    )
    return unhex(concat(*hex_hashes))
