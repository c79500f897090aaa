"""Local and distributed connected components over edge lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from breachlake.functions.columns import explode_to_rows
from breachlake.llm.tasks import prepare_workers
from breachlake.operators.joins import join_lookup
from breachlake.session import materialize, scratch_scope

# At or below this many edges (16 bytes each), finish in a single task instead of iterating further.
FEW_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute a materialized mapping of ``id`` to ``component`` from (``id``, ``partner``) edges.

    Each component is labelled with its minimum id, which has no row of its own. Uses the alternating large-star and
    small-star algorithm (Kiveris et al., 2014), which converges in few iterations even on long chains and never
    increases the edge count. Neighbours are only aggregated to their minimum, so nodes can have any degree.
    """
    prepare_workers(edges.sparkSession)
    with scratch_scope(edges.sparkSession) as persist_result:
        edges = materialize(_canonicalize_edges(edges))
        while edges.count() > FEW_LINKS:
            if _is_star_forest(edges):
                return persist_result(edges.withColumnRenamed("partner", "component"))
            large_star = _with_min_neighbour(edges, "partner").select(
                "id", coalesce("lowest", "partner").alias("partner")
            )
            source_id = when(col("partner") == col("lowest"), col("id")).otherwise(
                col("partner")
            )
            small_star = (
                _with_min_neighbour(materialize(large_star), "id")
                .select(source_id, "lowest")
                .toDF("id", "partner")
            )
            edges = materialize(_canonicalize_edges(small_star))
        return persist_result(
            edges.coalesce(1).mapInArrow(
                _resolve_components_locally, "id long, component long"
            )
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components joined by each edge. On input and output, a label is its component's minimum index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack(batch.columns) for batch in batches]:
        ids, indices = np.unique(np.concatenate(edges), return_inverse=True)
        components = ids[merge_labels(np.arange(len(ids)), *indices.reshape(-1, 2).T)]
        yield pa.record_batch({"id": ids, "component": components}).filter(
            ids != components
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``id`` > ``partner``, and deduplicate."""
    non_loops = edges.where(col("id") != col("partner"))
    return non_loops.select(
        greatest("id", "partner").alias("id"), least("id", "partner").alias("partner")
    ).distinct()


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of the node in column ``end``, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(col("id").alias(end)).agg(
        F.min("partner").alias("lowest")
    )
    return join_lookup(
        edges,
        materialize(min_neighbours),
        [end],
        "id" if end == "partner" else "partner",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        explode_to_rows(node=[col("id"), col("partner")], is_larger=[True, False])
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_larger") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.where("is_inner").count() == 0
