"""Running totals and row numbers per group, without sorting a large group in one task.

A window partitioned by group sends the whole group to one task, so it is used only when all groups are small.
Otherwise the rows are range-partitioned into blocks of similar size. A row's running total is then the total of
its group's preceding blocks plus a window sum over its own block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from breachlake.functions.columns import ColumnOrName
from breachlake.operators.joins import join_null_safe
from breachlake.session import materialize, get_parallelism

# Maximum number of rows per group to sort in a single task.
WINDOW_ROWS = 1_000_000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weights: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total`` for each weight.

    ``df`` should be materialized, as it is read more than once, and ``order`` must be unique within a group.
    Only rows matching the ``keep`` predicate are returned. It is first used to prune whole blocks before
    sorting, so it must hold for a block's sums whenever it holds for any row in that block.
    """
    keep = lit(True) if keep is None else keep
    num_rows = df.count()
    if (
        num_rows <= WINDOW_ROWS
        or df.groupBy(*keys).count().where(col("count") > WINDOW_ROWS).isEmpty()
    ):
        return _with_window_totals(df, keys, order, weights).where(keep)
    num_blocks = max(
        math.ceil(num_rows / WINDOW_ROWS), get_parallelism(df.sparkSession)
    )
    partitioned_df = df.repartitionByRange(num_blocks, *keys, *order)
    # Range boundaries are sampled, so materialize the blocks to keep their assignment stable.
    blocks_df = materialize(partitioned_df.withColumn("_block", spark_partition_id()))
    return _with_blockwise_totals(blocks_df, keys, order, weights, keep).where(keep)


def with_place(df: DataFrame, keys: Sequence[str], *order: ColumnOrName) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Has the same preconditions as ``with_running_totals``."""
    totals_df = with_running_totals(
        df.withColumn("place", lit(1)), keys, order, ["place"]
    )
    return totals_df.select(
        *df.columns, (col("place_before") + 1).cast("int").alias("place")
    )


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in weights:
        totals[f"{name}_before"] = F.sum(name).over(running_window) - col(name)
        totals[f"{name}_total"] = F.sum(name).over(full_window)
    return df.withColumns(totals)


def _with_blockwise_totals(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weights: Sequence[str],
    keep: Column,
) -> DataFrame:
    block_keys = [*keys, "_block"]
    sums_df = blocks_df.groupBy(*block_keys).agg(
        lit(1).alias("_parts"), *(F.sum(name).alias(name) for name in weights)
    )
    multi_block_df = _with_window_totals(
        sums_df, keys, ["_block"], ["_parts", *weights]
    ).where(col("_parts_total") > 1)
    total_cols = [
        f"{name}_{suffix}" for name in weights for suffix in ("before", "total")
    ]
    offsets_df = multi_block_df.select(
        *block_keys, struct(*total_cols, keep.alias("wanted")).alias("_offset")
    )
    # Safe to broadcast: only a block's first and last groups can span blocks, giving at most two offsets per block.
    joined_df = join_null_safe(blocks_df, broadcast(offsets_df), block_keys, "left")
    local_totals_df = _with_window_totals(
        joined_df.where(coalesce("_offset.wanted", lit(True))),
        block_keys,
        order,
        weights,
    )
    group_totals = {}
    for name in weights:
        group_totals[f"{name}_before"] = col(f"{name}_before") + coalesce(
            f"_offset.{name}_before", lit(0)
        )
        group_totals[f"{name}_total"] = coalesce(
            f"_offset.{name}_total", f"{name}_total"
        )
    return local_totals_df.withColumns(group_totals).drop("_block", "_offset")
