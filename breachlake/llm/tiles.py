"""Partition the comparisons of a similarity join into tiles of bounded size.

Rows are first assigned to cells. Each row has one primary cell (``home``) and may probe others. A cell compares its
primary rows with each other and with its probe rows. A skewed cell that is too large for one task is split along both
sides into tiles. Each tile has a subset of the primary rows as its build side (``resident``) and a subset of the rows
to compare them with as its probe side (``visitor_part``). Every pair in the cell is compared in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from breachlake.operators.joins import join_lookup
from breachlake.session import materialize

TILE_KEYS = ("resident_part", "visitor_part")

# The probe-side weight limit, as a multiple of the build-side limit.
_VISITOR_FACTOR = 2


def find_skewed_cells(
    df: DataFrame, cell_keys: Sequence[str], weight: Column, max_weight: int
) -> DataFrame:
    """Return a materialized table of the cells to split, with their ``resident_parts`` and ``visitor_parts`` counts."""
    part_counts = df.groupBy(*cell_keys).agg(
        ceil(F.sum(when(col("home"), weight).otherwise(0)) / max_weight).alias(
            "resident_parts"
        ),
        ceil(F.sum(weight) / (_VISITOR_FACTOR * max_weight)).alias("visitor_parts"),
    )
    return materialize(
        part_counts.where(greatest("resident_parts", "visitor_parts") > 1)
    )


def with_tiles(
    df: DataFrame, cell_keys: Sequence[str], skewed_cells: DataFrame, row_key: str
) -> DataFrame:
    """Replicate each row to every tile that needs it, adding the ``TILE_KEYS`` columns and a ``resident`` flag.

    Build-side (``resident``) rows are compared with the tile's other rows, and with each other only where
    ``visitor_part`` is 0. Tiles are assigned by a hash of ``row_key``, so a retried task partitions rows the same way.
    """
    num_build_parts, num_probe_parts = (
        coalesce(name, lit(1)) for name in ("resident_parts", "visitor_parts")
    )
    build_part = when(col("home"), pmod(xxhash64(row_key, lit(1)), num_build_parts))
    is_build_side = build_part.eqNullSafe(col("resident_part"))
    assigned_probe_part = array(pmod(xxhash64(row_key, lit(2)), num_probe_parts))
    all_probe_parts = sequence(lit(0), num_probe_parts - 1)
    return (
        join_lookup(df, skewed_cells, cell_keys, row_key)
        .where(num_build_parts > 0)
        .withColumn(
            "resident_part",
            explode(sequence(zeroifnull(build_part), num_build_parts - 1)),
        )
        .withColumn("resident", is_build_side)
        .withColumn(
            "visitor_part",
            explode(
                when(is_build_side, all_probe_parts).otherwise(assigned_probe_part)
            ),
        )
        .drop("home", "resident_parts", "visitor_parts")
    )
