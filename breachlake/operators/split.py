"""A stratified train/test split with exact sizes, deterministic across runs and clusters.

Within each class, the rows with the lowest key hashes form the test set. Instead of sorting, the cutoff (the last
test row) is found by counting rows per hash prefix, adding three hex digits per scan. The split itself is then a
comparison with that cutoff, so it needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat_ws, lit, md5, struct, substring, when

from breachlake.functions.columns import ColumnOrName, Scalar, any_of, column
from breachlake.operators.ranks import with_running_totals

SPLIT = "split"
TRAIN = "train"
TEST = "test"
FOLD = "fold"

# Once at most this many rows share the hash prefix of a class's cutoff, they are compared individually.
FEW_ROWS = 10_000

_DIGITS_PER_SCAN = 3
_HASH_DIGITS = 32


class _SplitBoundary(NamedTuple):
    """The hash bucket containing a class's test cutoff, with its total and test row counts."""

    cell: Any
    rows: int
    wanted: int


def with_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float,
    seed: int,
    order: ColumnOrName | None = None,
) -> DataFrame:
    """Add a ``split`` column: 'test' for ``test_share`` of each class, otherwise 'train'.

    Expects a materialized DataFrame with one row per key. The hash is the MD5 of ``<key>:<seed>``. Null and empty
    keys have the same hash; the integer column ``order`` breaks the tie, and without it null sorts first.
    """
    digest = _digest(key, seed)
    position = _sort_position(
        digest, col(key).isNotNull() if order is None else column(order)
    )
    cutoffs = _find_test_cutoffs(
        df.select(col(label).alias("class"), position.alias("position")), test_share
    )
    is_test = any_of(
        col(label).eqNullSafe(value)
        & (position <= _sort_position(lit(cutoff.digest), lit(cutoff.tie)))
        for value, cutoff in cutoffs.items()
    )
    return df.withColumn(SPLIT, when(is_test, TEST).otherwise(TRAIN))


def part(df: DataFrame, name: str) -> DataFrame:
    """Filter the output of ``with_split`` to the train or test rows."""
    return df.where(col(SPLIT) == name)


def with_folds(
    df: DataFrame, key: str, label: str, num_folds: int, seed: int, order: str
) -> DataFrame:
    """Add ``fold`` to a materialized DataFrame, assigning each class's rows round-robin in the split's hash order."""
    hashed_df = df.withColumns({"_digest": _digest(key, seed), "_row": lit(1)})
    numbered_df = with_running_totals(hashed_df, [label], ["_digest", order], ["_row"])
    return numbered_df.select(
        *df.columns, (col("_row_before") % num_folds).cast("int").alias(FOLD)
    )


def _digest(key: str, seed: int) -> Column:
    return md5(concat_ws("", key, lit(f":{seed}")))


def _sort_position(digest: Column, tiebreaker: Column) -> Column:
    return struct(digest.alias("digest"), tiebreaker.cast("bigint").alias("tie"))


def _find_test_cutoffs(hashed_df: DataFrame, test_share: float) -> dict[Scalar, Row]:
    prefix_length = _DIGITS_PER_SCAN
    boundaries = {}
    for value, buckets in _count(hashed_df, _hash_prefix(prefix_length)).items():
        if num_test_rows := round(
            test_share * sum(num_rows for _, num_rows in buckets)
        ):
            boundaries[value] = _find_boundary(buckets, num_test_rows)
    while prefix_length < _HASH_DIGITS and any(
        boundary.rows > FEW_ROWS for boundary in boundaries.values()
    ):
        prefix_length += _DIGITS_PER_SCAN
        boundaries = _refine_boundaries(
            hashed_df, boundaries, _hash_prefix(prefix_length)
        )
    return (
        {
            value: boundary.cell
            for value, boundary in _refine_boundaries(
                hashed_df, boundaries, col("position")
            ).items()
        }
        if boundaries
        else {}
    )


def _hash_prefix(length: int) -> Column:
    return substring("position.digest", 1, length)


def _refine_boundaries(
    hashed_df: DataFrame, boundaries: Mapping[Scalar, _SplitBoundary], cell: Column
) -> dict[Scalar, _SplitBoundary]:
    in_boundary = any_of(
        col("class").eqNullSafe(value)
        & col("position.digest").startswith(boundary.cell)
        for value, boundary in boundaries.items()
    )
    return {
        value: _find_boundary(buckets, boundaries[value].wanted)
        for value, buckets in _count(hashed_df.where(in_boundary), cell).items()
    }


def _count(hashed_df: DataFrame, cell: Column) -> dict[Scalar, list[tuple[Any, int]]]:
    """Collect row counts by class and bucket: at most 4096 prefixes or ``FEW_ROWS`` individual rows per class."""
    buckets_by_class = defaultdict(list)
    for value, bucket, num_rows in (
        hashed_df.groupBy("class", cell.alias("cell")).count().collect()
    ):
        buckets_by_class[value].append((bucket, num_rows))
    return buckets_by_class


def _find_boundary(
    buckets: list[tuple[Any, int]], num_test_rows: int
) -> _SplitBoundary:
    for bucket, num_rows in sorted(buckets):
        if num_test_rows <= num_rows:
            return _SplitBoundary(bucket, num_rows, num_test_rows)
        num_test_rows -= num_rows
    raise ValueError("More test rows are wanted than the class has.")
