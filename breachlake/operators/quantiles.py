"""Exact column quantiles, computed without sorting.

Spark's exact ``percentile`` collects every distinct value of a column in one task. This module instead builds a
coarse histogram in one scan, finds the buckets that contain the target ranks, and refines only those in the next
scan. Each scan covers all columns and shuffles only counts. Two scans are typical, and five always suffice,
because by then each bucket holds a single distinct double.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, least, posexplode, when

from breachlake.functions.columns import any_of, column
from breachlake.functions.numeric import (
    DOUBLE_BITS,
    round_to_significant_bits,
    nan_to_null,
)
from breachlake.session import materialize, scratch_scope

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A value is an outlier if it lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Bucket precision per scan, in significant bits: 64 buckets per power of two, then 4096 sub-buckets per bucket.
_SCAN_BITS = (7, 19, 31, 43, DOUBLE_BITS)

# Once the buckets left to refine hold at most this many rows, the next scan counts exact values.
FEW_ROWS = 50_000


class ValueBucket(NamedTuple):
    """A histogram bucket with its minimum value, maximum value and row count."""

    low: float
    high: float
    rows: int


class ColumnHistogram:
    """A column's null count and sorted value buckets. Ranks are zero-based."""

    def __init__(self, buckets: Iterable[ValueBucket], nulls: int):
        self.slices = sorted(buckets)
        self.nulls = nulls
        self._ends = list(accumulate(bucket.rows for bucket in self.slices))
        self.count = self._ends[-1] if self._ends else 0

    def slice_at(self, rank: int) -> ValueBucket:
        return self.slices[bisect_right(self._ends, rank)]

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if its bucket is too coarse to resolve it."""
        index = bisect_right(self._ends, rank)
        bucket = self.slices[index]
        end = self._ends[index]
        if bucket.low == bucket.high or rank == end - bucket.rows:
            return bucket.low
        return bucket.high if rank == end - 1 else None


@dataclass(frozen=True)
class ColumnQuantiles:
    """Order statistics of a column. Supports only the quantiles they were computed for."""

    count: int
    nulls: int
    value_at: Callable[[int], float]

    def quantile(self, probability: float) -> float | None:
        """Return the exact quantile using linear interpolation, or None if the column has no values."""
        if self.count == 0:
            return None
        position = (self.count - 1) * probability
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        weight = position - math.floor(position)
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    def clipped(self, lower: float, upper: float) -> ColumnQuantiles:
        """Return the quantiles after clipping. Clipping preserves order, so no rescan is needed."""
        return ColumnQuantiles(
            self.count,
            self.nulls,
            lambda rank: min(max(self.value_at(rank), lower), upper),
        )

    def filled(self, fill_value: float) -> ColumnQuantiles:
        """Return the quantiles after imputing ``fill_value``. Ranks of larger values shift up by the null count."""

        def value_at(rank: int) -> float:
            shifted = (
                self.value_at(rank - self.nulls) if rank >= self.nulls else -math.inf
            )
            unshifted = self.value_at(rank) if rank < self.count else math.inf
            return min(max(fill_value, shifted), unshifted)

        return ColumnQuantiles(self.count + self.nulls, 0, value_at)


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Iterable[float],
    *,
    fillable: bool = False,
) -> dict[str, ColumnQuantiles]:
    """Compute the order statistics for the given quantiles and, if ``fillable``, those needed after ``filled``."""
    probabilities = list(probabilities)

    def get_target_ranks(count: int) -> set[int]:
        return {
            round_fn((count - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }

    def find_unresolved_buckets(hist: ColumnHistogram) -> set[ValueBucket]:
        ranks = get_target_ranks(hist.count)
        if fillable:
            filled_ranks = get_target_ranks(hist.count + hist.nulls)
            ranks |= filled_ranks | {rank - hist.nulls for rank in filled_ranks}
        return {
            hist.slice_at(rank)
            for rank in ranks
            if 0 <= rank < hist.count and hist.value_at(rank) is None
        }

    histograms = _build_histograms(df, columns, find_unresolved_buckets)
    return {
        name: ColumnQuantiles(hist.count, hist.nulls, hist.value_at)
        for name, hist in histograms.items()
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column's non-null values, averaging the middle two for an even count."""
    return {
        name: quantiles.quantile(0.5)
        for name, quantiles in compute_column_quantiles(df, columns, [0.5]).items()
    }


def compute_medians_from_estimates(
    df: DataFrame, estimates: Mapping[str, float | None]
) -> dict[str, float | None]:
    """Compute exact medians, in one scan if the estimates are correct, as they nearly always are for imputed columns."""

    def is_median(name: str) -> Column:
        value, estimate = column(name), estimates[name]
        return 2 * least(
            count_if(value <= estimate), count_if(value >= estimate)
        ) > F.count(value)

    checks = df.agg(*map(is_median, estimates)).first()
    unresolved_cols = [
        name for name, is_correct in zip(estimates, checks) if not is_correct
    ]
    if not unresolved_cols:
        return dict(estimates)
    # Materialize first: the search takes several scans, and ``df`` may be expensive to recompute.
    with scratch_scope(df.sparkSession):
        return {
            **estimates,
            **compute_medians(
                materialize(df.select(*map(column, unresolved_cols))), unresolved_cols
            ),
        }


def compute_bin_thresholds(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Compute midpoint thresholds for roughly equal-frequency bins of each column.

    A value that accounts for more than 1 / ``num_bins`` of the rows gets its own bin. Thresholds come from exact
    counts rather than a sample, so they don't depend on partitioning or row order.
    """

    def find_oversized_buckets(hist: ColumnHistogram) -> set[ValueBucket]:
        return {
            bucket
            for bucket in hist.slices
            if bucket.low < bucket.high and bucket.rows * num_bins > hist.count
        }

    def get_thresholds(hist: ColumnHistogram) -> list[float]:
        thresholds, rows_in_bin = [], 0
        for bucket, next_bucket in pairwise(hist.slices):
            rows_in_bin += bucket.rows
            if (
                len(hist.slices) <= num_bins
                or (rows_in_bin + next_bucket.rows) * num_bins > hist.count
            ):
                thresholds.append(midpoint(bucket.high, next_bucket.low))
                rows_in_bin = 0
        return thresholds

    return {
        name: get_thresholds(hist)
        for name, hist in _build_histograms(df, columns, find_oversized_buckets).items()
    }


def midpoint(lower: float, upper: float) -> float:
    """Return a midpoint such that ``lower <= midpoint < upper``, even for adjacent doubles."""
    middle = (lower + upper) / 2
    return middle if lower <= middle < upper else lower


def _build_histograms(
    df: DataFrame,
    columns: Sequence[str],
    find_buckets_to_refine: Callable[[ColumnHistogram], set[ValueBucket]],
) -> dict[str, ColumnHistogram]:
    """Build a histogram per column, rescanning until ``find_buckets_to_refine`` returns no buckets."""
    values = {name: column(name).cast("double") for name in columns}
    histograms = _scan(df, values, _SCAN_BITS[0]) if values else {}
    for bits in _SCAN_BITS[1:]:
        pending = {
            name: buckets
            for name in histograms
            if (buckets := find_buckets_to_refine(histograms[name]))
        }
        if not pending:
            break
        use_full_precision = (
            sum(bucket.rows for buckets in pending.values() for bucket in buckets)
            <= FEW_ROWS
        )
        masked_values = {
            name: _null_outside_buckets(values[name], buckets)
            for name, buckets in pending.items()
        }
        for name, refined in _scan(
            df, masked_values, DOUBLE_BITS if use_full_precision else bits
        ).items():
            unchanged_buckets = [
                bucket
                for bucket in histograms[name].slices
                if bucket not in pending[name]
            ]
            histograms[name] = ColumnHistogram(
                unchanged_buckets + refined.slices, histograms[name].nulls
            )
    return histograms


def _null_outside_buckets(value: Column, buckets: Iterable[ValueBucket]) -> Column:
    return when(
        any_of(value.between(bucket.low, bucket.high) for bucket in sorted(buckets)),
        value,
    )


def _scan(
    df: DataFrame, values: Mapping[str, Column], bits: int
) -> dict[str, ColumnHistogram]:
    """Count the values per bucket. The result size is bounded by ``bits``, not by the row count."""
    stacked_df = df.select(
        posexplode(array(*values.values())).alias("position", "value")
    )
    value = nan_to_null("value")
    counts_df = stacked_df.groupBy(
        "position", round_to_significant_bits(value, bits)
    ).agg(F.min(value), F.max(value), F.count("*"))
    buckets: list[list[ValueBucket]] = [[] for _ in values]
    null_counts = [0] * len(values)
    for position, _, low, high, count in counts_df.collect():
        if low is None:
            null_counts[position] = count
        else:
            buckets[position].append(ValueBucket(low, high, count))
    return dict(zip(values, map(ColumnHistogram, buckets, null_counts)))
