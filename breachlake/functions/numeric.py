"""Numeric expressions for flags, binning, ratios and clipping, with explicit null handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, nanvl, try_divide, when

from breachlake.functions.columns import ColumnOrName, column

DOUBLE_BITS = 53

# Larger magnitudes would overflow in ``round_to_significant_bits``.
_MAX_SPLITTABLE_VALUE = 1e290

Bound = Column | float | None


def nan_to_null(col: ColumnOrName) -> Column:
    return nanvl(column(col), lit(None))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if either operand is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clipped(col: ColumnOrName, lower: Bound, upper: Bound) -> Column:
    """Clip values to the given bounds. Null values are preserved and null bounds are ignored."""
    value = column(col)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def is_out_of_bounds(col: ColumnOrName, lower: Bound, upper: Bound) -> Column:
    """Check whether the value is strictly outside the bounds. Null input returns false."""
    value = column(col)
    return coalesce((value < lower) | (value > upper), lit(False))


def band(
    col: ColumnOrName,
    upper_bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str,
) -> Column:
    """Return the label of the first bin whose upper bound exceeds the value. The last bin is unbounded."""
    value = column(col)
    case_expr = when(value.isNull(), null_label)
    for upper_bound, label in zip(upper_bounds, labels):
        case_expr = case_expr.when(value < upper_bound, label)
    return case_expr.otherwise(labels[-1])


def ordinal_encode(col: ColumnOrName, categories: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``categories``, or -1 if it is null or not listed."""
    return (
        coalesce(array_position(lit(list(categories)), column(col)).cast("int"), lit(0))
        - 1
    )


def round_to_significant_bits(col: Column, bits: int) -> Column:
    """Round to the nearest double with ``bits`` significant bits, using Veltkamp splitting.

    Rounding is monotonic and each result covers a contiguous range of values, so it can be used for
    order-preserving bucketing without knowing the data distribution.
    """
    if bits >= DOUBLE_BITS:
        return col
    bounded = clipped(col, -_MAX_SPLITTABLE_VALUE, _MAX_SPLITTABLE_VALUE)
    scaled = bounded * (2.0 ** (DOUBLE_BITS - bits) + 1)
    return scaled - (scaled - bounded)
