"""Data profiling: null counts, distinct counts, descriptive statistics and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bround,
    col,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    transform,
    when,
    xxhash64,
)

from breachlake.functions.columns import column, alias_columns
from breachlake.operators.frames import create_literal_table, aggregate_per_column
from breachlake.operators.quantiles import QUARTILES, compute_column_quantiles
from breachlake.session import run_in_parallel

# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
_SKETCH_BITS = 14

# Types that can be cast to double without loss of precision.
_NUMERIC_TYPES = ("double", "float", "int", "smallint", "tinyint", "boolean")


def null_count_list(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns an array of (``column_name``, ``nulls``) structs, one per column."""
    non_null_counts = array(*(F.count(column(name)) for name in columns))
    nulls = transform(non_null_counts, lambda count: F.count("*") - count)
    return arrays_zip(lit(list(columns)), nulls).cast(
        "array<struct<column_name string, nulls bigint>>"
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column in a single scan, returning ``column_name``, ``nulls`` and the total ``num_rows``."""
    counts_df = df.agg(
        null_count_list(columns).alias("null_counts"), F.count("*").alias("num_rows")
    )
    return counts_df.select(inline("null_counts"), "num_rows")


def missingness(counts_df: DataFrame) -> DataFrame:
    """Filter ``null_counts`` output to columns with nulls, adding ``null_pct`` and ``high_missing`` (over 50%)."""
    nulls = col("nulls")
    num_rows = col("num_rows")
    return counts_df.where(nulls > 0).withColumns(
        {
            "null_pct": bround(100 * nulls / num_rows, 2),
            "high_missing": 2 * nulls > num_rows,
        }
    )


def exact_profile(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Profile each column's type and exact row, null and distinct counts in a single scan.

    Columns profiled as text also get an ``example``: the first non-null value by ``order_col``.
    """
    is_null = isnull("text") & isnull("number")
    count_exprs = {
        "num_rows": F.sum("rows"),
        "nulls": F.sum(when(is_null, col("rows"))),
        "distinct_values": count_if(~is_null),
    }
    example = min_by("text", when(isnotnull("text"), col("first"))).alias("example")
    stats_df = (
        _distinct_column_values(df, columns, order_col)
        .groupBy("position")
        .agg(*alias_columns(count_exprs), example)
    )
    dtypes = dict(df.dtypes)
    metadata_rows = [
        (position, name, dtypes[name]) for position, name in enumerate(columns)
    ]
    metadata_df = create_literal_table(
        df.sparkSession,
        metadata_rows,
        "position int, column_name string, column_type string",
    )
    return (
        metadata_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, list(count_exprs))
    )


def _distinct_column_values(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return the distinct values, including null, for each column ``position``.

    Each value has its count (``rows``) and minimum ``order_col`` (``first``). Multiple ``count_distinct`` calls
    in one aggregation would shuffle a field for every column with each value. This approach shuffles only two
    value fields, ``text`` and ``number``.
    """
    dtypes = dict(df.dtypes)
    null_text = lit(None).cast("string").alias("text")
    null_number = lit(None).cast("double").alias("number")

    def build_value_struct(name: str) -> Column:
        if dtypes[name] in _NUMERIC_TYPES:
            return struct(null_text, column(name).cast("double").alias("number"))
        return struct(column(name).cast("string").alias("text"), null_number)

    exploded_values = posexplode(array(*map(build_value_struct, columns))).alias(
        "position", "cell"
    )
    grouped = df.select(column(order_col).alias("first"), exploded_values).groupBy(
        "position", "cell.text", "cell.number"
    )
    return grouped.agg(F.count("*").alias("rows"), F.min("first").alias("first"))


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column in a single scan."""
    num_rows = F.count("*")

    def build_aggregates(name: str) -> dict[str, Column]:
        value = column(name)
        estimate = hll_sketch_estimate(
            hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        )
        return {
            "num_rows": num_rows,
            "nulls": num_rows - F.count(value),
            "distinct_estimate": estimate,
        }

    return aggregate_per_column(df, columns, build_aggregates)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per column of a materialized DataFrame."""
    quantiles_by_column = compute_column_quantiles(df, columns, QUARTILES.values())

    def build_aggregates(name: str) -> dict[str, Column]:
        value = column(name).cast("double")
        return {
            "n": F.count(value),
            "mean": avg(value),
            "std": stddev_samp(value),
            "minimum": F.min(value),
            **{
                label: lit(quantiles_by_column[name].quantile(probability)).cast(
                    "double"
                )
                for label, probability in QUARTILES.items()
            },
            "maximum": F.max(value),
        }

    return aggregate_per_column(df, columns, build_aggregates)


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per column in a single scan."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = column(name).cast("double")
        quartiles = percentile_approx(
            value, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
        return {
            "n": F.count(value),
            "minimum": F.min(value),
            **{label: quartiles[position] for position, label in enumerate(QUARTILES)},
            "maximum": F.max(value),
        }

    return aggregate_per_column(df, columns, build_aggregates)


def preview(df: DataFrame, order_col: str, head_size: int, tail_size: int) -> DataFrame:
    """Return head and tail rows by the unique ``order_col``, labelled by ``edge`` and numbered by ``line`` in each.

    The keys are found by scanning only that column. Because they are its lowest and highest values, filtering
    on them prunes nearly all row groups.
    """
    keys_df = df.select(order_col)
    head_rows, tail_rows = run_in_parallel(
        df.sparkSession,
        lambda: keys_df.orderBy(order_col).take(head_size),
        lambda: keys_df.orderBy(desc(order_col)).take(tail_size),
    )
    rows_by_edge = {"head": head_rows, "tail": reversed(tail_rows)}
    preview_keys = [
        (edge, row_number, row[order_col])
        for edge, rows in rows_by_edge.items()
        for row_number, row in enumerate(rows, 1)
    ]
    preview_keys_df = create_literal_table(
        df.sparkSession,
        preview_keys,
        f"edge string, line int, {keys_df.schema.toDDL()}",
    )
    filtered_df = df.where(col(order_col).isin([key for *_, key in preview_keys]))
    return preview_keys_df.join(filtered_df, order_col).select(
        "edge", "line", *df.columns
    )
