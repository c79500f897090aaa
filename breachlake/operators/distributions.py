"""Exact per-group distributions: medians, box plots, cumulative distributions and histograms.

Rows are pre-aggregated into value counts per group, so a frequent value is shuffled only once per task.
Spark's built-in ``median`` is avoided because it buffers all of a group's values in a single task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from breachlake.functions.columns import ColumnOrName, any_of, column, alias_columns
from breachlake.functions.numeric import is_out_of_bounds, ratio_or_zero
from breachlake.operators.joins import join_lookup
from breachlake.operators.quantiles import IQR_MULTIPLIER, QUARTILES
from breachlake.operators.ranks import with_running_totals
from breachlake.session import materialize, get_parallelism

# Tied values are numbered in runs of this length to spread a very frequent value across tasks and avoid skew.
POSITIONS_PER_RUN = 100_000


def group_summaries(
    df: DataFrame,
    keys: Sequence[str],
    median_cols: Mapping[str, ColumnOrName],
    **sum_cols: ColumnOrName,
) -> DataFrame:
    """Compute row counts, exact medians and sums per group in a single scan of the input.

    Returns ``num_rows``, ``<name>_count`` and ``<name>_median`` for each of ``median_cols``, and the sum of each of
    ``sum_cols``. Nulls are ignored; if there are no non-null values, the count is 0 and the median or sum is null.
    """
    values = array(
        *(column(measure).cast("double") for measure in median_cols.values())
    )
    sum_inputs = {
        "num_rows": lit(1),
        **{name: column(sum_col) for name, sum_col in sum_cols.items()},
    }
    exploded_df = df.select(
        *keys, *alias_columns(sum_inputs), posexplode(values).alias("measure", "value")
    )
    counts_df = exploded_df.groupBy(*keys, "measure", "value").agg(
        count("value").alias("n"), *(F.sum(name).alias(name) for name in sum_inputs)
    )
    # Keep the single row of an all-null measure, because it holds the group totals.
    row_filter = _is_quantile_neighbour(0.5) | (col("n_total") == 0)
    neighbours_df = with_running_totals(
        materialize(counts_df),
        [*keys, "measure"],
        ["value"],
        ["n", *sum_inputs],
        keep=row_filter,
    )
    agg_exprs = {name: F.max(f"{name}_total") for name in sum_inputs}
    for position, name in enumerate(median_cols):
        is_current_measure = col("measure") == position
        agg_exprs[f"{name}_count"] = F.max(when(is_current_measure, col("n_total")))
        agg_exprs[f"{name}_median"] = _interpolate_quantile(0.5, is_current_measure)
    return neighbours_df.groupBy(*keys).agg(*alias_columns(agg_exprs))


def box_statistics(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the count ``n``, quartiles, whiskers and outlier count for each non-null group.

    A whisker is the most extreme value on or within its fence, or the quartile if that is more extreme.
    """
    counts_df = _value_counts(df.dropna(subset=[key]), [key], value_col)
    is_outlier = is_out_of_bounds("value", col("lower_fence"), col("upper_fence"))
    inlier = when(~is_outlier, col("value"))
    return (
        join_lookup(
            counts_df, _compute_fences(counts_df, key), [key], spread_by="value"
        )
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            least(F.min(inlier), F.max("q1")).alias("whisker_low"),
            greatest(F.max(inlier), F.max("q3")).alias("whisker_high"),
            F.sum(when(is_outlier, col("n")).otherwise(0)).alias("outliers"),
        )
    )


def outlier_rows(df: DataFrame, key: str, value_col: str, row_id: str) -> DataFrame:
    """Return rows strictly outside their non-null group's IQR fences, with both fences and the ``side``."""
    non_null_df = materialize(df.dropna(subset=[key, value_col]))
    joined_df = join_lookup(
        non_null_df,
        _compute_fences(_value_counts(non_null_df, [key], value_col), key),
        [key],
        spread_by=row_id,
    )
    lower = col("lower_fence")
    upper = col("upper_fence")
    side = when(col(value_col) < lower, "low").otherwise("high")
    return joined_df.where(is_out_of_bounds(value_col, lower, upper)).select(
        *df.columns, lower, upper, side.alias("side")
    )


def cumulative_distribution(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return one row per non-null value, with its ``sorted_position`` and ``cumulative_share`` (0 to 1) by group."""
    ranked_df = with_running_totals(
        _value_counts(df, [key], value_col), [key], ["value"], ["n"]
    )
    first_position = col("n_before") + 1
    last_position = col("n_before") + col("n")
    run_start = col("run_start")
    runs_df = ranked_df.withColumn(
        "run_start",
        explode(sequence(first_position, last_position, lit(POSITIONS_PER_RUN))),
    )
    # Set the partition count explicitly: runs are tiny until exploded, so AQE would coalesce the partitions.
    repartitioned_df = runs_df.repartition(
        get_parallelism(df.sparkSession), key, run_start
    )
    positions = sequence(
        run_start, least(run_start + (POSITIONS_PER_RUN - 1), last_position)
    )
    return repartitioned_df.withColumn("sorted_position", explode(positions)).select(
        key,
        "sorted_position",
        col("value").alias(value_col),
        ratio_or_zero(col("sorted_position") - 1, col("n_total") - 1).alias(
            "cumulative_share"
        ),
    )


def histogram(df: DataFrame, key: str, value_col: str, num_bins: int) -> DataFrame:
    """Compute counts ``n`` for ``num_bins`` equal-width bins between each non-null group's minimum and maximum.

    Empty bins are included and the maximum falls in the last bin. A constant group is centred in a range of width 1.
    """
    counts_df = _value_counts(df.dropna(subset=[key]), [key], value_col)
    min_value = F.min("value")
    max_value = F.max("value")
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = materialize(
        counts_df.groupBy(key).agg(
            (min_value - margin).alias("low"), (max_value + margin).alias("high")
        )
    )
    low = col("low")
    range_width = col("high") - col("low")
    bin_index = col("bin")
    n = col("n")
    binned_df = join_lookup(counts_df, ranges_df, [key], spread_by="value").withColumn(
        "bin",
        least(floor(num_bins * (col("value") - low) / range_width), lit(num_bins - 1)),
    )
    bin_counts = array(
        *(
            F.sum(when(bin_index == position, n).otherwise(0))
            for position in range(num_bins)
        )
    )
    bin_counts_df = binned_df.groupBy(key, "low", "high").agg(
        bin_counts.alias("heights")
    )
    return bin_counts_df.select("*", posexplode("heights").alias("bin", "n")).select(
        key,
        "bin",
        (low + bin_index * range_width / num_bins).alias("bin_low"),
        (low + (bin_index + 1) * range_width / num_bins).alias("bin_high"),
        "n",
    )


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Materialize the row count ``n`` of each distinct non-null ``value`` per group."""
    counts_df = df.groupBy(*keys, col(value_col).cast("double").alias("value")).agg(
        count(value_col).alias("n")
    )
    return materialize(counts_df.where(col("n") > 0))


def _compute_fences(counts_df: DataFrame, key: str) -> DataFrame:
    """Compute and materialize each group's quartiles and IQR fences."""
    neighbour_filters = {
        name: _is_quantile_neighbour(probability)
        for name, probability in QUARTILES.items()
    }
    neighbours_df = with_running_totals(
        counts_df, [key], ["value"], ["n"], keep=any_of(neighbour_filters.values())
    )
    quartile_exprs = {
        name: _interpolate_quantile(probability, neighbour_filters[name])
        for name, probability in QUARTILES.items()
    }
    quartiles_df = neighbours_df.groupBy(key).agg(*alias_columns(quartile_exprs))
    q1, q3 = col("q1"), col("q3")
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    return materialize(
        quartiles_df.withColumns(
            {"lower_fence": q1 - fence_offset, "upper_fence": q3 + fence_offset}
        )
    )


def _quantile_rank(probability: float) -> Column:
    """Return the quantile's zero-based fractional rank within its group."""
    return (col("n_total") - 1) * probability


def _is_quantile_neighbour(probability: float) -> Column:
    """Check whether a value occupies the floor or ceiling of the quantile's rank."""
    rank = _quantile_rank(probability)
    n_before = col("n_before")
    return (n_before <= ceil(rank)) & (n_before + col("n") > floor(rank))


def _interpolate_quantile(probability: float, is_neighbour: Column) -> Column:
    """Build an aggregate that linearly interpolates the quantile from its one or two neighbouring values."""
    neighbour = when(is_neighbour, col("value"))
    lower = F.min(neighbour)
    upper = F.max(neighbour)
    weight = F.max(when(is_neighbour, _quantile_rank(probability) % 1))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
