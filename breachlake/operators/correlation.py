"""Linear relationships between columns: correlations, significance tests and trend lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    explode,
    java_method,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from breachlake.operators.frames import create_literal_table

# Floating-point summation error can leave the r of a perfect fit about this far from 1.
_PERFECT_FIT_TOLERANCE = 1e-14


def pairwise_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the lower triangle of the correlation matrix, using the ``n`` pairwise-complete rows for each pair.

    ``r`` is null if there are fewer than two such rows or either variable is constant among them.
    """
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[:i]]
    x_cols = {name: col(name).cast("double").alias("x") for name in variables}
    y_cols = {name: col(name).cast("double").alias("y") for name in variables}
    points = array(*(struct(x_cols[a], y_cols[b]) for a, b in pairs))
    exploded_df = df.select(posexplode(points).alias("pair", "point")).select(
        "pair", "point.*"
    )
    correlations = _correlate(exploded_df.dropna(), ["pair"])
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pair_names = create_literal_table(
        df.sparkSession, indexed_pairs, "pair int, variable_a string, variable_b string"
    )
    return pair_names.join(correlations, "pair", "left").drop("pair").fillna({"n": 0})


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with ``n``, Pearson's ``r``, ``t_statistic`` and the two-sided ``p_value``.

    The statistics are null with fewer than three rows. A perfect fit has a null t statistic and a p-value of 0.
    """
    r, dof = col("r"), col("n") - 2
    correlation_df = _correlate(_select_xy(df, x, y), []).withColumn(
        "r", when(dof > 0, r)
    )
    return correlation_df.withColumns(
        {
            "t_statistic": r * sqrt(try_divide(dof, 1 - r * r)),
            "p_value": when(F.abs(r) == 1, 0.0).when(
                r.isNotNull(), _two_sided_p_value(r, dof)
            ),
        }
    )


def trend_line(df: DataFrame, x: str, y: str, num_points: int) -> DataFrame:
    """Evaluate the least-squares fit of ``y`` on ``x`` at evenly spaced points. Return no rows if ``x`` is constant."""
    regression_df = _select_xy(df, x, y).agg(
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        regr_slope("y", "x").alias("slope"),
        regr_intercept("y", "x").alias("intercept"),
    )
    low, high = col("low"), col("high")
    grid = regression_df.where(low < high).withColumn(
        "point", explode(sequence(lit(0), lit(num_points - 1)))
    )
    grid_x = low + col("point") * (high - low) / (num_points - 1)
    fitted_y = col("intercept") + col("slope") * grid_x
    return grid.select(
        "point", grid_x.alias("x"), fitted_y.alias("y"), "slope", "intercept"
    )


def _select_xy(df: DataFrame, x: str, y: str) -> DataFrame:
    """Select x and y, nulling both if either is null. A pushed-down filter would compute derived columns twice."""
    is_complete = col(x).isNotNull() & col(y).isNotNull()
    return df.select(
        *(when(is_complete, col(name).cast("double")) for name in (x, y))
    ).toDF("x", "y")


def _correlate(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` per group. In each row, ``x`` and ``y`` must be both null or both non-null."""
    # For a constant column Spark's ``corr`` raises an error, or returns rounding noise.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = when(
        both_vary, try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    )
    clamped_r = when(1 - F.abs(r) < _PERFECT_FIT_TOLERANCE, signum(r)).otherwise(r)
    return points.groupBy(*keys).agg(count("x").alias("n"), clamped_r.alias("r"))


def _two_sided_p_value(r: Column, dof: Column) -> Column:
    """Compute the two-sided Student's t p-value with the incomplete beta function in Spark's bundled Commons Math."""
    beta_class = lit("org.apache.commons.math3.special.Beta")
    return 1 - java_method(
        beta_class, lit("regularizedBeta"), r * r, lit(0.5), dof / 2
    ).cast("double")
