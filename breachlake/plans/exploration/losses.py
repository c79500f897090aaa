"""Hypothesis 1: ransomware causes higher direct losses than other attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from breachlake.datasets import KEY, LOSS, VECTOR
from breachlake.operators.distributions import (
    cumulative_distribution,
    group_summaries,
    outlier_rows,
)
from breachlake.plans.exploration.overview import compute_box_stats_by_vector
from breachlake.plans.silver.views import SilverViews


def loss_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics of direct loss for each attack vector."""
    return loss_boxes(SilverViews(spark, source_dir).incident_costs())


def loss_outlier_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incidents whose direct loss is outside the IQR fences for their attack vector."""
    losses_df = (
        SilverViews(spark, source_dir).incident_costs().select(KEY, VECTOR, LOSS)
    )
    return outlier_rows(losses_df, VECTOR, LOSS, row_id=KEY)


def loss_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the empirical CDF of direct loss for ransomware and for other attacks, with one point per incident."""
    return loss_curves(SilverViews(spark, source_dir).incident_costs())


def ransomware_loss_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percentage by which the median ransomware loss exceeds that of all other incidents."""
    return median_loss_gap(SilverViews(spark, source_dir).incident_costs())


def loss_boxes(costs: DataFrame) -> DataFrame:
    return compute_box_stats_by_vector(costs, LOSS)


def loss_curves(costs: DataFrame) -> DataFrame:
    return cumulative_distribution(costs, "flag_ransomware", LOSS)


def median_loss_gap(costs: DataFrame) -> DataFrame:
    is_ransomware = col("flag_ransomware") == 1
    count = col("loss_count")
    median = col("loss_median")
    comparison_df = group_summaries(costs, ["flag_ransomware"], {"loss": LOSS}).agg(
        zeroifnull(F.max(when(is_ransomware, count))).alias("n_ransomware"),
        zeroifnull(F.max(when(~is_ransomware, count))).alias("n_other"),
        F.max(when(is_ransomware, median)).alias("median_ransomware"),
        F.max(when(~is_ransomware, median)).alias("median_other"),
    )
    gap_pct = try_divide(
        100 * (col("median_ransomware") - col("median_other")), "median_other"
    )
    return comparison_df.withColumn("gap_pct", gap_pct)
