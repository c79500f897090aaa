"""Hypothesis 3: attacks that are discovered late cause longer outages, especially in small companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from breachlake.datasets import KEY, SIZE_BANDS, VECTOR
from breachlake.functions.text import format_with_unit
from breachlake.operators.correlation import pearson_test, trend_line
from breachlake.operators.distributions import group_summaries, histogram
from breachlake.operators.frequencies import reindexed
from breachlake.plans.silver.label import DOWNTIME
from breachlake.plans.silver.views import SilverViews

DISCOVERY_DELAY = "dias_ate_descoberta"
COMPANY_SIZE = "porte_empresa"

TREND_POINTS = 200
HISTOGRAM_BINS = 20
LONG_DOWNTIME_HOURS = 400


def discovery_downtime_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a least-squares line of downtime against days to discovery and evaluate it at 200 points."""
    silver = SilverViews(spark, source_dir)
    return downtime_trend(silver.with_filled_downtime(silver.incidents()))


def discovery_downtime_pearson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute Pearson's r between days to discovery and downtime, with its p-value."""
    silver = SilverViews(spark, source_dir)
    return downtime_correlation(silver.with_filled_downtime(silver.incidents()))


def long_downtime_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incidents with more than 400 hours of downtime and a non-null discovery delay."""
    silver = SilverViews(spark, source_dir)
    incidents = silver.with_filled_downtime(silver.incidents()).select(
        KEY, VECTOR, DISCOVERY_DELAY, DOWNTIME
    )
    return incidents.where(
        (col(DOWNTIME) > LONG_DOWNTIME_HOURS) & col(DISCOVERY_DELAY).isNotNull()
    )


def discovery_histogram_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a histogram of days to discovery for each company size, using 20 equal-width bins."""
    return delay_histograms(SilverViews(spark, source_dir).incidents())


def discovery_median_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the median days to discovery for each of the four company sizes, from smallest to largest."""
    medians_df = group_summaries(
        _filter_known_size(SilverViews(spark, source_dir).incidents()),
        [COMPANY_SIZE],
        {"delay": DISCOVERY_DELAY},
    )
    return reindexed(medians_df, COMPANY_SIZE, SIZE_BANDS).select(
        COMPANY_SIZE,
        "place",
        zeroifnull("delay_count").alias("incidentes"),
        col("delay_median").alias("median_days"),
        format_with_unit("delay_median", " dias").alias("median_label"),
    )


def downtime_trend(incidents: DataFrame) -> DataFrame:
    trend_df = trend_line(incidents, DISCOVERY_DELAY, DOWNTIME, TREND_POINTS)
    return trend_df.withColumnsRenamed({"x": "days", "y": "fitted_downtime"})


def downtime_correlation(incidents: DataFrame) -> DataFrame:
    return pearson_test(incidents, DISCOVERY_DELAY, DOWNTIME).withColumn(
        "p_value", F.round("p_value", 4)
    )


def delay_histograms(incidents: DataFrame) -> DataFrame:
    return histogram(
        _filter_known_size(incidents), COMPANY_SIZE, DISCOVERY_DELAY, HISTOGRAM_BINS
    ).withColumnRenamed("n", "incidentes")


def _filter_known_size(incidents: DataFrame) -> DataFrame:
    return incidents.where(col(COMPANY_SIZE).isin(*SIZE_BANDS))
