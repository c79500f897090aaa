"""Summary statistics of incidents by year, country, attack vector and impact class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, count, count_if, desc

from breachlake.datasets import ATTACK_VECTORS, LABEL, LOSS, VECTOR
from breachlake.functions.columns import explode_to_rows
from breachlake.functions.text import dollar_label
from breachlake.operators.distributions import box_statistics, group_summaries
from breachlake.operators.frequencies import crosstab, top
from breachlake.operators.ranks import with_place
from breachlake.plans.silver.label import DOWNTIME
from breachlake.plans.silver.views import SilverViews
from breachlake.session import materialize

TOP_COUNTRIES = 10
TOP_COMBINATIONS = 10


def incidents_by_year_and_vector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count incidents per year, pivoted by attack vector."""
    return count_by_year_and_vector(SilverViews(spark, source_dir).incidents())


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten headquarters countries by incident count."""
    return rank_countries(SilverViews(spark, source_dir).incidents())


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the counts and shares of low- and high-impact incidents."""
    silver = SilverViews(spark, source_dir)
    return class_shares(silver.labelled(silver.incidents(), []))


def feature_combination_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten most frequent combinations of ransomware flag, company size and known attribution."""
    features = ("flag_ransomware", "porte_empresa", "flag_atribuicao_conhecida")
    counts_df = (
        SilverViews(spark, source_dir)
        .incidents()
        .groupBy(*features)
        .agg(count("*").alias("incidentes"))
    )
    return top(counts_df, TOP_COMBINATIONS, desc("incidentes"), *features)


def vector_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact median downtime and direct loss for each attack vector."""
    silver = SilverViews(spark, source_dir)
    return medians_by_vector(silver.with_filled_downtime(silver.incident_costs()))


def downtime_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics of downtime for each attack vector."""
    silver = SilverViews(spark, source_dir)
    return compute_box_stats_by_vector(
        silver.with_filled_downtime(silver.incidents()), DOWNTIME
    )


def count_by_year_and_vector(incidents: DataFrame) -> DataFrame:
    vectors = {name: name for name in sorted(ATTACK_VECTORS)}
    valid_df = incidents.dropna(subset=["ano_incidente", VECTOR])
    return crosstab(valid_df, "ano_incidente", VECTOR, vectors, other="other_vectors")


def rank_countries(incidents: DataFrame) -> DataFrame:
    counts_df = (
        incidents.dropna(subset=["country_hq"])
        .groupBy("country_hq")
        .agg(count("*").alias("incidentes"))
    )
    return top(counts_df, TOP_COUNTRIES, desc("incidentes"), "country_hq")


def class_shares(incidents: DataFrame) -> DataFrame:
    total = col("total")
    high_count = col("high")
    class_count = col("incidentes")
    counts_df = incidents.agg(
        count("*").alias("total"), count_if(col(LABEL) == 1).alias("high")
    )
    classes_df = counts_df.select(
        total,
        explode_to_rows(**{LABEL: [0, 1]}, incidentes=[total - high_count, high_count]),
    )
    return classes_df.where(class_count > 0).select(
        LABEL, class_count, bround(class_count / total, 3).alias("share")
    )


def medians_by_vector(costs: DataFrame) -> DataFrame:
    return group_summaries(
        costs.dropna(subset=[VECTOR]), [VECTOR], {"downtime": DOWNTIME, "loss": LOSS}
    ).select(
        VECTOR,
        col("num_rows").alias("incidentes"),
        col("loss_count").alias("with_loss"),
        col("downtime_median").alias("downtime_mediano_horas"),
        col("loss_median").alias("perda_mediana_usd"),
        dollar_label("loss_median").alias("perda_label"),
    )


def compute_box_stats_by_vector(incidents: DataFrame, measure: str) -> DataFrame:
    """Compute box plot statistics per vector, with ``place`` ranking the vectors by descending median."""
    stats_df = materialize(box_statistics(incidents, VECTOR, measure))
    return with_place(stats_df, [], desc("median"), VECTOR).select(
        VECTOR, "place", *stats_df.columns[1:]
    )
