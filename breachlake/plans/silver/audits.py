"""Audit reports that let downstream users verify how each Silver transformation changes the data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnull, lit

from breachlake.datasets import INCIDENTS, KEY, LABEL, ROW_ORDER
from breachlake.functions.columns import Scalar, alias_columns
from breachlake.functions.text import standardized
from breachlake.operators.frames import aggregate_per_column, union_labelled
from breachlake.operators.frequencies import frequency_table, value_counts
from breachlake.operators.profile import describe, missingness, null_counts
from breachlake.operators.quantiles import compute_medians
from breachlake.plans.silver.cleaning import calendar_features, with_parsed_dates
from breachlake.plans.silver.conventions import STANDARD_CONVENTIONS
from breachlake.plans.silver.label import DOWNTIME, IMPACT_MEASURES, RECORDS
from breachlake.plans.silver.tables import build_master_table
from breachlake.plans.silver.views import (
    FINANCIAL_SUFFIX,
    MARKET_SUFFIX,
    SilverViews,
    with_market,
)
from breachlake.session import materialize
from breachlake.sources.tables import read_table

FINANCIAL_FEATURES = ("proporcao_seguro", "flag_resgate_pago")
MARKET_FEATURES = ("flag_queda_acentuada", "aumento_volatilidade")


def category_standardization(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each raw category with its standardised value, row count and the number of spellings sharing that value."""
    counts_by_dataset = {
        rules.dataset.name: value_counts(
            read_table(spark, source_dir, rules.dataset), rules.categories
        )
        for rules in (STANDARD_CONVENTIONS.incidents, STANDARD_CONVENTIONS.financial)
    }
    raw_values_df = (
        union_labelled(counts_by_dataset, "dataset")
        .dropna(subset=["category"])
        .withColumnRenamed("category", "raw_value")
    )
    cleaned_df = materialize(
        raw_values_df.withColumn("clean_value", standardized("raw_value"))
    )
    group_cols = ["dataset", "column_name", "clean_value"]
    joined_df = cleaned_df.join(
        cleaned_df.groupBy(*group_cols).agg(count("*").alias("spellings")), group_cols
    )
    return joined_df.select(
        "dataset", "column_name", "raw_value", "clean_value", "num_rows", "spellings"
    )


def silver_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count Silver incidents per standardised category to expose unexpected values that remain after cleaning."""
    return frequency_table(
        SilverViews(spark, source_dir).incidents(),
        STANDARD_CONVENTIONS.incidents.categories,
    )


def silver_master_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the master table columns that still have nulls, from unfilled values or unmatched joins."""
    master_df = build_master_table(partial(read_table, spark, source_dir))
    return missingness(null_counts(master_df, master_df.columns)).drop("num_rows")


def null_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each filled column's fill value (text, zero, sentinel or median) and its null counts before and after."""
    audits = {}
    for rules in (
        STANDARD_CONVENTIONS.incidents,
        STANDARD_CONVENTIONS.financial,
        STANDARD_CONVENTIONS.market,
    ):
        raw_df = read_table(spark, source_dir, rules.dataset)
        medians = (
            compute_medians(raw_df, IMPACT_MEASURES)
            if rules.dataset is INCIDENTS
            else {}
        )
        audits[rules.dataset.name] = _audit_null_fills(
            raw_df, {**rules.fills, **medians}
        )
    return union_labelled(audits, "dataset")


def incident_calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the parsed dates, calendar features and discovery and disclosure delays for every raw incident row."""
    parsed_df = with_parsed_dates(read_table(spark, source_dir, INCIDENTS), INCIDENTS)
    date_cols = ("incident_date", "discovery_date", "disclosure_date")
    return parsed_df.select(
        ROW_ORDER, KEY, *date_cols, *alias_columns(calendar_features(weekday=True))
    )


def impact_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the incidents per year that join to financial data, market data, both or neither in the master table."""
    silver = SilverViews(spark, source_dir)
    has_financial, has_market = (
        col(ROW_ORDER + suffix).isNotNull()
        for suffix in (FINANCIAL_SUFFIX, MARKET_SUFFIX)
    )
    return (
        with_market(silver.incident_costs(), silver.market())
        .groupBy("ano_incidente")
        .agg(
            count("*").alias("incidentes"),
            count_if(has_financial).alias("with_financial"),
            count_if(has_market).alias("with_market"),
            count_if(has_financial & has_market).alias("with_both"),
            count_if(~has_financial & ~has_market).alias("with_neither"),
        )
    )


def label_imputation_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of high-impact incidents, grouped by which of the label's two measures were imputed."""
    silver = SilverViews(spark, source_dir)
    incidents_df, impact_label = silver.fit_label(silver.incidents(), [])
    imputation_flags = {
        "downtime_imputed": col(DOWNTIME).isNull(),
        "records_imputed": col(RECORDS).isNull(),
    }
    return (
        impact_label.apply(incidents_df.withColumns(imputation_flags))
        .groupBy(*imputation_flags)
        .agg(
            count("*").alias("incidentes"),
            F.sum(LABEL).alias("high_impact"),
            avg(LABEL).alias("high_impact_share"),
            lit(impact_label.thresholds[DOWNTIME])
            .cast("double")
            .alias("downtime_threshold"),
            lit(impact_label.thresholds[RECORDS])
            .cast("double")
            .alias("records_threshold"),
        )
    )


def derived_feature_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return descriptive statistics for the four features that Silver derives from the financial and market tables."""
    silver = SilverViews(spark, source_dir)
    financial_df = silver.financial().select(*FINANCIAL_FEATURES)
    market_df = silver.market().select(*MARKET_FEATURES)
    # Statistics ignore nulls, so a union of the tables lets all four features share the same scans.
    features_df = materialize(
        financial_df.unionByName(market_df, allowMissingColumns=True)
    )
    return describe(features_df, features_df.columns)


def _audit_null_fills(
    raw_df: DataFrame, fill_values: Mapping[str, Scalar]
) -> DataFrame:
    def build_aggregates(name: str) -> dict[str, Column]:
        value = fill_values[name]
        fill_text, fill_number = (
            (value, None) if isinstance(value, str) else (None, value)
        )
        return {
            "fill_text": lit(fill_text).cast("string"),
            "fill_number": lit(fill_number).cast("double"),
            "nulls_before": count_if(isnull(name)),
            "nulls_after": count_if(coalesce(name, lit(value)).isNull()),
        }

    return aggregate_per_column(raw_df, list(fill_values), build_aggregates)
