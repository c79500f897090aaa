"""Hypothesis 2: high-impact incidents are concentrated in a few sectors and correlate with other severity measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, desc

from breachlake.datasets import LABEL, SECTORS
from breachlake.operators.correlation import pairwise_correlations
from breachlake.operators.frequencies import crosstab, top
from breachlake.operators.joins import with_display_name
from breachlake.plans.silver.views import SilverViews
from breachlake.sources.tables import read_table

TOP_SECTORS = 10

# Two-digit North American Industry Classification System sectors, used when no sector lookup table is provided.
NAICS_SECTORS = {
    "11": "Agriculture",
    "21": "Mining",
    "22": "Utilities",
    "23": "Construction",
    "31-33": "Manufacturing",
    "42": "Wholesale Trade",
    "44-45": "Retail Trade",
    "48-49": "Transportation",
    "51": "Information",
    "52": "Finance and Insurance",
    "53": "Real Estate",
    "54": "Professional Services",
    "55": "Management of Companies",
    "56": "Administrative Support",
    "61": "Education",
    "62": "Health Care",
    "71": "Arts and Recreation",
    "72": "Accommodation and Food",
    "81": "Other Services",
    "92": "Public Administration",
}

# Measures to correlate with each other and with the label, in correlation matrix order.
KEY_MEASURES = (
    "downtime_hours",
    "data_compromised_records",
    "direct_loss_usd",
    "company_revenue_usd",
    "employee_count",
    "dias_ate_descoberta",
    "dias_ate_divulgacao",
    "recovery_cost_usd",
    "regulatory_fine_usd",
)


def sector_impact_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts and shares of low- and high-impact incidents for the top ten sectors by incident count."""
    silver = SilverViews(spark, source_dir)
    incidents = silver.labelled(silver.incidents(), ["industry_primary"])
    return impact_by_sector(incidents, read_table(spark, source_dir, SECTORS))


def key_variable_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute Pearson correlations among the key measures and the label, using pairwise-complete observations."""
    silver = SilverViews(spark, source_dir)
    return correlate_key_variables(
        silver.labelled(silver.incident_costs(), KEY_MEASURES)
    )


def impact_by_sector(incidents: DataFrame, sector_names: DataFrame) -> DataFrame:
    """Cross-tabulate impact for the top sectors, aggregating by code before joining sector names to avoid skew."""
    classes = {"baixo_impacto": 0, "alto_impacto": 1}
    by_code_df = crosstab(
        incidents.dropna(subset=["industry_primary"]),
        "industry_primary",
        LABEL,
        classes,
    )
    by_name_df = (
        with_display_name(by_code_df, "industry_primary", sector_names, "setor")
        .groupBy("setor")
        .agg(*(F.sum(name).alias(name) for name in [*classes, "total"]))
    )
    return top(by_name_df, TOP_SECTORS, desc("total"), "setor").select(
        "setor",
        "place",
        *classes,
        "total",
        bround(col("baixo_impacto") / col("total"), 2).alias("baixo_share"),
        bround(col("alto_impacto") / col("total"), 2).alias("alto_share"),
    )


def correlate_key_variables(costs: DataFrame) -> DataFrame:
    return pairwise_correlations(costs, [*KEY_MEASURES, LABEL])
