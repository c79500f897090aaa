"""Financial impact of incidents on repeat victims, shareholders and insurers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, try_divide, when

from breachlake.datasets import LOSS, SECTORS, VECTOR
from breachlake.functions.numeric import flag
from breachlake.operators.distributions import group_summaries
from breachlake.operators.joins import with_display_name
from breachlake.plans.silver.views import SilverViews, with_financial, with_market
from breachlake.session import materialize
from breachlake.sources.tables import read_table

COMPANY = "company_name"


def company_loss_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate incident count, total and median direct loss, and top attack vector by company to find repeat victims."""
    costs = SilverViews(spark, source_dir).incident_costs()
    costs = materialize(costs.select(COMPANY, VECTOR, LOSS).dropna(subset=[COMPANY]))
    top_vector = F.min(when(col(VECTOR).isNotNull(), struct(-col("count"), VECTOR)))[
        VECTOR
    ]
    vector_stats_df = (
        costs.groupBy(COMPANY, VECTOR)
        .count()
        .groupBy(COMPANY)
        .agg(count(VECTOR).alias("vectors"), top_vector.alias("top_vector"))
    )
    loss_stats_df = group_summaries(
        costs, [COMPANY], {"loss": LOSS}, perda_total_usd=LOSS
    ).select(
        COMPANY,
        col("num_rows").alias("incidentes"),
        col("loss_count").alias("with_loss"),
        "perda_total_usd",
        col("loss_median").alias("perda_mediana_usd"),
    )
    return loss_stats_df.join(vector_stats_df, COMPANY)


def market_reaction_by_vector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize post-disclosure stock returns, volatility change and price recovery time by attack vector."""
    silver = SilverViews(spark, source_dir)
    market_df = with_market(
        silver.incidents().dropna(subset=[VECTOR]), silver.market(), how="inner"
    )
    recovery_days = col("days_to_price_recovery")
    summary_df = group_summaries(
        market_df,
        [VECTOR],
        {
            "first_day": "abnormal_return_1d",
            "recovery": when(recovery_days >= 0, recovery_days),
        },
        sharp_drops="flag_queda_acentuada",
        volatility_sum="aumento_volatilidade",
        volatility_count=flag(col("aumento_volatilidade").isNotNull()),
    )
    return summary_df.select(
        VECTOR,
        col("num_rows").alias("incidentes"),
        "sharp_drops",
        (col("sharp_drops") / col("num_rows")).alias("sharp_drop_share"),
        col("first_day_median").alias("median_return_1d"),
        try_divide("volatility_sum", "volatility_count").alias(
            "mean_volatility_change"
        ),
        col("recovery_median").alias("median_recovery_days"),
    )


def ransom_insurance_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize ransom payments and the mean insured share of ransomware losses by sector."""
    silver = SilverViews(spark, source_dir)
    ransomware_df = with_financial(
        silver.incidents().where(col("flag_ransomware") == 1),
        silver.financial(),
        how="inner",
    )
    by_code_df = (
        ransomware_df.dropna(subset=["industry_primary"])
        .groupBy("industry_primary")
        .agg(
            count("*").alias("incidents"),
            F.sum("flag_resgate_pago").alias("payments"),
            F.sum(greatest("ransom_paid_usd", lit(0.0))).alias("paid"),
            F.sum("proporcao_seguro").alias("insured_shares"),
        )
    )
    incident_count = F.sum("incidents")
    payment_count = F.sum("payments")
    return (
        with_display_name(
            by_code_df,
            "industry_primary",
            read_table(spark, source_dir, SECTORS),
            "setor",
        )
        .groupBy("setor")
        .agg(
            incident_count.alias("incidentes"),
            payment_count.alias("ransoms_paid"),
            (payment_count / incident_count).alias("paid_share"),
            F.sum("paid").alias("paid_usd"),
            (F.sum("insured_shares") / incident_count).alias("mean_proporcao_seguro"),
        )
    )
