"""Rankings of attack vectors within each sector by median direct loss."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc_nulls_last,
    percentile_approx,
    when,
)

from breachlake.datasets import FINANCIAL, INCIDENTS, KEY, LOSS, VECTOR
from breachlake.functions.numeric import flag
from breachlake.operators.distributions import group_summaries
from breachlake.operators.profile import QUANTILE_ACCURACY
from breachlake.plans.silver.label import DOWNTIME
from breachlake.plans.silver.tables import write_silver_tables
from breachlake.plans.silver.views import SilverViews, with_financial
from breachlake.sources.lake import REPORTS, SILVER, Lake
from breachlake.sources.tables import read_table

SECTOR = "industry_primary"
MEDIAN_LOSS = "perda_mediana_usd"
RANK = "rank_perda_no_setor"

RANKING_REPORT = "sector_attack_rankings"
EXACT_RANKING_REPORT = "sector_attack_rankings_exact"


def sector_attack_rankings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the required Silver tables, then rank each sector's attack vectors by approximate median loss."""
    lake = Lake(spark, output_dir)
    write_silver_tables(
        lake, partial(read_table, spark, source_dir), [INCIDENTS, FINANCIAL]
    )
    return publish_rankings(lake)


def sector_attack_rankings_exact(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranking by exact median loss. Groups with a null sector or no known loss get a null rank."""
    silver = SilverViews(spark, source_dir)
    ranking_df = rank_by_exact_median(
        silver.with_filled_downtime(silver.incident_costs())
    )
    return Lake(spark, output_dir).write(ranking_df, REPORTS, EXACT_RANKING_REPORT)


def publish_rankings(lake: Lake) -> DataFrame:
    """Read Silver, rank each sector's attack vectors by approximate median loss, and write the report."""
    costs = with_financial(
        lake.read(SILVER, INCIDENTS.name), lake.read(SILVER, FINANCIAL.name)
    )
    return lake.write(rank_by_approx_median(costs), REPORTS, RANKING_REPORT)


def rank_by_approx_median(
    costs: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Rank by approximate median loss, nulls last. The sketch's relative rank error is at most 1 / ``accuracy``."""
    medians_df = costs.groupBy(SECTOR, VECTOR).agg(
        count(KEY).alias("incidentes"),
        percentile_approx(LOSS, 0.5, accuracy).alias(MEDIAN_LOSS),
        percentile_approx(DOWNTIME, 0.5, accuracy).alias("downtime_mediano_horas"),
    )
    return medians_df.withColumn(RANK, _rank_in_sector())


def rank_by_exact_median(costs: DataFrame) -> DataFrame:
    measures = {"loss": LOSS, "downtime": DOWNTIME}
    has_id = flag(col(KEY).isNotNull())
    medians_df = group_summaries(
        costs, [SECTOR, VECTOR], measures, incidentes=has_id
    ).select(
        SECTOR,
        VECTOR,
        "incidentes",
        col("loss_median").alias(MEDIAN_LOSS),
        col("downtime_median").alias("downtime_mediano_horas"),
    )
    is_ranked = col(SECTOR).isNotNull() & col(MEDIAN_LOSS).isNotNull()
    return medians_df.withColumn(RANK, when(is_ranked, _rank_in_sector()))


def _rank_in_sector() -> Column:
    """Dense-rank by median loss within a sector. Each partition has one row per vector, regardless of incident count."""
    return dense_rank().over(
        Window.partitionBy(SECTOR).orderBy(desc_nulls_last(MEDIAN_LOSS))
    )
