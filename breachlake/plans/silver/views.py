"""Silver views computed on demand from the raw tables, for single-query jobs that don't persist the layer.

Only the columns a job uses are read and shuffled, and medians are computed only when requested.
The rows retain ``row_no`` and the join key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from breachlake.datasets import FINANCIAL, INCIDENTS, KEY, MARKET
from breachlake.operators.frames import fill_nulls
from breachlake.operators.joins import join_one_to_one
from breachlake.operators.quantiles import compute_medians
from breachlake.plans.silver.cleaning import (
    clean_financial,
    clean_incidents,
    clean_market,
    deduplicate_extract,
)
from breachlake.plans.silver.label import DOWNTIME, IMPACT_MEASURES, ImpactLabel
from breachlake.session import run_in_parallel, materialize
from breachlake.sources.tables import read_table

# Suffixes for financial and market columns whose names collide with an incident column.
FINANCIAL_SUFFIX = "_fin"
MARKET_SUFFIX = "_mkt"


class SilverViews:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def incidents(self) -> DataFrame:
        """Return cleaned, unlabelled incidents, without imputing downtime or exposed records."""
        return clean_incidents(deduplicate_extract(self._raw_incidents()))

    def financial(self) -> DataFrame:
        return clean_financial(
            deduplicate_extract(read_table(self.spark, self.source_dir, FINANCIAL))
        )

    def market(self) -> DataFrame:
        return clean_market(
            deduplicate_extract(read_table(self.spark, self.source_dir, MARKET))
        )

    def incident_costs(self) -> DataFrame:
        return with_financial(self.incidents(), self.financial())

    def with_filled_downtime(self, incidents: DataFrame) -> DataFrame:
        return fill_nulls(incidents, compute_medians(self._raw_incidents(), [DOWNTIME]))

    def labelled(self, incidents: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return ``columns``, both imputed impact measures and the label for all incidents. Rescans are cheap."""
        materialized_df, label = self.fit_label(incidents, columns)
        return label.apply(materialized_df)

    def fit_label(
        self, incidents: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, ImpactLabel]:
        """Fit the label, materializing ``columns`` and the impact measures so that fit and apply share one shuffle."""
        projected_df = incidents.select(*dict.fromkeys([*columns, *IMPACT_MEASURES]))
        materialized_df, medians = run_in_parallel(
            self.spark,
            lambda: materialize(projected_df),
            lambda: compute_medians(self._raw_incidents(), IMPACT_MEASURES),
        )
        return materialized_df, ImpactLabel.fit(materialized_df, medians)

    def _raw_incidents(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, INCIDENTS)


def with_financial(
    incidents: DataFrame, financial: DataFrame, how: str = "left"
) -> DataFrame:
    return join_one_to_one(incidents, financial, KEY, FINANCIAL_SUFFIX, how)


def with_market(
    incidents: DataFrame, market: DataFrame, how: str = "left"
) -> DataFrame:
    return join_one_to_one(incidents, market, KEY, MARKET_SUFFIX, how)
