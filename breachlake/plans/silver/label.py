"""Target label: an incident is high impact if its downtime and compromised records are both at or above the median.

Missing measures are first imputed with the median of all raw rows. Because many are missing, the imputed value nearly
always equals the threshold, so an unreported measure counts as high. ``label_imputation_effect`` quantifies this bias.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from breachlake.datasets import LABEL
from breachlake.functions.columns import all_of
from breachlake.functions.numeric import flag
from breachlake.operators.frames import fill_nulls
from breachlake.operators.quantiles import compute_medians_from_estimates

DOWNTIME = "downtime_hours"
RECORDS = "data_compromised_records"
IMPACT_MEASURES = (DOWNTIME, RECORDS)


@dataclass(frozen=True)
class ImpactLabel:
    """The fill value and high-impact threshold for each measure. Both are None if it has no non-null values."""

    fills: Mapping[str, float | None]
    thresholds: Mapping[str, float | None]

    @classmethod
    def fit(
        cls, incidents_df: DataFrame, fills: Mapping[str, float | None]
    ) -> ImpactLabel:
        """Fit the thresholds as the medians of ``incidents_df`` after imputation. Expects one row per incident."""
        return cls(
            fills,
            compute_medians_from_estimates(fill_nulls(incidents_df, fills), fills),
        )

    def apply(self, incidents_df: DataFrame) -> DataFrame:
        """Impute both measures and add the label column."""
        is_high_impact = all_of(
            col(name) >= threshold for name, threshold in self.thresholds.items()
        )
        return fill_nulls(incidents_df, self.fills).withColumn(
            LABEL, flag(is_high_impact)
        )
