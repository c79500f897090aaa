"""Silver cleaning rules: categorical columns, null fill values and excluded columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from breachlake.datasets import FINANCIAL, INCIDENTS, MARKET, NOT_INFORMED, Dataset


@dataclass(frozen=True)
class CleaningRules:
    """``categories`` are trimmed and lower-cased, ``fills`` replace nulls, and ``withheld`` columns aren't stored."""

    dataset: Dataset
    categories: tuple[str, ...]
    fills: Mapping[str, str | float]
    withheld: tuple[str, ...] = ()

    def extended(
        self,
        categories: tuple[str, ...],
        fills: Mapping[str, str | float],
        withheld: tuple[str, ...],
    ) -> CleaningRules:
        return CleaningRules(
            self.dataset,
            self.categories + categories,
            {**self.fills, **fills},
            self.withheld + withheld,
        )


@dataclass(frozen=True)
class Conventions:
    """``weekday`` adds the weekday name; ``keep_undeclared`` retains source columns not in any dataset schema."""

    incidents: CleaningRules
    financial: CleaningRules
    market: CleaningRules
    weekday: bool = False
    keep_undeclared: bool = False


# Keeps every column for analysis. Columns that cause target leakage are dropped later, from the ML table only.
STANDARD_CONVENTIONS = Conventions(
    incidents=CleaningRules(
        INCIDENTS,
        categories=(
            "attack_vector_primary",
            "attack_vector_secondary",
            "attribution_confidence",
            "data_type",
            "data_source_type",
            "quality_grade",
        ),
        fills={
            "industry_secondary": NOT_INFORMED,
            "stock_ticker": "nao_listada",
            "attack_vector_secondary": NOT_INFORMED,
            "attack_chain": NOT_INFORMED,
            "attributed_group": NOT_INFORMED,
            "attribution_confidence": "unknown",
            "data_type": NOT_INFORMED,
            "data_source_secondary": NOT_INFORMED,
            "review_flag": NOT_INFORMED,
            "notes": NOT_INFORMED,
        },
    ),
    financial=CleaningRules(
        FINANCIAL,
        categories=("direct_loss_method", "total_loss_method"),
        # Unreported amounts are treated as zero: nothing was demanded, paid or levied.
        fills={
            "ransom_demanded_usd": 0.0,
            "ransom_paid_usd": 0.0,
            "ransom_source": NOT_INFORMED,
            "regulatory_fine_usd": 0.0,
            "insurance_payout_usd": 0.0,
            "notes": NOT_INFORMED,
        },
    ),
    # The sentinel -1 means that no price recovery was observed.
    market=CleaningRules(
        MARKET,
        categories=(),
        fills={"days_to_price_recovery": -1.0, "notes": NOT_INFORMED},
    ),
)

# A stricter variant that excludes columns only finalised after a case is closed, and features derived from them. It
# also lower-cases codes and names, and distinguishes a missing attribution from one reported as unknown.
RESTRICTED_CONVENTIONS = Conventions(
    incidents=STANDARD_CONVENTIONS.incidents.extended(
        categories=(
            "country_hq",
            "industry_primary",
            "industry_secondary",
            "attributed_group",
        ),
        fills={"attribution_confidence": NOT_INFORMED},
        withheld=(
            "disclosure_date",
            "quality_score",
            "quality_grade",
            "review_flag",
            "updated_at",
            "dias_ate_divulgacao",
        ),
    ),
    financial=STANDARD_CONVENTIONS.financial.extended(
        categories=("ransom_source",),
        fills={"ransom_source": "nao_aplicavel"},
        withheld=(
            "ransom_paid_usd",
            "insurance_payout_usd",
            "total_loss_usd",
            "total_loss_method",
            "total_loss_lower_bound",
            "total_loss_upper_bound",
            "inflation_adjusted_usd",
            "updated_at",
            "proporcao_seguro",
            "flag_resgate_pago",
        ),
    ),
    market=STANDARD_CONVENTIONS.market.extended(
        categories=("sector_index",),
        fills={},
        withheld=(
            "price_30d_after",
            "abnormal_return_30d",
            "car_0_to_30",
            "car_0_to_90",
            "t_statistic_30d",
            "p_value_30d",
            "days_to_price_recovery",
            "updated_at",
        ),
    ),
    weekday=True,
)
