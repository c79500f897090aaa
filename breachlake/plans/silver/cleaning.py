"""Raw-to-Silver transformations. All except ``deduplicate_extract`` are row-level, so they also work on streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, month, quarter, year

from breachlake.datasets import (
    KEY,
    NOT_INFORMED,
    ROW_ORDER,
    SIZE_BAND_LIMITS,
    SIZE_BANDS,
    VECTOR,
    Dataset,
)
from breachlake.functions.dates import (
    elapsed_days,
    parsed_timestamp,
    utc_date,
    weekday_name,
)
from breachlake.functions.numeric import band, flag, ratio_or_zero
from breachlake.functions.text import standardized
from breachlake.operators.dedup import keep_first_per_key
from breachlake.operators.frames import fill_nulls
from breachlake.operators.joins import JOIN_KEY_COLUMNS, with_null_safe_join_key
from breachlake.plans.silver.conventions import (
    STANDARD_CONVENTIONS,
    CleaningRules,
    Conventions,
)

# The attribution levels at which the attacker counts as known.
KNOWN_ATTRIBUTION = ("confirmed", "probable")

# An abnormal return below this threshold on the day after disclosure counts as a sharp share price drop.
SHARP_DROP_RETURN = -0.05

DERIVED_DECIMALS = 4


def deduplicate_extract(raw_df: DataFrame) -> DataFrame:
    """Keep the first row for each incident id in the extract, treating null as a valid id.

    The result retains ``JOIN_KEY_COLUMNS``, so joining two deduplicated tables needs no extra shuffle.
    """
    return keep_first_per_key(
        with_null_safe_join_key(raw_df, KEY), JOIN_KEY_COLUMNS, ROW_ORDER
    )


def clean_incidents(
    df: DataFrame, conventions: Conventions = STANDARD_CONVENTIONS
) -> DataFrame:
    """Clean incident records and add calendar features, delays, the company size band and flags."""
    return _apply_cleaning_rules(df, conventions.incidents).withColumns(
        {
            **calendar_features(weekday=conventions.weekday),
            "flag_ransomware": flag(col(VECTOR) == "ransomware"),
            "porte_empresa": band(
                "employee_count", SIZE_BAND_LIMITS, SIZE_BANDS, NOT_INFORMED
            ),
            "flag_atribuicao_conhecida": flag(
                col("attribution_confidence").isin(*KNOWN_ATTRIBUTION)
            ),
        }
    )


def clean_financial(
    df: DataFrame, conventions: Conventions = STANDARD_CONVENTIONS
) -> DataFrame:
    """Clean financial records and add the insured share of the loss and a ransom-paid flag."""
    return _apply_cleaning_rules(df, conventions.financial).withColumns(
        {
            "proporcao_seguro": bround(
                ratio_or_zero("insurance_payout_usd", "total_loss_usd"),
                DERIVED_DECIMALS,
            ),
            "flag_resgate_pago": flag(col("ransom_paid_usd") > 0),
        }
    )


def clean_market(
    df: DataFrame, conventions: Conventions = STANDARD_CONVENTIONS
) -> DataFrame:
    """Clean market records and add a sharp price drop flag and the change in volatility."""
    volatility_change = col("post_incident_volatility_30d") - col(
        "pre_incident_volatility_30d"
    )
    return _apply_cleaning_rules(df, conventions.market).withColumns(
        {
            "flag_queda_acentuada": flag(col("abnormal_return_1d") < SHARP_DROP_RETURN),
            "aumento_volatilidade": bround(volatility_change, DERIVED_DECIMALS),
        }
    )


def with_parsed_dates(df: DataFrame, dataset: Dataset) -> DataFrame:
    return df.withColumns(
        {name: parsed_timestamp(name) for name in dataset.date_columns}
    )


def calendar_features(*, weekday: bool) -> dict[str, Column]:
    """Derive UTC incident date parts, days to discovery and days from discovery to disclosure from parsed dates."""
    incident_date = utc_date("incident_date")
    return {
        "ano_incidente": year(incident_date),
        "mes_incidente": month(incident_date),
        "trimestre_incidente": quarter(incident_date),
        **({"dia_semana_incidente": weekday_name(incident_date)} if weekday else {}),
        "dias_ate_descoberta": elapsed_days("incident_date", "discovery_date"),
        "dias_ate_divulgacao": elapsed_days("discovery_date", "disclosure_date"),
    }


def _apply_cleaning_rules(df: DataFrame, rules: CleaningRules) -> DataFrame:
    parsed_df = with_parsed_dates(df, rules.dataset)
    return fill_nulls(
        parsed_df.withColumns({name: standardized(name) for name in rules.categories}),
        rules.fills,
    )
