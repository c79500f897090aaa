"""Source dataset schemas and constants shared across all layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

KEY = "incident_id"
ROW_ORDER = "row_no"
LABEL = "flag_alto_impacto"
VECTOR = "attack_vector_primary"
LOSS = "direct_loss_usd"

# Placeholder category for missing values.
NOT_INFORMED = "nao_informado"

# Known categories, listed in the order used for ordinal encoding in Gold.
ATTACK_VECTORS = (
    "phishing",
    "ddos",
    "malware",
    "trojan",
    "data_breach",
    "supply_chain",
    "backdoor",
    "apt",
    "ransomware",
)
ATTRIBUTION_LEVELS = ("unknown", "suspected", "probable", "confirmed")
SIZE_BANDS = ("micro", "pequena", "media", "grande")

# Minimum employee counts for the second, third and fourth size bands.
SIZE_BAND_LIMITS = (100, 500, 5000)

# Lineage columns added in Bronze to trace each row to its source file and ingestion run.
AUDIT_COLUMNS = {
    "_ingestion_timestamp": "timestamp",
    "_source_file": "string",
    "_file_hash_sha256": "string",
    "_file_size_bytes": "bigint",
}


@dataclass(frozen=True)
class Dataset:
    """A source table definition. ``extract`` tables also include ``row_no``, the row's position in its file."""

    name: str
    columns: Mapping[str, str]
    extract: bool = False

    @property
    def schema(self) -> str:
        column_types = (
            {ROW_ORDER: "bigint", **self.columns} if self.extract else self.columns
        )
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in column_types.items()
        )

    @property
    def date_columns(self) -> list[str]:
        """Names of the columns that store dates as strings."""
        return [
            name for name in self.of_type("string") if name.endswith(("_date", "_at"))
        ]

    def of_type(self, sql_type: str) -> list[str]:
        return [
            name
            for name, column_type in self.columns.items()
            if column_type == sql_type
        ]


INCIDENTS = Dataset(
    "incidents_master",
    {
        "incident_id": "string",
        "company_name": "string",
        "company_revenue_usd": "double",
        "country_hq": "string",
        "industry_primary": "string",
        "industry_secondary": "string",
        "employee_count": "double",
        "is_public_company": "boolean",
        "stock_ticker": "string",
        "incident_date": "string",
        "incident_date_estimated": "boolean",
        "discovery_date": "string",
        "disclosure_date": "string",
        "attack_vector_primary": "string",
        "attack_vector_secondary": "string",
        "attack_chain": "string",
        "attributed_group": "string",
        "attribution_confidence": "string",
        "data_compromised_records": "double",
        "data_type": "string",
        "systems_affected": "string",
        "downtime_hours": "double",
        "data_source_primary": "string",
        "data_source_secondary": "string",
        "data_source_type": "string",
        "confidence_tier": "int",
        "quality_score": "double",
        "quality_grade": "string",
        "review_flag": "string",
        "notes": "string",
        "created_at": "string",
        "updated_at": "string",
    },
    extract=True,
)

FINANCIAL = Dataset(
    "financial_impact",
    {
        "incident_id": "string",
        "direct_loss_usd": "double",
        "direct_loss_method": "string",
        "ransom_demanded_usd": "double",
        "ransom_paid_usd": "double",
        "ransom_source": "string",
        "recovery_cost_usd": "double",
        "legal_fees_usd": "double",
        "regulatory_fine_usd": "double",
        "insurance_payout_usd": "double",
        "total_loss_usd": "double",
        "total_loss_method": "string",
        "total_loss_lower_bound": "double",
        "total_loss_upper_bound": "double",
        "inflation_adjusted_usd": "double",
        "cpi_index_used": "string",
        "notes": "string",
        "created_at": "string",
        "updated_at": "string",
    },
    extract=True,
)

MARKET = Dataset(
    "market_impact",
    {
        "incident_id": "string",
        "stock_ticker": "string",
        "price_7d_before": "double",
        "price_disclosure_day": "double",
        "price_1d_after": "double",
        "price_7d_after": "double",
        "price_30d_after": "double",
        "volume_avg_30d_baseline": "double",
        "volume_disclosure_day": "double",
        "sector_index": "string",
        "sector_return_same_period": "double",
        "abnormal_return_1d": "double",
        "abnormal_return_7d": "double",
        "abnormal_return_30d": "double",
        "car_neg1_to_pos1": "double",
        "car_0_to_7": "double",
        "car_0_to_30": "double",
        "car_0_to_90": "double",
        "t_statistic_1d": "double",
        "p_value_1d": "double",
        "t_statistic_30d": "double",
        "p_value_30d": "double",
        "earnings_announcement_within_7d": "boolean",
        "market_cap_at_disclosure": "double",
        "volume_ratio_disclosure": "double",
        "pre_incident_volatility_30d": "double",
        "post_incident_volatility_30d": "double",
        "days_to_price_recovery": "double",
        "notes": "string",
        "created_at": "string",
        "updated_at": "string",
    },
    extract=True,
)

EXTRACTS = (INCIDENTS, FINANCIAL, MARKET)

# Incident updates. Each message is a full snapshot of the incident.
UPDATES = Dataset(
    "incident_updates",
    {"update_id": "bigint", "sent_at": "timestamp", **INCIDENTS.columns},
)

# Raw landed CSV files, one complete file per row.
DELIVERIES = Dataset(
    "source_files",
    {
        "file_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "delivered_at": "timestamp",
        "csv_text": "string",
    },
)

SECTORS = Dataset("sector_names", {"industry_code": "string", "sector_name": "string"})

LEAKAGE_CATALOG = Dataset(
    "leakage_catalog",
    {
        "entry_no": "bigint",
        "dataset": "string",
        "column_name": "string",
        "risk_type": "string",
        "rationale": "string",
        "leak_action": "string",
    },
)
