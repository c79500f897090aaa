"""Tests for Silver, Gold and the ranking against hand-calculated results for six synthetic incident reports."""

import pytest

from breachlake.datasets import FINANCIAL, INCIDENTS, MARKET
from breachlake.plans.exploration.rankings import sector_attack_rankings_exact
from breachlake.plans.silver import tables
from tests.made_up_tables import write_tables

INCIDENT_COLUMNS = "incident_id industry_primary attack_vector_primary employee_count downtime_hours data_compromised_records"
INCIDENT_ROWS = [
    ("A", "52", " Ransomware", 99, 10, 500),
    ("B", "52", "ransomware", 100, None, 300),
    ("C", "52", "apt", None, 40, 100),
    ("D", "62", "apt", 5000, 30, None),
    ("E", None, "worm", 500, 2, 200),
    ("A", "62", "ddos", 7, 100, 900),
]
FINANCIAL_COLUMNS = (
    "incident_id direct_loss_usd insurance_payout_usd total_loss_usd ransom_paid_usd"
)
FINANCIAL_ROWS = [
    ("A", 10, 1, 32, 5),
    ("B", 15, 3, 32, 0),
    ("C", 20, 5, 0, None),
    ("E", 99, None, 8, -1),
]
MARKET_COLUMNS = "incident_id pre_incident_volatility_30d post_incident_volatility_30d abnormal_return_1d"
MARKET_ROWS = [
    ("A", 0.5, 0.53125, -0.05),
    ("B", 0.5, 0.40625, -0.051),
    ("C", None, 0.5, None),
]


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    def build_records(columns, rows):
        return [
            {"row_no": row_no, **dict(zip(columns.split(), row))}
            for row_no, row in enumerate(rows)
        ]

    incidents = build_records(INCIDENT_COLUMNS, INCIDENT_ROWS)
    incidents[0] |= {
        "incident_date": "2021-12-31T23:00:00Z",
        "discovery_date": "2022-01-02T22:59:59Z",
    }
    incidents[1] |= {
        "incident_date": "2020-04-01T01:00:00Z",
        "discovery_date": "2020-04-01",
    }
    impact_tables = {
        FINANCIAL.name: build_records(FINANCIAL_COLUMNS, FINANCIAL_ROWS),
        MARKET.name: build_records(MARKET_COLUMNS, MARKET_ROWS),
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"), {INCIDENTS.name: incidents, **impact_tables}
    )


def collect_sorted_by_id(df, *columns):
    return df.orderBy("incident_id").select(*columns).collect()


def test_silver_incidents(spark, source_dir):
    """The medians are 30 hours and 300 records both before deduplication (six rows) and after (five rows)."""
    measures = ["downtime_hours", "data_compromised_records", "flag_alto_impacto"]
    features = [
        "porte_empresa",
        "flag_ransomware",
        "trimestre_incidente",
        "dias_ate_descoberta",
    ]
    assert collect_sorted_by_id(
        tables.silver_incidents(spark, source_dir), *measures, *features
    ) == [
        (10, 500, 0, "micro", 1, 4, 1),
        (30, 300, 1, "pequena", 1, 2, -1),
        (40, 100, 0, "nao_informado", 0, None, None),
        (30, 300, 1, "grande", 0, None, None),
        (2, 200, 0, "media", 0, None, None),
    ]


def test_silver_metrics_round_half_to_even(spark, source_dir):
    """1/32 (0.03125) and 3/32 (0.09375) are exact ties when rounded to four decimal places."""
    financial_rows = collect_sorted_by_id(
        tables.silver_financial(spark, source_dir),
        "proporcao_seguro",
        "flag_resgate_pago",
    )
    assert financial_rows == [(0.0312, 1), (0.0938, 0), (0, 0), (0, 0)]
    market_rows = collect_sorted_by_id(
        tables.silver_market(spark, source_dir),
        "aumento_volatilidade",
        "flag_queda_acentuada",
    )
    assert market_rows == [(0.0312, 0), (-0.0938, 1), (None, 0)]


def test_restricted_master_excludes_features_derived_from_restricted_columns(
    spark, source_dir
):
    master_df = tables.restricted_silver_master(spark, source_dir)
    assert not {"flag_resgate_pago", "proporcao_seguro", "dias_ate_divulgacao"} & set(
        master_df.columns
    )
    assert collect_sorted_by_id(master_df, "porte_empresa")[2] == ("nao_informado",)


def test_sector_attack_rankings_exact(spark, source_dir):
    assert set(sector_attack_rankings_exact(spark, source_dir).collect()) == {
        ("52", "apt", 1, 20, 40, 1),
        ("52", "ransomware", 2, 12.5, 20, 2),
        ("62", "apt", 1, None, 30, None),
        (None, "worm", 1, 99, 2, None),
    }
