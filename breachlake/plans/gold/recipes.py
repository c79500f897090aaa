"""Feature specifications and the train/test split for the ML table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from breachlake.datasets import (
    ATTACK_VECTORS,
    ATTRIBUTION_LEVELS,
    KEY,
    LABEL,
    MARKET,
    NOT_INFORMED,
    ROW_ORDER,
    SIZE_BANDS,
    VECTOR,
)
from breachlake.operators.frames import columns_of_type
from breachlake.operators.preprocessing import Recipe
from breachlake.operators.split import SPLIT, with_split
from breachlake.plans.silver.tables import ML_TABLE, read_blank_id_positions
from breachlake.plans.silver.views import SilverViews, with_market
from breachlake.session import materialize
from breachlake.sources.lake import SILVER, Lake

SEED = 42
TEST_SHARE = 0.2

# Split metadata saved with every fitted state to identify its training data.
SPLIT_SETTINGS = {"target": LABEL, "seed": SEED, "test_share": TEST_SHARE}

ORDINAL_CATEGORIES = {
    VECTOR: ATTACK_VECTORS,
    "attribution_confidence": ATTRIBUTION_LEVELS,
    "porte_empresa": SIZE_BANDS,
}
NOMINAL_COLUMNS = ("industry_primary", "data_source_type", "data_type")
COMPANY_SIZE_COLUMNS = ("company_revenue_usd", "employee_count")
CONTINUOUS_COLUMNS = (
    *COMPANY_SIZE_COLUMNS,
    "price_7d_before",
    "volume_avg_30d_baseline",
    "pre_incident_volatility_30d",
)
BOOLEAN_COLUMNS = (
    "is_public_company",
    "incident_date_estimated",
    "earnings_announcement_within_7d",
)
FLAG_COLUMNS = ("flag_ransomware", "flag_atribuicao_conhecida")
DISCRETE_COLUMNS = (
    "ano_incidente",
    "mes_incidente",
    "trimestre_incidente",
    "confidence_tier",
)

GOLD_RECIPE = Recipe(
    ordinals=ORDINAL_CATEGORIES,
    nominals=NOMINAL_COLUMNS,
    missing_category=NOT_INFORMED,
    drop_first=True,
    numbers=CONTINUOUS_COLUMNS,
    capped=COMPANY_SIZE_COLUMNS,
    scaled=True,
    booleans=(*BOOLEAN_COLUMNS, *FLAG_COLUMNS),
    unchanged=DISCRETE_COLUMNS,
)

# Minimal preprocessing for a tree, used to benchmark the Gold recipe: no ordinal encoding, capping or scaling.
BASELINE_RECIPE = Recipe(
    nominals=(
        "industry_primary",
        VECTOR,
        "attribution_confidence",
        "data_type",
        "data_source_type",
        "porte_empresa",
    ),
    missing_category=NOT_INFORMED,
    numbers=(*CONTINUOUS_COLUMNS, *DISCRETE_COLUMNS),
    booleans=BOOLEAN_COLUMNS,
    unchanged=FLAG_COLUMNS,
)

MARKET_INPUTS = tuple(name for name in GOLD_RECIPE.inputs if name in MARKET.columns)


def adapt_recipe_to_table(recipe: Recipe, ml_df: DataFrame) -> Recipe:
    """Adapt a recipe to the ML table's schema: skip missing columns and add extra numeric columns as features."""
    numeric_cols = columns_of_type(
        ml_df, "double", "float", "bigint", "int", "smallint", "tinyint"
    )
    numeric_features = tuple(
        name
        for name in numeric_cols
        if name in recipe.numbers or name not in (*recipe.inputs, LABEL)
    )
    return replace(recipe, numbers=numeric_features).restricted_to(ml_df.columns)


def read_ml_table_with_split(lake: Lake) -> DataFrame:
    """Read the stored ML table and add a ``split`` column matching the one computed from the raw tables."""
    blank_id_positions = read_blank_id_positions(lake)
    row_order = when(isnull(KEY), blank_id_positions.get(None, 0)).otherwise(
        blank_id_positions.get("", 1)
    )
    return with_split(
        lake.read(SILVER, ML_TABLE), KEY, LABEL, TEST_SHARE, SEED, row_order
    )


def materialize_modelling_rows(lake: Lake) -> DataFrame:
    """Materialize the key, label, split and recipe inputs so that repeated training scans don't rehash every id."""
    ml_df = read_ml_table_with_split(lake)
    required_cols = {
        KEY,
        LABEL,
        SPLIT,
        *adapt_recipe_to_table(GOLD_RECIPE, ml_df).inputs,
        *adapt_recipe_to_table(BASELINE_RECIPE, ml_df).inputs,
    }
    return materialize(
        ml_df.drop(*(name for name in ml_df.columns if name not in required_cols))
    )


def build_incidents_with_split(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Build the requested feature columns, plus the key, label and ``split``, directly from the raw tables."""
    silver = SilverViews(spark, source_dir)
    incidents_df = silver.incidents()
    if set(columns) & set(MARKET_INPUTS):
        incidents_df = with_market(incidents_df, silver.market())
    labelled_df = silver.labelled(incidents_df, [KEY, ROW_ORDER, *columns])
    return with_split(labelled_df, KEY, LABEL, TEST_SHARE, SEED, order=ROW_ORDER)
