"""Rebuild the modelling table, the Gold layer and the models after the data leakage rules change."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from breachlake.datasets import KEY, LABEL, LEAKAGE_CATALOG
from breachlake.operators.split import SPLIT
from breachlake.plans.gold.recipes import materialize_modelling_rows
from breachlake.plans.gold.tables import store_gold
from breachlake.plans.modelling.training import train_all
from breachlake.plans.silver.leakage import judge_columns
from breachlake.plans.silver.tables import (
    build_master_table,
    write_ml_table_with_checklist,
)
from breachlake.sources.lake import Lake
from breachlake.sources.tables import read_table

# Default overrides for the leakage catalog.
EXCLUDED_COLUMNS = (
    "confidence_tier",
    "data_source_type",
    "earnings_announcement_within_7d",
)
ALLOWED_COLUMNS = ("discovery_date", "dias_ate_descoberta")


def schema_driven_gold(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    removed: Collection[str] = EXCLUDED_COLUMNS,
    admitted: Collection[str] = ALLOWED_COLUMNS,
) -> DataFrame:
    """Rebuild Gold and retrain the models on the columns allowed by the leakage catalog and its overrides.

    Returns the features in long format, one row per incident and feature, omitting zero-valued indicators. The ID
    always stays in the modelling table because the split needs it, but it is never used as a feature.
    """
    lake = Lake(spark, output_dir)
    read_raw = partial(read_table, spark, source_dir)
    master_df = build_master_table(read_raw)
    catalog_df = read_raw(LEAKAGE_CATALOG)
    allowed_cols = {
        row.column_name
        for row in judge_columns(master_df.columns, catalog_df).where("kept").collect()
    }
    selected_cols = allowed_cols.difference(removed).union(admitted, [KEY, LABEL])
    write_ml_table_with_checklist(
        lake,
        master_df.select([name for name in master_df.columns if name in selected_cols]),
        catalog_df,
        read_raw,
    )
    modelling_df = materialize_modelling_rows(lake)
    fitted = store_gold(lake, modelling_df)
    train_all(lake, modelling_df, fitted)
    return fitted.long_table(modelling_df, KEY, [SPLIT, LABEL])
