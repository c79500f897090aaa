"""Rebuild Silver from the extracts merged with the update feed, or from the delivered files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    lit,
    sort_array,
    when,
)

from breachlake.datasets import (
    EXTRACTS,
    FINANCIAL,
    INCIDENTS,
    KEY,
    LABEL,
    MARKET,
    ROW_ORDER,
    UPDATES,
    VECTOR,
    Dataset,
)
from breachlake.functions.columns import alias_columns, matching_condition_names
from breachlake.operators.frames import create_literal_table
from breachlake.operators.joins import (
    JOIN_KEY_COLUMNS,
    join_one_to_one,
    resolve_joined_names,
    with_null_safe_join_key,
)
from breachlake.plans.bronze.ingest import load_deliveries
from breachlake.plans.silver.cleaning import (
    clean_financial,
    clean_incidents,
    clean_market,
    deduplicate_extract,
)
from breachlake.plans.silver.conventions import STANDARD_CONVENTIONS
from breachlake.plans.silver.label import IMPACT_MEASURES
from breachlake.plans.silver.revisions import (
    CURRENT_INCIDENTS,
    upsert_current_incidents,
)
from breachlake.plans.silver.tables import (
    MASTER,
    build_silver,
    build_keyed_master,
    build_silver_rows,
    write_ml_table,
    stored_master,
)
from breachlake.plans.silver.views import (
    FINANCIAL_SUFFIX,
    MARKET_SUFFIX,
    with_financial,
    with_market,
)
from breachlake.session import cached, default_settings, scratch_scope
from breachlake.sources import deliveries
from breachlake.sources.lake import REPORTS, SILVER, Lake
from breachlake.sources.tables import read_table

CHANGES_REPORT = "silver_changes"

_LOW_DISK_SETTINGS = {
    # Small input partitions avoid spills: each task sorts its rows, which expand to over 10x their size on disk.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Use stronger compression because each incident is stored in five tables.
    "spark.sql.parquet.compression.codec": "zstd",
}

_KEY_METRICS = {
    FINANCIAL.name: ("direct_loss_usd", "proporcao_seguro", "flag_resgate_pago"),
    MARKET.name: ("abnormal_return_1d", "flag_queda_acentuada", "aumento_volatilidade"),
}


def silver_revision_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed, rebuild Silver from the merged incidents, and report the changes to the master table.

    Medians and the label are refitted on the reported values, so an incident can change without being revised.
    The old and new master tables reuse the same shuffle of each extract, so comparing them needs no extra shuffle.
    """
    lake = Lake(spark, output_dir)
    read_raw = partial(read_table, spark, source_dir)
    is_initial_load = not lake.has(SILVER, CURRENT_INCIDENTS.name)
    with (
        default_settings(spark, _LOW_DISK_SETTINGS),
        scratch_scope(spark),
        cached(deduplicate_extract(read_raw(INCIDENTS))) as extract_df,
    ):
        merged_df = upsert_current_incidents(
            lake, extract_df.dropna(subset=[KEY]), read_raw(UPDATES)
        )

        def read_merged(dataset: Dataset) -> DataFrame:
            return (
                merged_df.withColumn(ROW_ORDER, lit(0))
                if dataset is INCIDENTS
                else read_raw(dataset)
            )

        # Only co-partition on the initial load: a table from an earlier run may be based on a different extract.
        copartitioned_df = (
            _copartition_with_extract(merged_df, extract_df)
            if is_initial_load
            else None
        )
        with stored_master(lake, read_merged, first_incidents=copartitioned_df) as (
            incidents_df,
            *impact_dfs,
        ):
            old_df = build_keyed_master(
                build_silver_rows(read_raw, INCIDENTS, first=extract_df), *impact_dfs
            )
            write_ml_table(lake, lake.read(SILVER, MASTER), read_merged)
            return lake.write(
                _diff_masters(
                    old_df, build_keyed_master(incidents_df, *impact_dfs), merged_df
                ),
                REPORTS,
                CHANGES_REPORT,
            )


def silver_from_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all delivered files through Bronze into Silver in arrival order, keeping undeclared columns.

    Returns each incident with its key metrics, and its undeclared values as ``<master column>=<value>``.
    """
    lake = Lake(spark, output_dir)
    derived_cols = _get_derived_column_names(spark)
    files = deliveries.with_arrival_order(deliveries.read_deliveries(spark, source_dir))
    load_deliveries(lake, files, new_columns_except=derived_cols)
    build_silver(lake, replace(STANDARD_CONVENTIONS, keep_undeclared=True))
    columns_by_table = {
        dataset.name: lake.read(SILVER, dataset.name).drop(KEY).columns
        for dataset in EXTRACTS
    }
    column_mappings = {
        INCIDENTS.name: {name: name for name in columns_by_table[INCIDENTS.name]}
    }
    for name, suffix in (
        (FINANCIAL.name, FINANCIAL_SUFFIX),
        (MARKET.name, MARKET_SUFFIX),
    ):
        existing_cols = [
            column
            for mapping in column_mappings.values()
            for column in mapping.values()
        ]
        column_mappings[name] = resolve_joined_names(
            existing_cols, columns_by_table[name], suffix
        )
    return _with_extra_values(lake.read(SILVER, MASTER), column_mappings, derived_cols)


def _copartition_with_extract(merged_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Co-partition the merged rows with their source extract. For unchanged rows, only the id is shuffled."""
    is_unchanged = col("outcome") == "unchanged"
    unchanged_ids_df = merged_df.where(is_unchanged).select(KEY, "outcome")
    keyed_df = with_null_safe_join_key(
        merged_df.where(~is_unchanged).unionByName(
            unchanged_ids_df, allowMissingColumns=True
        ),
        KEY,
    )
    value_cols = (name for name in INCIDENTS.columns if name != KEY)
    value_exprs = {
        name: when(is_unchanged, col(f"{name}_old")).otherwise(col(name))
        for name in value_cols
    }
    return join_one_to_one(keyed_df, extract_df, KEY, "_old").select(
        KEY, *alias_columns(value_exprs), *JOIN_KEY_COLUMNS
    )


def _diff_masters(
    old_df: DataFrame, new_df: DataFrame, merged_df: DataFrame
) -> DataFrame:
    """Return each incident in the new master with its merge outcome and the columns that differ from the old master."""
    revised_df = merged_df.where(col("outcome") != "unchanged").select(KEY, "outcome")
    outcomes_df = join_one_to_one(new_df, revised_df, KEY, "_merged").fillna(
        {"outcome": "unchanged"}
    )
    is_existing = col("outcome") != "inserted"
    compared_cols = new_df.drop(KEY, *JOIN_KEY_COLUMNS).columns
    change_conditions = {
        name: is_existing & ~col(name).eqNullSafe(col(f"{name}_old"))
        for name in compared_cols
    }
    return join_one_to_one(outcomes_df, old_df, KEY, "_old").select(
        KEY,
        "outcome",
        matching_condition_names(change_conditions).alias("changed_columns"),
        col(f"{LABEL}_old").alias("previous_label"),
        LABEL,
        VECTOR,
        *IMPACT_MEASURES,
        "direct_loss_usd",
        "abnormal_return_1d",
    )


def _with_extra_values(
    master_df: DataFrame,
    column_mappings: dict[str, dict[str, str]],
    derived_cols: set[str],
) -> DataFrame:
    """Pack undeclared columns into ``extra_values``. ``column_mappings`` maps dataset columns to their master names."""
    extra_cols = [
        master_name
        for dataset in EXTRACTS
        for name, master_name in column_mappings[dataset.name].items()
        if name not in dataset.columns and name not in derived_cols
    ]
    extra_values = array(*(concat(lit(f"{name}="), name) for name in extra_cols)).cast(
        "array<string>"
    )
    return master_df.select(
        KEY,
        *(name for name in column_mappings[INCIDENTS.name] if name not in extra_cols),
        *(
            col(column_mappings[table][name]).alias(name)
            for table, names in _KEY_METRICS.items()
            for name in names
        ),
        sort_array(array_compact(extra_values)).alias("extra_values"),
    )


def _get_derived_column_names(spark: SparkSession) -> set[str]:
    """Return the names of the columns that Silver derives, which deliveries are not allowed to supply."""
    incidents_df, financial_df, market_df = (
        create_literal_table(spark, [], dataset.schema).drop(ROW_ORDER)
        for dataset in EXTRACTS
    )
    master_df = with_market(
        with_financial(clean_incidents(incidents_df), clean_financial(financial_df)),
        clean_market(market_df),
    )
    return {LABEL, *master_df.columns}.difference(
        *(dataset.columns for dataset in EXTRACTS)
    )
