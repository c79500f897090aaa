"""Data quality report for checking that the Silver and Gold tables are ready for modelling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    desc,
    inline,
    lit,
    size,
    try_divide,
    when,
    xxhash64,
)

from breachlake.datasets import LABEL
from breachlake.operators.frames import union_labelled
from breachlake.operators.frequencies import top
from breachlake.operators.metrics import SCORES
from breachlake.operators.profile import null_count_list
from breachlake.plans.gold.recipes import read_ml_table_with_split
from breachlake.plans.gold.steps import summarize_outliers
from breachlake.plans.gold.tables import GOLD_TEST, GOLD_TRAIN, build_gold
from breachlake.plans.modelling.training import METRICS_REPORT
from breachlake.plans.silver.tables import (
    MASTER,
    ML_TABLE,
    build_master_table,
    write_ml_table,
)
from breachlake.session import run_in_parallel, materialize, scratch_scope
from breachlake.sources.lake import GOLD, REPORTS, SILVER, Lake
from breachlake.sources.markdown import render_report
from breachlake.sources.tables import read_table

REPORT = "silver_gold_quality_report"
TOP_NULL_COLUMNS = 10

_LAYER_BY_TABLE = {MASTER: SILVER, ML_TABLE: SILVER, GOLD_TRAIN: GOLD, GOLD_TEST: GOLD}


def silver_gold_quality_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the master, ML and Gold tables, and report their size, nulls, duplicates and class balance."""
    lake = Lake(spark, output_dir)
    read_raw = partial(read_table, spark, source_dir)
    write_ml_table(
        lake, lake.write(build_master_table(read_raw), SILVER, MASTER), read_raw
    )
    build_gold(lake)
    return report_model_readiness(lake)


def report_model_readiness(lake: Lake) -> DataFrame:
    """Write the size, nulls, duplicates and class balance of the four stored tables as a table and as Markdown.

    The Markdown report also lists the ML table columns with the most nulls, the outliers capped in the train and
    test sets, and the model metrics if the lake has any.
    """
    return report_on_split(lake, read_ml_table_with_split(lake))


def report_on_split(lake: Lake, rows: DataFrame) -> DataFrame:
    """Write the ``report_model_readiness`` report, given the already split ML table as ``rows``."""
    with scratch_scope(lake.spark):
        outliers_df, *profiles = run_in_parallel(
            lake.spark,
            lambda: summarize_outliers(rows),
            *(
                partial(_profile_table, lake.read(layer, name))
                for name, layer in _LAYER_BY_TABLE.items()
            ),
        )
        summary_df = lake.write(
            union_labelled(dict(zip(_LAYER_BY_TABLE, profiles)), "table_name"),
            REPORTS,
            REPORT,
        )
    ml_df = lake.read(SILVER, ML_TABLE)
    null_counts_df = ml_df.agg(null_count_list(ml_df.columns).alias("counts")).select(
        inline("counts")
    )
    sections = {
        "Tables": summary_df.orderBy(desc("num_rows"), "table_name"),
        "Emptiest columns of the modelling table": top(
            null_counts_df, TOP_NULL_COLUMNS, desc("nulls"), "column_name"
        ),
        "Outlier limits, fitted on train": outliers_df,
    }
    if lake.has(REPORTS, METRICS_REPORT):
        sections["Models, as last trained"] = lake.read_csv(METRICS_REPORT).select(
            "model", "dataset", *SCORES
        )
    lake.write_document(
        f"{REPORT}.md",
        render_report(lake.spark, "Silver and Gold data quality", sections),
    )
    return summary_df


def _profile_table(table: DataFrame) -> DataFrame:
    """Materialize a one-row table profile in a single scan, with a fixed number of aggregates for any column count."""
    aliases = [f"c{position}" for position in range(len(table.columns))]
    null_mask = f"array({', '.join(f'{name} IS NULL' for name in aliases)})"
    label_col = aliases[table.columns.index(LABEL)]
    hash_exprs = ("xxhash64(1, *) AS a", "xxhash64(2, *) AS b")
    hashed_df = table.toDF(*aliases).selectExpr(
        f"{label_col} AS label", f"{null_mask} AS is_null", *hash_exprs
    )
    null_count = size(array_remove("is_null", False)).alias("nulls")
    # xxhash64 skips nulls, so hash the null mask too to distinguish rows with nulls in different columns.
    grouped_df = hashed_df.groupBy(
        "label", null_count, xxhash64("a", "is_null"), "b"
    ).count()
    row_count = col("count")
    totals_df = grouped_df.agg(
        F.sum(row_count).alias("num_rows"),
        lit(len(aliases)).alias("num_columns"),
        F.sum(col("nulls") * row_count).alias("total_nulls"),
        F.sum(row_count - 1).alias("duplicate_rows"),
        *(
            F.sum(when(col("label") == value, row_count)).alias(f"class_{value}")
            for value in (0, 1)
        ),
    )
    return materialize(
        totals_df.fillna(0).withColumn(
            "class_1_share", try_divide("class_1", "num_rows")
        )
    )
