"""Storage footprint of the Bronze and Silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, when

from breachlake.datasets import EXTRACTS, ROW_ORDER
from breachlake.operators.frames import create_literal_table, union_labelled
from breachlake.plans.bronze.ingest import load_raw_tables
from breachlake.plans.silver.tables import write_silver_tables
from breachlake.sources.files import read_binary_files
from breachlake.sources.lake import BRONZE, SILVER, Lake, count_rows_by_table

_LAYERS = (BRONZE, SILVER)


def layer_size_comparison(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three raw tables into Bronze and Silver, and compare row counts, column counts and size on disk."""
    lake = Lake(spark, output_dir)
    load_raw_tables(lake, source_dir)
    write_silver_tables(lake, lambda dataset: lake.read(BRONZE, dataset.name), EXTRACTS)
    return compare_layers(lake)


def list_data_files(lake: Lake, layer: str) -> DataFrame:
    """List each dataset's Parquet files in a layer, with their ``length`` in bytes, without opening them."""
    files_by_dataset = {
        ds.name: read_binary_files(lake.spark, lake.path(layer, ds.name), "*.parquet")
        for ds in EXTRACTS
    }
    return union_labelled(files_by_dataset, "dataset").select(
        "dataset", "path", "length"
    )


def compare_layers(lake: Lake) -> DataFrame:
    """Return each dataset's row count, column count (excluding ``row_no``) and size in KB in Bronze and Silver."""
    join_keys = ["layer", "dataset"]
    tables = {
        (layer, ds.name): lake.read(layer, ds.name).drop(ROW_ORDER)
        for layer in _LAYERS
        for ds in EXTRACTS
    }
    column_counts = [(*table_key, len(df.columns)) for table_key, df in tables.items()]
    files = union_labelled(
        {layer: list_data_files(lake, layer) for layer in _LAYERS}, "layer"
    )
    metrics_df = (
        count_rows_by_table(tables, join_keys)
        .withColumnRenamed("num_rows", "rows")
        .join(
            create_literal_table(
                lake.spark, column_counts, "layer string, dataset string, columns int"
            ),
            join_keys,
        )
        .join(
            files.groupBy(*join_keys).agg(
                bround(F.sum("length") / 1024, 1).alias("kb")
            ),
            join_keys,
        )
    )
    return metrics_df.groupBy("dataset").agg(
        *(
            F.max(when(col("layer") == layer, col(metric))).alias(f"{layer}_{metric}")
            for metric in ("rows", "columns", "kb")
            for layer in _LAYERS
        )
    )
