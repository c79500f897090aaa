"""Readers for raw Parquet tables, each a file or directory named ``<dataset>.parquet`` in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachlake.datasets import Dataset
from breachlake.operators.frames import replace_nan_with_null
from breachlake.sources.files import escape_glob

# By default, a file stream silently skips files over a week older than the newest one, which can miss restored files.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, source_dir: str, dataset: Dataset) -> DataFrame:
    """Read the dataset with its declared schema, replacing NaN with null. Missing columns are read as null."""
    return replace_nan_with_null(
        spark.read.schema(dataset.schema).parquet(table_path(source_dir, dataset))
    )


def stream_table(
    spark: SparkSession, source_dir: str, dataset: Dataset, files_per_batch: int
) -> DataFrame:
    """Read the dataset like ``read_table``, but as a stream that processes each file once as it arrives."""
    reader = spark.readStream.schema(dataset.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # A file stream treats a literal path as a directory, whereas a glob can also match a single file.
    stem = escape_glob(table_path(source_dir, dataset).removesuffix(".parquet"))
    return replace_nan_with_null(reader.parquet(stem + "[.]parquet"))


def table_path(source_dir: str, dataset: Dataset) -> str:
    return f"{str(source_dir).rstrip('/')}/{dataset.name}.parquet"
