"""Convert Parquet files with nanosecond timestamps, which pandas writes but Spark can't read by default."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit, timestamp_micros

from breachlake.functions.columns import column
from breachlake.session import clone_session
from breachlake.sources.files import escape_glob, paths_overlap, parquet_fields

# Maps Parquet's two nanosecond logical types (UTC-adjusted and local) to their Spark types.
_NANOSECOND_TYPES = {
    "TIMESTAMP(NANOS,true)": "timestamp",
    "TIMESTAMP(NANOS,false)": "timestamp_ntz",
}

_CONVERSION_SETTINGS = {
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

_MAX_CONCURRENT_FOOTER_READS = 16


def rewrite_with_microseconds(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Copy a Parquet table with its nanosecond timestamps floored to microseconds, and return the copy.

    Input files may use different timestamp units. The output is overwritten, and the source is left unchanged.
    """
    if paths_overlap(spark, input_dir, output_dir):
        raise ValueError("The copy needs a folder apart from the source.")
    session = clone_session(spark, _CONVERSION_SETTINGS)
    files_by_schema = defaultdict(list)
    files = session.read.parquet(input_dir).inputFiles()
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, fields in zip(files, pool.map(partial(parquet_fields, spark), files)):
            files_by_schema[tuple(fields.items())].append(escape_glob(unquote(file)))
    reader = (
        session.read.option("basePath", input_dir)
        if len(files_by_schema) > 1
        else session.read
    )
    converted_dfs = (
        _convert_nano_timestamps(
            reader.parquet(*(paths if len(paths) < len(files) else [input_dir])),
            dict(fields),
        )
        for fields, paths in sorted(files_by_schema.items())
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), converted_dfs
    )
    union_df.write.parquet(output_dir, mode="overwrite")
    return spark.read.schema(union_df.schema).parquet(output_dir)


def _convert_nano_timestamps(
    df: DataFrame, logical_types: Mapping[str, str]
) -> DataFrame:
    conversions = {
        name: timestamp_micros(_floor_nanos_to_micros(column(name))).cast(
            _NANOSECOND_TYPES[logical_type]
        )
        for name, logical_type in logical_types.items()
        if logical_type in _NANOSECOND_TYPES
    }
    return df.withColumns(conversions)


def _floor_nanos_to_micros(nanos: Column) -> Column:
    """Convert to microseconds using integer floor division, since a double can't represent 19 digits exactly."""
    return call_function("div", nanos, lit(1000)) - (nanos % 1000 < 0).cast("int")
