"""Profiling of CSV deliveries before ingestion: duplicate files, header variants, types and malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    substring,
    when,
)

from breachlake.datasets import DELIVERIES
from breachlake.functions.coercion import (
    BOOLEAN_TEXT,
    INTEGER_TEXT,
    NUMBER_TEXT,
    to_boolean,
)
from breachlake.functions.text import matches_fully
from breachlake.operators.joins import join_lookup
from breachlake.session import materialize
from breachlake.sources import deliveries
from breachlake.sources.tables import read_table

SHORT_HASH_LENGTH = 16


def source_file_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each delivery's hash and size, flagging exact duplicates of an earlier file in the same dataset."""
    content_keys = ["dataset", "file_hash_sha256"]
    files_df = materialize(
        deliveries.with_fingerprint(read_table(spark, source_dir, DELIVERIES)).drop(
            "csv_text"
        )
    )
    earliest_id = deliveries.earliest_file_id().alias("first_file_id")
    counts_df = files_df.groupBy(*content_keys).agg(
        count("*").alias("copies"), earliest_id
    )
    duplicates_df = materialize(counts_df.where(col("copies") > 1))
    first_file_id = coalesce("first_file_id", "file_id")
    return join_lookup(
        files_df, duplicates_df, content_keys, spread_by="file_id"
    ).select(
        "file_id",
        "dataset",
        "file_name",
        "file_hash_sha256",
        substring("file_hash_sha256", 1, SHORT_HASH_LENGTH).alias("short_hash"),
        "file_size_bytes",
        coalesce("copies", lit(1)).alias("copies"),
        first_file_id.alias("first_file_id"),
        (first_file_id != col("file_id")).alias("is_repeat"),
    )


def header_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each raw header to its snake_case name, counting the files that use it and those where the name collides."""
    headers_df = deliveries.with_header(deliveries.read_deliveries(spark, source_dir))
    name_pairs = inline(array_distinct(arrays_zip("header", "names"))).alias(
        "raw_name", "column_name"
    )
    name_count = size("names") - size(array_remove("names", col("column_name")))
    return (
        headers_df.select("dataset", "names", name_pairs)
        .groupBy("dataset", "raw_name", "column_name")
        .agg(
            count("*").alias("files"), count_if(name_count > 1).alias("colliding_files")
        )
    )


def csv_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each CSV column, for comparison with the declared schemas."""
    counts_df = (
        deliveries.explode_fields(deliveries.read_deliveries(spark, source_dir))
        .groupBy("dataset", "column_name")
        .agg(
            count_if(~col("text").isin("", "NaN")).alias("present"),
            count_if(matches_fully("text", INTEGER_TEXT)).alias("integers"),
            count_if(matches_fully("text", NUMBER_TEXT)).alias("numbers"),
            count_if(matches_fully("text", BOOLEAN_TEXT)).alias("booleans"),
        )
    )
    present_count = col("present")
    inferred_type = (
        when(present_count == 0, "double")
        .when(col("integers") == present_count, "bigint")
        .when(col("numbers") == present_count, "double")
        .when(col("booleans") == present_count, "boolean")
        .otherwise("string")
    )
    return counts_df.withColumn("inferred_type", inferred_type)


def boolean_coercion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the true, false, empty and invalid values in each column whose name indicates a boolean."""
    text = col("text")
    value = to_boolean(text)
    return (
        deliveries.explode_fields(
            deliveries.read_deliveries(spark, source_dir), flags_only=True
        )
        .groupBy("dataset", "column_name")
        .agg(
            count_if(value).alias("true_count"),
            count_if(~value).alias("false_count"),
            count_if(text == "").alias("null_count"),
            count_if((text != "") & value.isNull()).alias("invalid_count"),
        )
    )


def rejected_delivery_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw records that Bronze rejects for having too many fields, so they can be fixed upstream."""
    return deliveries.get_rejected_records(
        deliveries.read_deliveries(spark, source_dir)
    )
