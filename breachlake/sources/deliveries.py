"""Read and parse CSV deliveries: a table with one whole file per row, each with its own header.

Byte-order marks and blank lines are ignored. Header names are normalized to snake_case, and duplicates resolve to the
first occurrence. Short records are padded with nulls; records with more fields than the header are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_prepend,
    coalesce,
    col,
    element_at,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    transform_values,
    when,
)

from breachlake.datasets import DELIVERIES, ROW_ORDER
from breachlake.functions import csv_text
from breachlake.functions.coercion import BOOLEAN_NAMES, coerced, to_boolean
from breachlake.functions.text import snake_case
from breachlake.operators.frames import with_column_evaluated_once
from breachlake.operators.joins import broadcast_if_small
from breachlake.operators.ranks import with_place
from breachlake.session import materialize
from breachlake.sources.audit import audit_columns
from breachlake.sources.files import read_binary_files
from breachlake.sources.tables import read_table

# Upper bound on records per file, since a file's text is a single value of at most 2 GB.
_RECORDS_PER_FILE = 10**10


def read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the deliveries table, repartitioning it for parsing if needed."""
    files = read_table(spark, source_dir, DELIVERIES)
    return repartition_for_parsing(files, len(files.inputFiles()))


def read_landing_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``<input_dir>/<dataset>/<name>.csv`` files as deliveries, numbered by modification time."""
    files = read_binary_files(spark, input_dir, "*.csv")
    ranked_files = with_place(
        files.select("path", "modificationTime"), [], "modificationTime", "path"
    )
    return files.join(
        broadcast_if_small(ranked_files.select("path", "place")), "path"
    ).select(
        col("place").cast("bigint").alias("file_id"),
        element_at(split("path", "/"), -2).alias("dataset"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        col("content").cast("string").alias("csv_text"),
    )


def with_arrival_order(files: DataFrame) -> DataFrame:
    """Add ``file_no``, each file's rank by delivery time and then id, which is later used to order its rows."""
    ranked_files = with_place(
        files.select("file_id", "delivered_at"), [], "delivered_at", "file_id"
    )
    file_numbers = materialize(
        ranked_files.select("file_id", col("place").alias("file_no"))
    )
    return files.join(broadcast_if_small(file_numbers), "file_id")


def repartition_for_parsing(files: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition if there are fewer input partitions than cores. Shuffling text is far cheaper than parsing it."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(num_cores, "file_id") if num_partitions < num_cores else files
    )


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Add each file's SHA-256 hash and size in bytes."""
    return files.withColumns(
        {
            "file_hash_sha256": sha2("csv_text", 256),
            "file_size_bytes": octet_length("csv_text").cast("bigint"),
        }
    )


def earliest_file_id() -> Column:
    """Return an aggregate expression for the id of a group's earliest delivery, breaking ties by lowest id."""
    return F.min(struct("delivered_at", "file_id"))["file_id"]


def with_header(files: DataFrame) -> DataFrame:
    """Add the raw ``header`` fields and their normalized ``names``, in the same order."""
    header_df = with_column_evaluated_once(
        files, "header", csv_text.header_fields("csv_text")
    )
    return with_column_evaluated_once(
        header_df, "names", transform("header", snake_case)
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Replace each file's text with its header ``names``, its ``records`` as arrays of fields, and record counts.

    ``num_rows`` counts the valid records, and ``rejected_rows`` counts the rest.
    """
    fields = transform(csv_text.data_records("csv_text"), csv_text.fields)
    parsed_df = with_column_evaluated_once(with_header(files), "records", fields).drop(
        "csv_text", "header"
    )
    rejected_count = size(
        F.filter("records", lambda record: size(record) > size("names"))
    ).cast("bigint")
    return parsed_df.withColumns(
        {"num_rows": size("records") - rejected_count, "rejected_rows": rejected_count}
    )


def get_rejected_records(files: DataFrame) -> DataFrame:
    """Return the raw records that have more fields than their header, with their source file and position."""
    rejected_df = _explode_records(with_header(files)).where(~_fits_header())
    field_counts = size("names").alias("header_fields"), size("fields").alias(
        "record_fields"
    )
    return rejected_df.select(
        "file_id", "dataset", "file_name", "record_no", *field_counts, "record"
    )


def build_bronze_rows(
    files: DataFrame,
    columns: Mapping[str, str],
    loaded_at: datetime,
    *extra_columns: Column,
) -> DataFrame:
    """Build one Bronze row per valid record, matching ``columns`` to the header by name.

    ``files`` must have passed through ``with_fingerprint`` and ``parse_deliveries``. ``row_no`` orders the rows by
    file and record. Any ``extra_columns``, such as those from ``build_extra_column_maps``, precede the audit columns.
    """
    file_no = col("file_no" if "file_no" in files.columns else "file_id")
    declared_names = lit(list(columns)).cast("array<string>")
    indexed_df = files.withColumns(
        {
            "places": transform(declared_names, _header_index),
            "extras": array_except("names", declared_names),
        }
    )
    exploded_df = indexed_df.select(
        "*", posexplode("records").alias("earlier", "fields")
    ).drop("records")
    valid_df = exploded_df.where(_fits_header()).withColumn(
        "texts", transform("places", _field_at)
    )
    raw_values = col("texts")
    return valid_df.select(
        (file_no.cast("decimal(19, 0)") * _RECORDS_PER_FILE + col("earlier") + 1).alias(
            ROW_ORDER
        ),
        *(
            coerced(raw_values[index], sql_type).alias(name)
            for index, (name, sql_type) in enumerate(columns.items())
        ),
        *extra_columns,
        *audit_columns(loaded_at),
    )


def build_extra_column_maps() -> list[Column]:
    """Pack undeclared columns into maps for ``build_bronze_rows``, so that a delivery can't cause schema drift.

    ``extra_flags`` holds the columns with boolean-style names, and ``extra_text`` holds the rest.
    """
    return [
        transform_values(
            _build_extra_column_map(_is_flag), lambda _, text: to_boolean(text)
        ).alias("extra_flags"),
        _build_extra_column_map(lambda name: ~_is_flag(name)).alias("extra_text"),
    ]


def explode_fields(files: DataFrame, *, flags_only: bool = False) -> DataFrame:
    """Return one row per valid record and column: ``dataset``, ``column_name`` and ``text`` (empty if missing).

    Each header adds a row with null text per column, so that columns without any records still appear. With
    ``flags_only``, only columns with boolean-style names are included.
    """
    names = (
        F.filter(array_distinct("names"), _is_flag)
        if flags_only
        else array_distinct("names")
    )
    columns = transform(
        names,
        lambda name: struct(
            name.alias("column_name"), _header_index(name).alias("place")
        ),
    )
    selected_df = with_column_evaluated_once(
        with_header(files), "wanted", columns
    ).where(size("wanted") > 0)
    records = array_prepend(csv_text.data_records("csv_text"), lit(None).cast("string"))
    exploded_df = selected_df.withColumn("record", explode(records))
    parsed_df = with_column_evaluated_once(
        exploded_df, "fields", csv_text.fields(col("record"))
    )
    text = when(col("fields").isNotNull(), coalesce(get("fields", "place"), lit("")))
    fields_df = parsed_df.where(col("fields").isNull() | _fits_header()).select(
        "dataset", "fields", inline("wanted")
    )
    return fields_df.select("dataset", "column_name", text.alias("text"))


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode ``with_header`` output to one row per record, valid or not: ``record_no``, ``record`` and ``fields``."""
    exploded_df = files.select(
        "*", posexplode(csv_text.data_records("csv_text")).alias("record_no", "record")
    )
    numbered_df = exploded_df.drop("csv_text").withColumn(
        "record_no", col("record_no") + 1
    )
    return with_column_evaluated_once(
        numbered_df, "fields", csv_text.fields(col("record"))
    )


def _fits_header() -> Column:
    return size("fields") <= size("names")


def _is_flag(name: Column) -> Column:
    return name.rlike(BOOLEAN_NAMES)


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if it is missing."""
    return array_position("names", name).cast("int") - 1


def _field_at(place: Column) -> Column:
    text = get("fields", place)
    return when(text != "", text)


def _build_extra_column_map(predicate: Callable[[Column], Column]) -> Column:
    names = F.filter("extras", predicate)
    return map_from_arrays(
        names, transform(names, lambda name: _field_at(_header_index(name)))
    )
