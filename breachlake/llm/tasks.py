"""Helpers for running this package's array code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from breachlake.functions.columns import ColumnOrName
from breachlake.llm.arrays import as_numpy, batch_slices
from breachlake.operators.joins import join_lookup
from breachlake.session import distribute_library

# Bytes of text processed at once. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to the executors, and limit Arrow batches to one slice unless a size is already set.

    With Spark's default, the JVM and the Python worker would each hold several copies of 64 MB of text.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        # Leave headroom, because Spark includes the row that exceeds the limit in the batch.
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES * 15 // 16)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    text_col: ColumnOrName,
    *other_cols: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only the UDF's input columns leave the JVM.

    ``compute`` receives slices of ``text_col`` and ``other_cols`` as Arrow arrays and returns the new columns by name.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in text_batch_slices(columns[0], slice_bytes)
        )
        batches = [
            pa.RecordBatch.from_pydict(dict(result), arrow_schema) for result in results
        ]
        return pa.concat_batches(
            batches or [pa.RecordBatch.from_pylist([], arrow_schema)]
        ).to_struct_array()

    # Mark the UDF as nondeterministic so the optimizer doesn't evaluate it again for a downstream filter.
    compute_udf = arrow_udf(compute_in_slices, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    computed = df.withColumn(result_col, compute_udf(text_col, *other_cols))
    return computed.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def with_lookup_column(
    df: DataFrame,
    output_col: str,
    join_key: Column,
    lookup_df: DataFrame,
    default: Column,
    salt_col: str,
) -> DataFrame:
    """Set ``output_col`` to the value for ``join_key`` in a materialized key-value table, or else to ``default``."""
    key_col = temp_column_name()
    value_col = temp_column_name()
    joined = join_lookup(
        df.withColumn(key_col, join_key),
        lookup_df.toDF(key_col, value_col),
        [key_col],
        salt_col,
    )
    return joined.withColumn(output_col, coalesce(value_col, default)).drop(
        key_col, value_col
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in text_batch_slices(batch["text"], max_bytes)
        )


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of complete groups, so many small groups are processed together."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = as_numpy(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def text_batch_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return batch_slices(as_numpy(pc.binary_length(texts).fill_null(0)), max_bytes)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long, and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate the rows of ``select_id_and_text``, since identical rows would always hash to the same partition.

    Texts are shuffled only if there are duplicate ids.
    """
    duplicate_ids = docs.groupBy("doc_id").count().where(col("count") > 1)
    return (
        select_id_and_text(docs).distinct()
        if duplicate_ids.count()
        else select_id_and_text(docs)
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"
