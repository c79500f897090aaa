"""Hash-clustered Parquet tables that support looking up a small set of arbitrary keys without a full scan.

Each key hashes to one of many buckets, and rows are written sorted by bucket in small row groups. Each row group
therefore holds few buckets, and Parquet's dictionary filtering skips it if none of them is requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from breachlake.operators.joins import fits_broadcast, join_null_safe
from breachlake.session import run_in_parallel, create_scratch_dir

BUCKET_COLUMN = "_slot"
NUM_BUCKETS = 2**16

ROW_GROUP_BYTES = 2 * 1024 * 1024


def write_clustered(
    df: DataFrame, key: str, path: str, mode: str = "overwrite"
) -> None:
    sorted_df = (
        df.withColumn(BUCKET_COLUMN, _slot(key))
        .repartition(BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )
    sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path, mode)


def with_bucket_field(schema: StructType) -> StructType:
    """Append the bucket column to ``schema``, as required to read a clustered table."""
    return StructType([*schema, StructField(BUCKET_COLUMN, IntegerType())])


def materialize_clustered(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` (one row per key) as a clustered scratch table, for repeated ``prune_to_batch`` calls."""
    scratch_dir = create_scratch_dir(df.sparkSession)
    write_clustered(df, key, scratch_dir, "append")
    return df.sparkSession.read.schema(with_bucket_field(df.schema)).parquet(
        scratch_dir
    )


def prune_to_batch(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Prune rows that can't match from a large clustered ``table`` before joining it to a cached ``batch``.

    Only row groups containing the batch's buckets are read, unless there are too many buckets for skipping to help.
    If the batch's keys are small enough to broadcast, a semi join keeps only matching rows. The table is not shuffled.
    """
    keys = batch.select(key)
    buckets_df = keys.agg(collect_set(_slot(key)))
    (buckets,), can_broadcast = run_in_parallel(
        batch.sparkSession, buckets_df.first, lambda: fits_broadcast(keys)
    )
    if len(buckets) <= NUM_BUCKETS // 16:
        table = table.where(
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
        )
    table = table.drop(BUCKET_COLUMN)
    return (
        join_null_safe(table, broadcast(keys), [key], "left_semi")
        if can_broadcast
        else table
    )


def _slot(key: str) -> Column:
    return pmod(xxhash64(key), lit(NUM_BUCKETS)).cast("int")
