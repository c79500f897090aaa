"""Remove, count and diagnose duplicate rows and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, xxhash64

from breachlake.functions.columns import ColumnOrName, column, matching_condition_names
from breachlake.operators.joins import join_lookup
from breachlake.session import materialize


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null is treated as a regular key value.

    Spark also applies the rank limit before the shuffle (a partial ``WindowGroupLimit``), so even a hot key with a
    third of all rows shuffles only one row per input task. Unlike ``min_by`` over a struct, this also lets unused
    columns be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def drop_exact_duplicates(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its lowest value. Nulls compare as equal."""
    content_cols = [column(name) for name in df.columns if name != order_col]
    return (
        df.groupBy(*content_cols)
        .agg(F.min(order_col).alias(order_col))
        .select(*map(column, df.columns))
    )


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of a row's content, so comparing rows shuffles only 16 bytes per row.

    Among a trillion distinct rows, the probability that any two collide on both hashes is about 1e-15.
    """
    values = [column(name) for name in columns]
    # Hashing skips nulls, so (null, 'a') and ('a', null) would collide without these flags.
    null_flags = array(*(value.isNull() for value in values))
    content = struct(null_flags, *values)
    return [
        xxhash64(lit(salt), content).alias(f"_fingerprint_{salt}") for salt in (1, 2)
    ]


def count_versions_per_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count the rows (``num_rows``) and distinct ``versions`` of ``columns`` per key, including the null key."""
    version_counts = df.groupBy(key, *row_fingerprint(columns)).count()
    return version_counts.groupBy(key).agg(
        F.sum("count").alias("num_rows"), count("*").alias("versions")
    )


def deduplication_counts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of row counts before and after dropping exact duplicates, then duplicate keys."""
    row_counts = count_versions_per_key(df, key, columns).agg(
        F.sum("num_rows").alias("rows_before"),
        F.sum("versions").alias("distinct_rows"),
        count("*").alias("rows_after"),
    )
    return row_counts.fillna(0).withColumns(
        {
            "removed_copies": col("rows_before") - col("distinct_rows"),
            "removed_versions": col("distinct_rows") - col("rows_after"),
        }
    )


def find_conflicting_versions(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Find non-null keys whose rows differ in any column except ``order_col``, and list the differing columns.

    Conflicting keys are detected by fingerprint, and only their rows are compared in full. A column differs if its
    min and max differ, or if it mixes null and non-null values. Both checks support partial aggregation, so versions
    are never compared pairwise or collected into a list.
    """
    compare_cols = [name for name in df.columns if name not in (key, order_col)]
    keyed_df = df.dropna(subset=[key])
    conflicts = materialize(
        count_versions_per_key(keyed_df, key, compare_cols).where(col("versions") > 1)
    )
    num_rows = col("num_rows")
    diff_conditions = {
        name: (F.min(name) != F.max(name)) | ~count(name).isin(0, num_rows)
        for name in compare_cols
    }
    return (
        join_lookup(keyed_df, conflicts, [key], spread_by=order_col, how="inner")
        .groupBy(key, "num_rows", "versions")
        .agg(
            F.min(order_col).alias(f"kept_{order_col}"),
            matching_condition_names(diff_conditions).alias("differing_columns"),
        )
    )
