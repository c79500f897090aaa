"""Skew-resistant joins. Join keys are compared null-safely unless noted otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from breachlake.functions.columns import all_of
from breachlake.operators.frames import columns_of_type
from breachlake.session import get_parallelism

# Maximum estimated size of a broadcast table.
BROADCAST_BYTES = 64 * 1024 * 1024

# Keys exceeding this fraction of the rows are salted across tasks. At most 1 / HOT_KEY_SHARE keys can qualify.
HOT_KEY_SHARE = 0.001

# Non-null representation of a string join key. See ``with_null_safe_join_key``.
JOIN_KEY_COLUMNS = ("_key_hash", "_key_text")

_BYTES_PER_FIELD = 16


def with_null_safe_join_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``JOIN_KEY_COLUMNS``, whose equality is equivalent to null-safe equality on the string column ``key``.

    Spark reshuffles for a null-safe join even if both sides were just grouped by the key. Grouping and joining
    on these columns instead reuses a single shuffle and sort. The hash comes first because it distinguishes null
    from the empty string, and because it sorts much faster than IDs with a common prefix.
    """
    if JOIN_KEY_COLUMNS[0] in df.columns:
        return df
    return df.withColumns(
        dict(zip(JOIN_KEY_COLUMNS, (xxhash64(key), coalesce(key, lit("")))))
    )


def join_one_to_one(
    left: DataFrame, right: DataFrame, key: str, suffix: str, how: str = "left"
) -> DataFrame:
    """Join on a string key that is unique on both sides, appending ``suffix`` to conflicting right-side columns."""
    keyed_right = with_null_safe_join_key(right, key).drop(key)
    rename_map = resolve_joined_names(
        left.columns,
        [name for name in keyed_right.columns if name not in JOIN_KEY_COLUMNS],
        suffix,
    )
    keyed_right = keyed_right.toDF(
        *(rename_map.get(name, name) for name in keyed_right.columns)
    )
    joined_df = with_null_safe_join_key(left, key).join(
        keyed_right, list(JOIN_KEY_COLUMNS), how
    )
    return (
        joined_df
        if JOIN_KEY_COLUMNS[0] in left.columns
        else joined_df.drop(*JOIN_KEY_COLUMNS)
    )


def resolve_joined_names(
    left: Sequence[str], right: Sequence[str], suffix: str
) -> dict[str, str]:
    """Map right-side columns to their output names, appending ``suffix`` to conflicting names until unique."""
    rename_map, used_names = {}, {*left, *right}
    for name in right:
        rename_map[name] = name
        while name in left and rename_map[name] in used_names:
            rename_map[name] += suffix
        used_names.add(rename_map[name])
    return rename_map


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    rename_map = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in rename_map.items()
    )
    return left.join(right.withColumnsRenamed(rename_map), join_condition, how).drop(
        *rename_map.values()
    )


def drop_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return rows of ``df`` (unique by key) whose key is not in ``existing_df``. Null keys never match.

    ``existing_df`` may be arbitrarily skewed, so it is deduplicated by key before the shuffle. This requires
    an outer join: with an anti join, the optimizer would remove the aggregation as redundant.
    """
    key_counts_df = existing_df.groupBy(key).agg(count("*").alias("_occurrences"))
    return (
        df.join(key_counts_df, key, "left")
        .where(isnull("_occurrences"))
        .select(*df.columns)
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed ``df`` to a materialized ``lookup_df`` with one row per key.

    The lookup table is broadcast if it is small enough. Otherwise, hot keys are detected in a shuffle-free scan.
    Their rows are salted using the ``spread_by`` column, and only their lookup rows are replicated, once per
    salt. The salt is deterministic, so a retried task sends each row to the same partition.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    key_hash = xxhash64(*keys)
    is_hot_key = key_hash.isin(
        df.select(key_hash.alias("hashed"))
        .freqItems(["hashed"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = when(is_hot_key, get_parallelism(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size, including strings and numeric arrays, is within ``BROADCAST_BYTES``."""
    return df.agg(_size_in_bytes(df)).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits; larger ones fall back to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def with_display_name(
    df: DataFrame, code_col: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a display name from the two-column ``lookup_df`` (code, name), falling back to the code."""
    joined_df = df.join(lookup_df.toDF(code_col, "_name"), code_col, "left")
    return joined_df.withColumn(output_col, coalesce("_name", code_col)).drop("_name")


def _size_in_bytes(df: DataFrame) -> Column:
    sizes = [octet_length(name) for name in columns_of_type(df, "string", "binary")]
    sizes += [
        array_size(name) * _BYTES_PER_FIELD
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    return sum(
        (zeroifnull(F.sum(size)) for size in sizes),
        count("*") * (_BYTES_PER_FIELD * len(df.columns)),
    )
