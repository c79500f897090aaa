"""Tests for deduplication, joins, ranking and train/test splits with null, empty, duplicate and hot keys."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, count_if, desc, spark_partition_id, when

from breachlake.operators import dedup, joins, ranks, split
from breachlake.operators.frames import create_literal_table
from breachlake.sources.clustered import materialize_clustered, prune_to_batch
from tests.comparison import assert_same_rows


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedup_keeps_first_row_per_key_including_null_key(spark):
    df = create_literal_table(
        spark,
        [("a", 2), ("a", 1), (None, 5), (None, 4), ("", 3)],
        "k string, position int",
    )
    assert collect_sorted_tuples(dedup.keep_first_per_key(df, ["k"], "position")) == [
        ("", 3),
        ("a", 1),
        (None, 4),
    ]


def test_fingerprints_distinguish_rows_that_collide_under_naive_hashing(spark):
    distinct_rows = [
        ("k", None, "a", 0.0),
        ("k", "a", None, 0.0),
        ("k", "", "a", 0.0),
        ("k", "a", "", 0.0),
    ]
    df = create_literal_table(
        spark,
        [*distinct_rows, ("k", None, "a", -0.0)],
        "k string, x string, y string, z double",
    )
    assert collect_sorted_tuples(dedup.deduplication_counts(df, "k", df.columns)) == [
        (5, 4, 1, 1, 3)
    ]


def test_join_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    left = create_literal_table(
        spark, [(None, "null"), ("", "empty"), ("a", "alone")], "k string, notes string"
    )
    right = create_literal_table(
        spark,
        [(None, "NULL", 1), ("", "EMPTY", 2), ("b", "B", 3)],
        "k string, notes string, n int",
    )
    joined = joins.join_one_to_one(left, right, "k", "_fin")
    assert joined.columns == ["k", "notes", "notes_fin", "n"]
    assert collect_sorted_tuples(joined) == [
        ("", "empty", "EMPTY", 2),
        ("a", "alone", None, None),
        (None, "null", "NULL", 1),
    ]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_join_returns_each_row_exactly_once(spark, either_scale, hot_key):
    names = {hot_key: "busy", "k1": "quiet"}
    rows = [(hot_key if i % 3 == 0 else f"k{i}", i) for i in range(300)]
    lookup_df = create_literal_table(spark, names.items(), "k string, name string")
    actual = joins.join_lookup(
        create_literal_table(spark, rows, "k string, n int"),
        lookup_df,
        ["k"],
        spread_by="n",
    )
    assert_same_rows(
        actual, [{"k": key, "n": i, "name": names.get(key)} for key, i in rows]
    )


def test_hot_key_is_spread_across_partitions_when_broadcast_is_disabled(
    spark, no_broadcasts
):
    skewed_df = spark.range(9000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("k")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.join_lookup(
            skewed_df,
            spark.range(-1, 9000).toDF("k"),
            ["k"],
            spread_by="id",
            how="inner",
        )
        hot_key_counts = (
            joined.groupBy(spark_partition_id().alias("task"))
            .agg(count_if(col("k") == -1))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(count for _, count in hot_key_counts) == 3000
    assert max(count for _, count in hot_key_counts) < 1500


def test_broadcast_size_check_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(create_literal_table(spark, [("short",)], "k string"))
    assert not joins.fits_broadcast(
        create_literal_table(spark, [("long" * 300,)], "k string")
    )


def test_pruning_keeps_all_rows_matching_batch_keys(spark, either_scale):
    df = create_literal_table(spark, [(key,) for key in (None, 1, 2, 3, 4, 5)], "k int")
    batch = df.where("k IN (2, 4) OR k IS NULL")
    retained_keys = {
        row.k
        for row in prune_to_batch(batch, materialize_clustered(df, "k"), "k").collect()
    }
    assert {None, 2, 4} <= retained_keys <= {None, 2, 3, 4}


def test_drop_existing_keys_removes_matches_but_keeps_nulls(spark):
    incoming_df = create_literal_table(spark, [("a",), ("b",), (None,)], "k string")
    existing_df = create_literal_table(spark, [("a",), ("a",), (None,)], "k string")
    assert collect_sorted_tuples(
        joins.drop_existing_keys(incoming_df, existing_df, "k")
    ) == [("b",), (None,)]


@pytest.mark.parametrize("keys", [[], ["g"]])
def test_row_numbers_are_consecutive_with_mixed_sort_directions(
    spark, either_scale, keys
):
    rng = random.Random(4)
    rows = [
        (rng.choice(("hot", "hot", None, f"g{i % 40}")), i % 7, i) for i in range(300)
    ]
    ordered = sorted(rows, key=lambda row: (-row[1], row[2]))
    expected = [
        {
            "g": row[0],
            "a": row[1],
            "b": row[2],
            "place": sum(not keys or row[0] == other[0] for other in ordered[:end]),
        }
        for end, row in enumerate(ordered, 1)
    ]
    df = create_literal_table(spark, rows, "g string, a int, b int")
    assert_same_rows(ranks.with_place(df, keys, desc("a"), "b"), expected)


def test_stratified_split_assigns_lowest_hashes_per_class_to_test_set(
    spark, either_scale
):
    classes = {
        0: [f"a{i}" for i in range(9003)],
        1: ["b", "c"],
        None: [f"d{i}" for i in range(48)],
    }
    expected = set()
    for keys in classes.values():
        sorted_keys = sorted(
            keys, key=lambda key: hashlib.md5(f"{key}:42".encode()).hexdigest()
        )
        expected.update(sorted_keys[: round(0.2 * len(keys))])
    df = create_literal_table(
        spark,
        [(key, label) for label, keys in classes.items() for key in keys],
        "k string, y int",
    )
    split_df = split.with_split(df, "k", "y", 0.2, 42)
    assert {row.k for row in split.part(split_df, split.TEST).collect()} == expected


@pytest.mark.parametrize("first", [None, ""])
def test_split_breaks_tie_between_null_and_empty_key_by_row_order(spark, first):
    df = create_literal_table(
        spark,
        [(key, 0, int(key != first)) for key in (None, "")],
        "k string, y int, position int",
    )
    split_df = split.with_split(df, "k", "y", 0.5, 42, order="position")
    assert [row.k for row in split.part(split_df, split.TEST).collect()] == [first]
