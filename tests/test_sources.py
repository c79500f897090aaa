"""Tests for CSV extracts, nanosecond Parquet timestamps, versioned tables and the shared directory."""

import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, sha2

from breachlake import session
from breachlake.operators.frames import create_literal_table
from breachlake.sources import versions
from breachlake.sources.nanoseconds import rewrite_with_microseconds
from tests.comparison import records


@pytest.mark.parametrize("units", [("ns", "us", "ms"), ("us", "ns", "ns")])
def test_rewrite_converts_mixed_timestamp_units_per_file(spark, tmp_path, units):
    timestamp = datetime(2026, 3, 1, 0, 0, 0, 123_000)
    for batch_id, unit in enumerate(units):
        (partition_dir := tmp_path / "in put" / f"batch={batch_id}").mkdir(parents=True)
        pq.write_table(
            pa.table({"at": pa.array([timestamp], pa.timestamp(unit, "UTC"))}),
            partition_dir / "part[1].parquet",
        )
    rewritten_df = rewrite_with_microseconds(
        spark, str(tmp_path / "in put"), str(tmp_path / "copy")
    )
    assert records(rewritten_df.orderBy("batch")) == [
        {"at": timestamp, "batch": batch_id} for batch_id in range(3)
    ]


def test_rewrite_floors_nanoseconds_and_preserves_source(spark, tmp_path):
    nanos = [1_772_323_200_123_456_999, -1, -1000, None]
    column_types = {
        "instant": pa.timestamp("ns", "UTC"),
        "local": pa.timestamp("ns"),
        "plain": pa.int64(),
    }
    source_file = tmp_path / "in put" / "part.parquet"
    source_file.parent.mkdir()
    pq.write_table(
        pa.table(
            {name: pa.array(nanos, dtype) for name, dtype in column_types.items()}
        ),
        source_file,
    )
    original_bytes = source_file.read_bytes()
    for _ in range(2):
        rewritten_df = rewrite_with_microseconds(
            spark, str(source_file.parent), str(tmp_path / "copy")
        )
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    timestamps = [
        datetime(2026, 3, 1, 0, 0, 0, 123_456),
        just_before_epoch,
        just_before_epoch,
        None,
    ]
    assert records(rewritten_df) == [
        {"instant": ts, "local": ts, "plain": raw} for ts, raw in zip(timestamps, nanos)
    ]
    assert source_file.read_bytes() == original_bytes
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


@pytest.mark.parametrize(
    "target", ["{}", "{}/table/inner", "file://{}/other/../table/"]
)
def test_rewrite_rejects_target_overlapping_source(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart from the source"):
        rewrite_with_microseconds(
            spark, str(tmp_path / "table"), target.format(tmp_path)
        )


@pytest.fixture
def pairs(spark):
    return lambda **values: create_literal_table(
        spark, values.items(), "k string, v int"
    )


def test_keyed_table_reads_are_consistent_across_snapshots(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "CHANGES_PER_SNAPSHOT", 3)
    table = versions.KeyedTable(spark, str(tmp_path), pairs().schema, "k")
    assert table.read().isEmpty()
    expected = {"a": 0, "b": 0}
    table.start_from(pairs(**expected))
    for changes in ({"a": 1, "c": 1}, {"a": 2}, {}, {"c": 4}):
        table.upsert(pairs(**changes), table.next_version())
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert (table.snapshots.committed(), table.changes.committed()) == ([3], [4])
    assert sorted(version_dir.name for version_dir in tmp_path.glob("*/version=*")) == [
        "version=3",
        "version=4",
    ]
    replay_lookup_df = table.with_stored(pairs(c=9, z=9), version=4).select(
        "k", "stored.v"
    )
    assert sorted(replay_lookup_df.collect()) == [("c", 1), ("z", None)]


def test_small_upserts_preserve_large_snapshot_and_files_from_earlier_runs(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "CHANGES_PER_SNAPSHOT", 1)
    expected = dict.fromkeys("abcdef", 0)
    for version, changes in enumerate(({"a": 1}, {"a": 2, "z": 2}, {"b": 3}), 1):
        table = versions.KeyedTable(spark, str(tmp_path), pairs().schema, "k")
        table.start_from(pairs(**expected))
        table.upsert(pairs(**changes), version)
        expected |= changes
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert [
        table.snapshots.read_numbered([version]).count() for version in range(4)
    ] == [6, 1, 2, 1]


def test_sparse_key_lookup_avoids_full_table_scan(spark, tmp_path):
    def get_bytes_read():
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    df = (
        spark.range(1_000_000)
        .select(col("id").cast("string").alias("k"))
        .withColumn("v", sha2("k", 512))
    )
    table = versions.KeyedTable(spark, str(tmp_path), df.schema, "k")
    table.start_from(df)
    keys = [str(key) for key in range(0, 1_000_000, 199_999)]
    bytes_before = get_bytes_read()
    rows = (
        table.with_stored(create_literal_table(spark, zip(keys), "k string"), 1)
        .select("k", "stored.v")
        .collect()
    )
    assert (
        get_bytes_read() - bytes_before
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) / 5
    )
    assert dict(rows) == {key: hashlib.sha512(key.encode()).hexdigest() for key in keys}


def test_upsert_is_atomic_and_idempotent(spark, pairs, tmp_path):
    table = versions.KeyedTable(spark, str(tmp_path), pairs().schema, "k")
    table.start_from(pairs(a=0))
    failing_df = spark.range(4).select(
        lit("a").alias("k"), raise_error(lit("stopped")).cast("int").alias("v")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, 1)
    assert table.read().collect() == [("a", 0)]
    for _ in range(2):
        table.upsert(pairs(a=1), 1)
    assert table.read().collect() == [("a", 1)]


def test_materialize_writes_to_shared_dir(spark):
    (file,) = session.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert session.get_shared_dir(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_intermediate_tables_and_keeps_results(spark):
    with session.scratch_scope(spark) as keep_result:
        (intermediate_df,) = session.run_in_parallel(
            spark, lambda: session.materialize(spark.range(3).coalesce(1))
        )
        result_df = keep_result(intermediate_df)
    assert not Path(intermediate_df.inputFiles()[0].removeprefix("file:")).exists()
    assert result_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
