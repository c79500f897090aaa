"""Tests that streams and merges give consistent results across micro-batches and failures at commit boundaries."""

import os
from collections import defaultdict
from unittest import mock

import pytest

from breachlake.datasets import EXTRACTS, UPDATES
from breachlake.plans.silver.revisions import (
    current_incidents,
    incident_revision_upsert,
)
from breachlake.sources import files, versions
from breachlake.sources.lake import META, Lake
from breachlake.streaming.bronze import read_streamed_bronze, stream_bronze_ingest
from breachlake.streaming.incidents import (
    stream_new_incidents,
    stream_year_vector_counts,
)
from breachlake.streaming.quality import DAILY_TOTALS, stream_quality_rules
from breachlake.streaming.runner import Pace
from tests.brute_force import read_deliveries
from tests.comparison import assert_same_rows, run_reference_query, records
from tests.made_up_tables import generate_dirty_tables, write_part, write_tables

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def interrupt_at_version(run_job, version, *, committed):
    """Run a job and interrupt it just before a table commits `version`, or just after if `committed` is true."""

    def write_commit_marker(spark, path, text):
        should_interrupt = path.endswith(f"/_commits/{version}")
        if committed or not should_interrupt:
            files.write_text(spark, path, text)
        if should_interrupt:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(versions, "write_text", write_commit_marker), pytest.raises(
        Exception, match="stopped by the test"
    ):
        run_job()


def run_with_interruptions(run_job):
    interrupt_at_version(run_job, 1, committed=False)
    interrupt_at_version(run_job, 2, committed=True)
    return run_job()


@pytest.mark.parametrize(
    "job", [stream_quality_rules, stream_new_incidents, stream_year_vector_counts]
)
def test_feed_jobs_recover_from_interruptions(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(versions, "CHANGES_PER_SNAPSHOT", 2)
    result_df = run_with_interruptions(
        lambda: job(spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    )
    assert_same_rows(result_df, run_reference_query(job.__name__, awkward_dir))


@pytest.mark.parametrize(
    "job", [stream_new_incidents, stream_year_vector_counts, incident_revision_upsert]
)
def test_processes_late_arriving_messages_from_file_with_old_mtime(
    spark, tmp_path, no_broadcasts, job
):
    tables = generate_dirty_tables()
    feed = sorted(tables[UPDATES.name], key=lambda message: -message["update_id"])
    source_dir = write_tables(
        tmp_path / "raw", {**tables, UPDATES.name: feed[:150]}, files=1
    )
    job(spark, source_dir, str(tmp_path / "lake"))
    late_file = write_part(tmp_path / "raw", UPDATES, feed[100:], number=1)
    os.utime(late_file, (0, 0))
    assert_same_rows(
        job(spark, source_dir, str(tmp_path / "lake")),
        run_reference_query(job.__name__, source_dir),
    )


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    stream_quality_rules(spark, awkward_dir, str(tmp_path))
    assert any(tmp_path.rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_stream_deduplicates_messages_and_stores_only_ids_in_state(spark, tmp_path):
    tables = generate_dirty_tables()
    feed = tables[UPDATES.name]
    lake = Lake(spark, str(tmp_path / "lake"))
    source_dir = write_tables(
        tmp_path / "raw", {**tables, UPDATES.name: feed + feed[:1] * 3000}
    )
    result_df = stream_quality_rules(spark, source_dir, lake.root)
    assert_same_rows(result_df, run_reference_query("stream_quality_rules", source_dir))
    state_df = spark.read.load(
        lake.path(META, f"streams/{DAILY_TOTALS}"), format="statestore"
    )
    assert state_df.select("key.*").columns == ["update_id"]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"void"}


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    def run_merge():
        return incident_revision_upsert(spark, awkward_dir, str(tmp_path))

    interrupt_at_version(run_merge, 1, committed=False)
    outcomes_df = (
        current_incidents(Lake(spark, str(tmp_path)))
        .read()
        .select("outcome")
        .distinct()
    )
    assert outcomes_df.collect() == [("unchanged",)]
    for _ in range(2):
        assert_same_rows(
            run_merge(), run_reference_query("incident_revision_upsert", awkward_dir)
        )


def test_bronze_ingest_loads_distinct_files_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    result_df = run_with_interruptions(
        lambda: stream_bronze_ingest(
            spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH
        )
    )
    deliveries_by_dataset = defaultdict(list)
    for delivery in read_deliveries(awkward_dir):
        deliveries_by_dataset[delivery.file["dataset"]].append(delivery)
    expected = {}
    for dataset, deliveries in deliveries_by_dataset.items():
        distinct_deliveries = {
            delivery.content: delivery for delivery in deliveries
        }.values()
        expected[dataset] = {
            "dataset": dataset,
            "files_seen": len(deliveries),
            "files_loaded": len(distinct_deliveries),
            "files_skipped": len(deliveries) - len(distinct_deliveries),
            "num_rows": sum(len(delivery.rows) for delivery in distinct_deliveries),
            "rejected_rows": sum(
                len(delivery.records) - len(delivery.rows)
                for delivery in distinct_deliveries
            ),
            "bytes_loaded": sum(
                len(delivery.content) for delivery in distinct_deliveries
            ),
        }
    assert_same_rows(result_df, expected.values())
    for dataset in EXTRACTS:
        assert (
            read_streamed_bronze(Lake(spark, str(tmp_path)), dataset).count()
            == expected[dataset.name]["num_rows"]
        )
