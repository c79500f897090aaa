"""Tests for Silver refresh shuffles and change detection against the previous run's table."""

import re

from pyspark.sql import DataFrameWriter

from breachlake.datasets import INCIDENTS, KEY
from breachlake.plans.silver.refresh import CHANGES_REPORT, silver_revision_refresh
from tests.made_up_tables import write_tables


def test_master_diff_shuffles_only_comparison_results(
    spark, awkward_dir, no_broadcasts, monkeypatch
):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        if path.endswith(CHANGES_REPORT):
            plans[CHANGES_REPORT] = (
                writer._df._jdf.queryExecution().executedPlan().toString()
            )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    silver_revision_refresh(spark, awkward_dir)
    reshuffle_pattern = r"Exchange.*\n(?:.*(?:Project|Filter) .*\n)*.*(?:InMemoryTableScan|LeftOuter|FileScan.*silver_master)"
    assert plans[CHANGES_REPORT].count("InMemoryTableScan") >= 6
    assert not re.search(reshuffle_pattern, plans[CHANGES_REPORT])


def test_subsequent_run_compares_extract_with_stored_incidents(spark, tmp_path):
    actual = []
    for name in ("first", "second"):
        (run_dir := tmp_path / name).mkdir()
        source_dir = write_tables(
            run_dir,
            {INCIDENTS.name: [{"row_no": 0, KEY: "", "company_name": name}]},
            files=1,
        )
        changes = silver_revision_refresh(spark, source_dir, str(tmp_path / "lake"))
        actual += changes.select(KEY, "outcome", "changed_columns").collect()
    assert actual == [("", "unchanged", []), ("", "unchanged", ["company_name"])]
