"""Tests that physical plans contain the optimizations the jobs need to scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from breachlake.datasets import EXTRACTS
from breachlake.plans.exploration.overview import top_countries
from breachlake.plans.gold.steps import robust_scaling
from breachlake.plans.silver.audits import incident_calendar_features
from breachlake.plans.silver.conventions import STANDARD_CONVENTIONS
from breachlake.plans.silver.tables import MASTER, build_silver
from breachlake.plans.silver.views import SilverViews, with_market
from breachlake.sources.lake import BRONZE, SILVER, Lake
from breachlake.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, no_broadcasts):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written_plans(monkeypatch, no_broadcasts):
    """Capture the physical plan of each Parquet write, keyed by output directory name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_master_reuses_input_partitioning_and_can_keep_undeclared_columns(
    spark, awkward_dir, written_plans
):
    lake = Lake(spark)
    for dataset in EXTRACTS:
        extra_columns = {"desk": lit("a"), "_source_file": lit("b")}
        lake.write(
            read_table(spark, awkward_dir, dataset).withColumns(extra_columns),
            BRONZE,
            dataset.name,
        )
    build_silver(lake, replace(STANDARD_CONVENTIONS, keep_undeclared=True))
    plan = written_plans[MASTER]
    assert plan.count("InMemoryTableScan") == 3
    assert not re.search(
        r"Exchange.*\n(?:.*(?:Project|Filter).*\n)*.*(?:InMemoryTableScan|Join)", plan
    )
    columns = lake.read(SILVER, MASTER).columns
    assert len(columns) == 96 and {"desk", "desk_fin", "desk_mkt"} < set(columns)


def test_dedup_and_join_share_one_shuffle_per_table(spark, sample_dir, plan_of):
    silver = SilverViews(spark, sample_dir)
    plan = plan_of(with_market(silver.incident_costs(), silver.market()))
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("Exchange") == 3


def test_hot_key_is_reduced_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(SilverViews(spark, sample_dir).incidents()),
    )


def test_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(top_countries(spark, sample_dir), "formatted")
    )
    assert schemas == ["struct<row_no:bigint,incident_id:string,country_hq:string>"]


@pytest.mark.parametrize("job", [incident_calendar_features, robust_scaling])
def test_row_level_transforms_avoid_shuffles_joins_and_python_udfs(
    spark, sample_dir, plan_of, job
):
    assert not re.search("Exchange|Python|Join", plan_of(job(spark, sample_dir)))
