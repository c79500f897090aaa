"""Run the full exploratory analysis on the stored Silver layer and publish the results as tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from breachlake.datasets import FINANCIAL, INCIDENTS, LABEL, SECTORS, VECTOR
from breachlake.operators.frames import create_literal_table
from breachlake.plans.exploration import discovery, losses, overview, severity
from breachlake.plans.silver.tables import write_silver_tables
from breachlake.plans.silver.views import with_financial
from breachlake.session import run_in_parallel, materialize
from breachlake.sources.lake import REPORTS, SILVER, Lake, count_rows_by_table
from breachlake.sources.tables import read_table


def exploration_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the required Silver tables, then publish the twelve overview and hypothesis tables."""
    lake = Lake(spark, output_dir)
    write_silver_tables(
        lake, partial(read_table, spark, source_dir), [INCIDENTS, FINANCIAL]
    )
    return publish_exploration(lake, read_table(spark, source_dir, SECTORS))


def publish_exploration(lake: Lake, sector_names: DataFrame | None = None) -> DataFrame:
    """Write the twelve overview and hypothesis tables and return their row counts."""
    if sector_names is None:
        sector_names = create_literal_table(
            lake.spark, severity.NAICS_SECTORS.items(), SECTORS.schema
        )
    incidents = lake.read(SILVER, INCIDENTS.name)
    joined_df = with_financial(incidents, lake.read(SILVER, FINANCIAL.name))
    # Five analyses need loss data, so materialize the join once with only the columns they use.
    costs = materialize(
        joined_df.select(VECTOR, "flag_ransomware", LABEL, *severity.KEY_MEASURES)
    )
    analyses: dict[tuple[str, str], Callable[[], DataFrame]] = {
        ("incidents_by_year_and_vector", "overview"): partial(
            overview.count_by_year_and_vector, incidents
        ),
        ("top_countries", "overview"): partial(overview.rank_countries, incidents),
        ("label_distribution", "overview"): partial(overview.class_shares, incidents),
        ("vector_medians", "overview"): partial(overview.medians_by_vector, costs),
        ("loss_box_stats", "h1"): partial(losses.loss_boxes, costs),
        ("loss_ecdf", "h1"): partial(losses.loss_curves, costs),
        ("ransomware_loss_gap", "h1"): partial(losses.median_loss_gap, costs),
        ("sector_impact_crosstab", "h2"): partial(
            severity.impact_by_sector, incidents, sector_names
        ),
        ("key_variable_correlations", "h2"): partial(
            severity.correlate_key_variables, costs
        ),
        ("discovery_downtime_trend", "h3"): partial(
            discovery.downtime_trend, incidents
        ),
        ("discovery_downtime_pearson", "h3"): partial(
            discovery.downtime_correlation, incidents
        ),
        ("discovery_histogram_by_size", "h3"): partial(
            discovery.delay_histograms, incidents
        ),
    }

    def publish(name: str, analysis_fn: Callable[[], DataFrame]) -> DataFrame:
        return lake.write(analysis_fn(), REPORTS, name)

    reports = run_in_parallel(
        lake.spark,
        *(
            partial(publish, name, analysis_fn)
            for (name, _), analysis_fn in analyses.items()
        ),
    )
    return count_rows_by_table(dict(zip(analyses, reports)), ["table_name", "section"])
