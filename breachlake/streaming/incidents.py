"""Incremental updates to the Silver incident tables from a stream of new and revised reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from breachlake.datasets import INCIDENTS, KEY, UPDATES, VECTOR
from breachlake.functions.columns import explode_to_rows
from breachlake.operators.dedup import keep_first_per_key
from breachlake.operators.joins import drop_existing_keys
from breachlake.plans.silver.cleaning import clean_incidents, deduplicate_extract
from breachlake.plans.silver.revisions import recency_key
from breachlake.session import cached, run_in_parallel
from breachlake.sources.clustered import materialize_clustered, prune_to_batch
from breachlake.sources.lake import REPORTS, SILVER, Lake
from breachlake.sources.tables import read_table, stream_table
from breachlake.sources.versions import STORED, KeyedTable, VersionedTable
from breachlake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    increment_totals,
    run_stream,
)

NEW_INCIDENTS = "new_incidents"
INCIDENT_GROUPS = "incident_year_and_vector"
GROUP_COUNTS = "year_vector_counts"

NEW_INCIDENT_COLUMNS = (
    KEY,
    "update_id",
    "company_name",
    "industry_primary",
    "incident_date",
    "ano_incidente",
    "dias_ate_descoberta",
    VECTOR,
    "attribution_confidence",
    "flag_ransomware",
    "flag_atribuicao_conhecida",
    "porte_empresa",
)

_GROUP_KEYS = ("ano_incidente", VECTOR)


def stream_new_incidents(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a Silver table with the earliest report of each incident missing from the extract.

    If an earlier message about an incident arrives late, it replaces the stored one.
    """
    lake = Lake(spark, output_dir)
    extract_keys = materialize_clustered(
        read_table(spark, source_dir, INCIDENTS).select(KEY).distinct(), KEY
    )
    feed = stream_table(spark, source_dir, UPDATES, pace.files_per_batch)
    reports = clean_incidents(feed.dropna(subset=[KEY])).select(*NEW_INCIDENT_COLUMNS)
    table = KeyedTable(spark, lake.path(SILVER, NEW_INCIDENTS), reports.schema, KEY)
    run_stream(
        reports,
        lake,
        NEW_INCIDENTS,
        pace,
        partial(_add_new_incidents, table, extract_keys),
    )
    return table.read()


def stream_year_vector_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return incident counts by year and attack vector, initialized from the extract.

    Each incident's current group is stored. A revision decrements the old group's count and increments the
    new group's, so the counts never need a full recomputation.
    """
    lake = Lake(spark, output_dir)
    extract = deduplicate_extract(
        read_table(spark, source_dir, INCIDENTS).dropna(subset=[KEY])
    )
    initial_groups = _assign_groups(
        extract.withColumn("update_id", lit(None).cast("bigint"))
    )
    groups = KeyedTable(
        spark, lake.path(SILVER, INCIDENT_GROUPS), initial_groups.schema, KEY
    )
    groups.start_from(initial_groups)
    initial_counts = (
        groups.snapshots.read_latest()
        .groupBy(*_GROUP_KEYS)
        .agg(count("*").alias("incidentes"))
    )
    counts = VersionedTable(
        spark, lake.path(REPORTS, GROUP_COUNTS), initial_counts.schema
    )
    if not counts.committed():
        counts.write(initial_counts, 0)
    feed = stream_table(spark, source_dir, UPDATES, pace.files_per_batch)
    run_stream(
        _assign_groups(feed.dropna(subset=[KEY])),
        lake,
        GROUP_COUNTS,
        pace,
        partial(_update_group_counts, groups, counts),
    )
    return counts.read_latest().dropna().where(col("incidentes") > 0)


def _add_new_incidents(
    table: KeyedTable, extract: DataFrame, reports: DataFrame, version: int
) -> None:
    with cached(keep_first_per_key(reports, [KEY], "update_id")) as earliest:
        existing_keys = prune_to_batch(earliest, extract, KEY)
        is_earliest = coalesce(col("update_id") < col(STORED)["update_id"], lit(True))
        upserts = table.with_stored(earliest, version).where(is_earliest).drop(STORED)
        table.upsert(drop_existing_keys(upserts, existing_keys, KEY), version)


def _assign_groups(reports: DataFrame) -> DataFrame:
    return clean_incidents(reports).select(KEY, "updated_at", "update_id", *_GROUP_KEYS)


def _update_group_counts(
    cells: KeyedTable, counts: VersionedTable, reports: DataFrame, version: int
) -> None:
    stored = col(STORED)
    report_recency = recency_key(col("updated_at"), col("update_id"))
    is_newer = report_recency > recency_key(stored["updated_at"], stored["update_id"])
    count_deltas = explode_to_rows(
        **{name: [stored[name], col(name)] for name in _GROUP_KEYS}, incidentes=[-1, 1]
    )
    with (
        cached(keep_first_per_key(reports, [KEY], report_recency.desc())) as latest,
        cached(cells.with_stored(latest, version).where(is_newer)) as upserts,
    ):
        run_in_parallel(
            counts.spark,
            lambda: cells.upsert(upserts, version),
            lambda: increment_totals(
                counts, upserts.select(count_deltas), _GROUP_KEYS, version
            ),
        )
