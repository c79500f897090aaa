"""Maintain the current version of each incident by upserting updates into a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from breachlake.datasets import INCIDENTS, KEY, UPDATES, Dataset
from breachlake.functions.dates import parsed_timestamp
from breachlake.operators.dedup import keep_first_per_key
from breachlake.plans.silver.cleaning import deduplicate_extract
from breachlake.session import materialize
from breachlake.sources.lake import SILVER, Lake
from breachlake.sources.tables import read_table
from breachlake.sources.versions import STORED, KeyedTable

# The raw source columns, the id of the update they came from, and the row's status relative to the extract.
CURRENT_INCIDENTS = Dataset(
    "current_incidents",
    {**INCIDENTS.columns, "update_id": "bigint", "outcome": "string"},
)


def incident_revision_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the incident table, initialized from the extract, and return the merged table.

    The upsert writes only changed rows and commits atomically. A failed run leaves the previous version
    intact, and it is safe to rerun with the same or additional updates.
    """
    extract = deduplicate_extract(
        read_table(spark, source_dir, INCIDENTS).dropna(subset=[KEY])
    )
    return upsert_current_incidents(
        Lake(spark, output_dir), extract, read_table(spark, source_dir, UPDATES)
    )


def upsert_current_incidents(
    lake: Lake, extract: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates`` and return the table. A new table is seeded from ``extract`` (one row per non-null id)."""
    table = current_incidents(lake)
    table.start_from(
        extract.withColumns(
            {"update_id": lit(None).cast("bigint"), "outcome": lit("unchanged")}
        )
    )
    upsert_reports(table, updates)
    return table.read()


def current_incidents(lake: Lake) -> KeyedTable:
    schema = StructType.fromDDL(CURRENT_INCIDENTS.schema)
    return KeyedTable(
        lake.spark, lake.path(SILVER, CURRENT_INCIDENTS.name), schema, KEY
    )


def upsert_reports(table: KeyedTable, updates: DataFrame) -> None:
    """Insert new incidents, and replace existing ones whose latest update is newer than the stored row."""
    version = table.next_version()
    stored_row = col(STORED)
    update_recency = recency_key(parsed_timestamp("updated_at"), col("update_id"))
    latest = materialize(
        keep_first_per_key(updates.dropna(subset=[KEY]), [KEY], update_recency.desc())
    )
    is_newer = update_recency > recency_key(
        parsed_timestamp(stored_row["updated_at"]), stored_row["update_id"]
    )
    outcome = when(
        stored_row["outcome"].isin("unchanged", "updated"), "updated"
    ).otherwise("inserted")
    table.upsert(
        table.with_stored(latest, version)
        .where(is_newer)
        .withColumn("outcome", outcome),
        version,
    )


def recency_key(updated_at: Column, update_id: Column) -> Column:
    """Return a sort key that orders an incident's versions from oldest to newest, by timestamp and then update id.

    Nulls sort first in both fields, so a version without a valid timestamp is the oldest, an update takes
    precedence over the extract row on a tie, and any update compares as newer than a missing row.
    """
    return struct(updated_at.alias("updated_at"), update_id.alias("update_id"))
