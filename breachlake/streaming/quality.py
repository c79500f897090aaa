"""Data quality monitoring for the incident feed: daily counts of messages that violate critical row-level rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from breachlake.datasets import INCIDENTS, UPDATES
from breachlake.functions.dates import utc_date
from breachlake.operators.rules import CRITICAL, status
from breachlake.plans.quality.rulebook import rules_for
from breachlake.sources.lake import REPORTS, Lake
from breachlake.sources.tables import stream_table
from breachlake.sources.versions import VersionedTable
from breachlake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    increment_totals,
    run_stream,
)

MONITORED_RULES = (
    "pk_not_null",
    "country_hq_iso2",
    "attack_vector_domain",
    "discovery_after_incident",
    "disclosure_after_discovery",
    "quality_score_range",
    "non_negative_numeric",
)

DAILY_TOTALS = "feed_quality"


def stream_quality_rules(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return the distinct message count, violation count and status for each send date (UTC) and rule."""
    lake = Lake(spark, output_dir)
    count_columns = ("messages", *MONITORED_RULES)
    schema = StructType.fromDDL(
        ", ".join(["sent_day date", *(f"{name} bigint" for name in count_columns)])
    )
    totals = VersionedTable(spark, lake.path(REPORTS, DAILY_TOTALS), schema)

    def process_batch(messages: DataFrame, version: int) -> None:
        if version in totals.committed():
            # The totals already include this batch, but Spark commits its state only once the batch is consumed.
            messages.count()
        else:
            increment_totals(
                totals,
                messages.drop("update_id").withColumn("messages", lit(1)),
                ["sent_day"],
                version,
            )

    feed = stream_table(spark, source_dir, UPDATES, pace.files_per_batch)
    run_stream(
        _deduplicate_messages(_flag_violations(feed)),
        lake,
        DAILY_TOTALS,
        pace,
        process_batch,
    )
    by_rule = totals.read_latest().unpivot(
        ["sent_day", "messages"], MONITORED_RULES, "rule_id", "affected_records"
    )
    rule_status = status(col("affected_records"), lit(CRITICAL)).alias("status")
    return by_rule.select(
        "sent_day", "rule_id", "messages", "affected_records", rule_status
    )


def _flag_violations(feed: DataFrame) -> DataFrame:
    checks = rules_for(INCIDENTS).row_checks()
    violations = (checks[rule_id].alias(rule_id) for rule_id in MONITORED_RULES)
    return feed.select("update_id", utc_date("sent_at").alias("sent_day"), *violations)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, emitting each message only in the micro-batch where it first arrives.

    Duplicates can arrive at any time, so the state store retains every id indefinitely, but no other columns. All
    duplicates of a message are shuffled to one task with no map-side combine, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["update_id"].unique(), batch["update_id"])
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["update_id"]
    )
