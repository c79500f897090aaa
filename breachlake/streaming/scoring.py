"""Streaming high-impact scoring of incident reports, using the saved preprocessor and the best Gold decision tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from breachlake.datasets import KEY, UPDATES, Dataset
from breachlake.operators.dedup import keep_first_per_key
from breachlake.operators.joins import join_lookup
from breachlake.plans.gold.recipes import (
    GOLD_RECIPE,
    MARKET_INPUTS,
    build_incidents_with_split,
)
from breachlake.plans.modelling.training import (
    has_best_model,
    load_best_model,
    train_best_from,
)
from breachlake.plans.silver.cleaning import clean_incidents
from breachlake.plans.silver.views import SilverViews
from breachlake.session import cached, run_in_parallel
from breachlake.sources.clustered import materialize_clustered, prune_to_batch
from breachlake.sources.lake import GOLD, Lake
from breachlake.sources.tables import stream_table
from breachlake.sources.versions import STORED, KeyedTable
from breachlake.streaming.runner import AVAILABLE_NOW, Pace, run_stream

SCORES = Dataset(
    "report_scores",
    {
        "update_id": "bigint",
        KEY: "string",
        "model": "string",
        "probability": "double",
        "prediction": "int",
    },
)


def stream_incident_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Train and save the best Gold model on the extracts, then use it to score each message in the feed.

    If the lake already has a model, it is reused so that all scores come from the same model.
    """
    lake = Lake(spark, output_dir)
    if not has_best_model(lake):
        train_best_from(
            lake, build_incidents_with_split(spark, source_dir, GOLD_RECIPE.inputs)
        )
    return score_feed(lake, source_dir, pace)


def score_feed(lake: Lake, source_dir: str, pace: Pace = AVAILABLE_NOW) -> DataFrame:
    """Append one score per message to the scores table and return the table. Nothing is fitted on the feed."""
    spark = lake.spark
    market_inputs = SilverViews(spark, source_dir).market().select(KEY, *MARKET_INPUTS)
    model, market = run_in_parallel(
        spark,
        lambda: load_best_model(lake),
        lambda: materialize_clustered(market_inputs, KEY),
    )
    scores = KeyedTable(
        spark,
        lake.path(GOLD, SCORES.name),
        StructType.fromDDL(SCORES.schema),
        "update_id",
    )

    def score_batch(reports: DataFrame, version: int) -> None:
        # Rows with the same update_id are exact duplicates, so it doesn't matter which is kept.
        with (
            cached(keep_first_per_key(reports, ["update_id"], KEY)) as messages,
            cached(prune_to_batch(messages, market, KEY)) as market_lookup,
        ):
            unscored = scores.with_stored(messages, version).where(
                col(STORED)["update_id"].isNull()
            )
            model_inputs = join_lookup(
                unscored.drop(STORED), market_lookup, [KEY], spread_by="update_id"
            )
            scores.upsert(
                model.score(model_inputs, "update_id", KEY).withColumn(
                    "model", lit(model.name)
                ),
                version,
            )

    feed = clean_incidents(
        stream_table(spark, source_dir, UPDATES, pace.files_per_batch)
    )
    feed_columns = [
        name for name in model.preprocessor.recipe.inputs if name not in MARKET_INPUTS
    ]
    run_stream(
        feed.select("update_id", KEY, *feed_columns),
        lake,
        SCORES.name,
        pace,
        score_batch,
    )
    return scores.read()
