"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory. All stages except
the last preserve the input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from breachlake.llm.jaccard_join import without_near_duplicates
from breachlake.llm.mixing import plan_mix
from breachlake.llm.quality_rules import drop_low_quality
from breachlake.llm.queries import (
    SOURCE_WEIGHTS,
    fertility_vocabularies,
    packed_pieces,
    read_corpus_table,
)
from breachlake.llm.repeated_passages import remove_repeated_passages
from breachlake.session import materialize, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the structural rules or the token-based thresholds."""
    return drop_low_quality(docs, fertility_vocabularies())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.8."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each repeated passage of 50 bytes or more from all but the first document that contains it."""
    return _with_current_length(remove_repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once each time it is sampled, in full or in part."""
    return _with_current_length(plan_mix(docs, SOURCE_WEIGHTS).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece to a sequence position and a training step."""
    return packed_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _with_current_length(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
