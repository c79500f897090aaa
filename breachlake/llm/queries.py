"""Queries that run each operator with production settings on a full ``<name>.parquet`` table in a source directory."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    log2,
    octet_length,
    sha2,
    size,
)

from breachlake.llm.embedding_dedup import with_embedding_clusters
from breachlake.llm.jaccard_join import JaccardJoinConfig, cluster_near_duplicates
from breachlake.llm.mixing import plan_mix, repeating_weights
from breachlake.llm.packing import pack_documents
from breachlake.llm.quality_classifier import fit_quality_model
from breachlake.llm.quality_rules import with_quality_verdicts
from breachlake.llm.repeated_passages import with_repeats_removed
from breachlake.llm.tasks import text_or_empty
from breachlake.llm.token_counts import with_token_counts
from breachlake.llm.token_files import read_token_files, write_token_files
from breachlake.llm.url_filter import UrlRule, create_rule_table, with_url_verdicts
from breachlake.llm.vocabularies import vocabulary_path
from breachlake.session import create_scratch_dir

CONTEXT_TOKENS = 4096

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

NEAR_DUPLICATE_CONFIG = JaccardJoinConfig(shingle_words=3, threshold=Fraction(9, 10))

MIN_QUALITY_SCORE = 0.3

SOURCE_WEIGHTS = repeating_weights(5, 2, 1)

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read documents, repartitioning if there are fewer partitions than cores. Shuffling costs less than processing."""
    docs = read_corpus_table(spark, source_dir)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores) if docs.rdd.getNumPartitions() < num_cores else docs
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    token_counts = with_token_counts(
        read_repartitioned_documents(spark, source_dir),
        vocabulary_path(PIECE_VOCABULARY),
    )
    return token_counts.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its cluster, and whether it represents that cluster."""
    clustered = with_embedding_clusters(
        read_corpus_table(spark, source_dir, "embeddings")
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return packed_pieces(read_corpus_table(spark, source_dir)).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = pack_documents(
        docs, vocabulary_path(WORD_VOCABULARY), end_id=2
    ).withColumn("ids_crc32", crc32("ids"))
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(
        *leading_cols, *(name for name in pieces.columns if name not in leading_cols)
    )


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's host, path and best-matching rule, and whether it is allowed."""
    evaluated = with_url_verdicts(
        read_corpus_table(spark, source_dir, "pages"),
        create_rule_table(spark, URL_RULES),
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document using the production source weights."""
    return plan_mix(read_corpus_table(spark, source_dir), SOURCE_WEIGHTS).taken()


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, with a checksum of the remaining bytes."""
    num_bytes = octet_length(text_or_empty()).cast("long")
    return with_repeats_removed(read_corpus_table(spark, source_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's structure and token metrics, whether it is kept, and any rejection reasons."""
    evaluated = with_quality_verdicts(
        read_repartitioned_documents(spark, source_dir), fertility_vocabularies()
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = ["script", "chars_per_token", "byte_fallback_share", "token_entropy"]
    reasons = array_join("reasons", ",").alias("reasons")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *metric_cols, reasons
    )


def fertility_vocabularies() -> list[str]:
    return [vocabulary_path(PIECE_VOCABULARY), vocabulary_path(BYTE_VOCABULARY)]


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return cluster_near_duplicates(
        read_repartitioned_documents(spark, source_dir), NEAR_DUPLICATE_CONFIG
    )


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's predicted quality. A fifth of the labels is held out for evaluation."""
    size_class = floor(log2(coalesce("n_chars", length("text"))))
    docs = read_repartitioned_documents(spark, source_dir).withColumn(
        "size_class", size_class
    )
    labels = (
        read_corpus_table(spark, source_dir, "labels")
        .where(~_is_held_out())
        .withColumn("label", col("quality"))
    )
    scored = fit_quality_model(docs, labels, metadata=["size_class"]).with_scores(docs)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exported_token_ids(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back to return each one's offset, length and checksum."""
    export_dir = output_dir or create_scratch_dir(spark)
    write_token_files(
        read_repartitioned_documents(spark, source_dir),
        export_dir,
        vocabulary_path(BYTE_VOCABULARY),
        end_id=0,
    )
    return read_token_files(spark, export_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
