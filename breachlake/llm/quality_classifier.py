"""Score document quality with a factorisation machine over word, structure and metadata features.

The model has a fixed size. It is fitted on a bounded sample of the labelled documents, and then scores any number of
documents without a shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, lit, pmod, struct, xxhash64

from breachlake.functions.columns import column
from breachlake.llm.arrays import (
    RaggedArray,
    as_numpy,
    changes,
    lowercase_ascii,
    lengths_to_offsets,
    concat_ranges,
    combine_chunks,
    hash_words,
)
from breachlake.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from breachlake.llm.tasks import with_computed_columns
from breachlake.llm.text_statistics import structure_counts, value_counts
from breachlake.sources.files import read_text, write_text

# Words and metadata values are hashed to this many features. Structure features are indexed after them.
NUM_HASHED_FEATURES = 2**17

# Thermometer encoding: a statistic in [0, 1] sets one feature per threshold it reaches. Threshold 0 is the intercept.
_LEVELS = np.array(
    [
        0,
        0.01,
        0.02,
        0.04,
        0.07,
        0.1,
        0.15,
        0.2,
        0.25,
        0.3,
        0.35,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
    ]
)
_LEVEL_VALUE = 0.5

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation, "\n")
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 8
_NUM_FEATURES = NUM_HASHED_FEATURES + _NUM_STATISTICS * len(_LEVELS)


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: Sequence[str]

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1, using only the full ``text`` and the metadata columns.

        Null text is scored as empty text, and null metadata is treated as a regular category.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> dict[str, np.ndarray]:
            return {
                "score": broadcast_model.value.probabilities(
                    extract_document_features(texts, metadata)
                )
            }

        return with_computed_columns(
            docs, score_batch, "score double", "text", _metadata_features(self.metadata)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a classifier to the 0/1 ``label`` per ``doc_id`` in ``labels``. The ``metadata`` columns are categorical.

    The model is fitted on the driver, using at most ``max_rows`` labelled documents. Those with the lowest id hashes
    are sampled, so training is deterministic. Label rows containing nulls are ignored, and duplicate labels are
    averaged. If no documents are labelled, every score is 0.5.
    """

    def featurise(texts: pa.Array, hashed_metadata: pa.Array) -> dict[str, pa.Array]:
        features, values = extract_document_features(texts, hashed_metadata)
        return {
            "features": features.to_binary(),
            "values": RaggedArray(values, features.offsets).to_binary(),
        }

    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = mean_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    with_metadata = docs.select(
        "doc_id", "text", _metadata_features(metadata).alias("metadata")
    )
    training_docs = with_metadata.join(broadcast(sampled_labels), "doc_id")
    featurised = with_computed_columns(
        training_docs, featurise, "features binary, values binary", "text", "metadata"
    )
    # Deduplicate to one training example per doc_id.
    examples = featurised.groupBy("doc_id", "label").agg(
        F.min(struct("features", "values")).alias("row")
    )
    table = examples.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
    rows = SparseRows(
        RaggedArray.of_bytes(table["features"], np.int32),
        RaggedArray.of_bytes(table["values"], np.float32).values,
    )
    fm_model = FactorisationMachine.fit(
        rows, as_numpy(table["label"]), _NUM_FEATURES, config
    )
    return QualityModel(fm_model, tuple(metadata))


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the parameters as Parquet, then a manifest, to a new directory to score later crawls consistently."""
    features = np.arange(_NUM_FEATURES)
    factors = model.machine.factors
    factor_lists = RaggedArray(
        factors.ravel(), np.arange(_NUM_FEATURES + 1) * factors.shape[1]
    ).to_lists()
    parameters = pa.table(
        {"feature": features, "weight": model.machine.weights, "factors": factor_lists}
    )
    spark.createDataFrame(parameters).write.parquet(f"{path}/parameters")
    write_text(
        spark, f"{path}/manifest.json", json.dumps({"metadata": list(model.metadata)})
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    manifest = json.loads(read_text(spark, f"{path}/manifest.json"))
    parameters = spark.read.parquet(f"{path}/parameters").toArrow().sort_by("feature")
    if len(parameters) != _NUM_FEATURES:
        raise ValueError(
            f"The model in {path} has {len(parameters)} features, not {_NUM_FEATURES}."
        )
    factors = as_numpy(combine_chunks(parameters["factors"]).flatten()).reshape(
        _NUM_FEATURES, -1
    )
    return QualityModel(
        FactorisationMachine(as_numpy(parameters["weight"]), factors),
        tuple(manifest["metadata"]),
    )


def extract_document_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse features: L2-normalised log counts of hashed words, thresholded text statistics, and metadata."""
    text_bytes = RaggedArray.of_bytes(texts)
    words, word_sizes = hash_words(lowercase_ascii(text_bytes))
    hashed, counts = value_counts(
        RaggedArray(
            (words.values & NUM_HASHED_FEATURES - 1).view(np.int64), words.offsets
        )
    )
    log_counts = np.log1p(counts)
    level_mask = (
        _compute_text_statistics(text_bytes, words, word_sizes, hashed.lengths)[
            :, :, None
        ]
        >= _LEVELS
    ).reshape(len(text_bytes), -1)
    groups = [
        (
            hashed,
            log_counts / np.repeat(np.sqrt(hashed.sums(log_counts**2)), hashed.lengths),
        ),
        (
            RaggedArray(
                NUM_HASHED_FEATURES + np.nonzero(level_mask)[1],
                lengths_to_offsets(level_mask.sum(axis=1)),
            ),
            _LEVEL_VALUE,
        ),
        (
            RaggedArray(
                as_numpy(metadata.flatten()),
                lengths_to_offsets(as_numpy(metadata.value_lengths())),
            ),
            _LEVEL_VALUE,
        ),
    ]
    offsets = sum(group.offsets for group, _ in groups)
    features = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    starts = offsets[:-1]
    for group, group_values in groups:
        indexes = concat_ranges(starts, group.lengths)
        starts = starts + group.lengths
        features[indexes], values[indexes] = group.values, group_values
    return SparseRows(RaggedArray(features, offsets), values)


def _compute_text_statistics(
    texts: RaggedArray,
    words: RaggedArray,
    word_sizes: np.ndarray,
    distinct_words: np.ndarray,
) -> np.ndarray:
    """Return a row of ``_NUM_STATISTICS`` values between 0 and 1 for each text."""
    counts = structure_counts(texts, words)
    bin_indexes = np.repeat(np.arange(len(texts)) * 256, texts.lengths) + texts.values
    byte_histogram = np.bincount(bin_indexes, minlength=256 * len(texts)).reshape(
        -1, 256
    )
    char_class_counts = [
        byte_histogram[:, list(chars.encode())].sum(axis=1)
        for chars in _CHARACTER_CLASSES
    ]
    word_counts = [
        counts["n_repeat_words"],
        distinct_words,
        words.sums(word_sizes <= 3),
        words.sums(~changes(words.values, words.rows)),
    ]
    return np.column_stack(
        [
            *(
                count / np.maximum(texts.lengths, 1)
                for count in (*char_class_counts, counts["n_symbols"], words.lengths)
            ),
            *(count / np.maximum(words.lengths, 1) for count in word_counts),
            counts["n_dup_lines"] / (byte_histogram[:, ord("\n")] + 1),
            np.log1p(words.lengths) / 10,
        ]
    )


def _metadata_features(col_names: Sequence[str]) -> Column:
    hashes = (
        pmod(xxhash64(lit(name), column(name).cast("string")), lit(NUM_HASHED_FEATURES))
        for name in col_names
    )
    return array(*hashes).cast("array<int>")
