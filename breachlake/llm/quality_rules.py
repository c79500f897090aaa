"""Filter documents using structural heuristics and fertility metrics from public tokenizers.

A tokenizer's vocabulary reflects typical text. Prose has several characters per token, rarely needs byte fallback,
and uses many distinct tokens. Symbol noise, all-caps text, tables, encoded data and broken encodings fail at least
one of these checks. Typical values depend on the language and script, so each has its own bounds.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    percentile,
    size,
    struct,
    when,
)

from breachlake.functions.columns import matching_condition_names
from breachlake.llm.arrays import RaggedArray, byte_lookup_table
from breachlake.llm.tasks import with_computed_columns
from breachlake.llm.text_statistics import (
    detect_dominant_scripts,
    structure_counts,
    value_counts,
)
from breachlake.llm.vocabularies import load_vocabulary

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, byte_fallback_share double, token_entropy double"
)

# UTF-8 leading bytes of content characters: ASCII letters and digits, and all non-ASCII characters.
_CONTENT_BYTES = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(0xC0, 0x100))
)

# The entropy of prose grows with its length up to about this many tokens, and then levels off.
_ENTROPY_TOKENS = 128

# Each worker loads several vocabularies here, which leaves less memory for intermediate arrays.
_SLICE_BYTES = 512 * 1024

# Fitted bounds are quantized to this many steps per unit, so a group of any size shuffles only a few thousand counts.
_THRESHOLD_STEPS = 1000


class FertilityBounds(NamedTuple):
    """Bounds on a document's token metrics, averaged over the vocabularies. See ``compute_fertility_metrics``."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float


# Calibrated for the mean over a 32k SentencePiece and a 50k byte-level vocabulary, both built mainly for English.
SCRIPT_BOUNDS = {
    "latin": FertilityBounds(0.8, 6.5, 0.5, 0.65),
    "greek": FertilityBounds(0.55, 3.0, 0.5, 0.5),
    "cyrillic": FertilityBounds(0.8, 4.0, 0.5, 0.6),
    "hebrew": FertilityBounds(0.55, 3.0, 0.6, 0.5),
    "arabic": FertilityBounds(0.55, 3.0, 0.6, 0.5),
    "brahmic": FertilityBounds(0.3, 2.5, 1.0, 0.4),
    "cjk": FertilityBounds(0.35, 2.5, 0.85, 0.6),
    "hangul": FertilityBounds(0.35, 2.5, 0.85, 0.55),
    "other": FertilityBounds(0.25, 4.0, 1.0, 0.4),
}

# Tighter bounds keyed by script and ``lang``.
LANGUAGE_BOUNDS = {
    ("latin", "en"): FertilityBounds(1.75, 6.5, 0.15, 0.75),
    ("latin", "de"): FertilityBounds(1.65, 5.5, 0.15, 0.75),
    ("latin", "es"): FertilityBounds(1.5, 5.5, 0.15, 0.75),
    ("latin", "fr"): FertilityBounds(1.5, 5.5, 0.15, 0.75),
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    script_bands: Mapping[str, FertilityBounds] = field(
        default_factory=SCRIPT_BOUNDS.copy
    )
    language_bands: Mapping[tuple[str, str], FertilityBounds] = field(
        default_factory=LANGUAGE_BOUNDS.copy
    )


def with_quality_verdicts(
    docs: DataFrame, vocab_paths: Sequence[str], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``structure_counts``, ``script``, three token metrics and a verdict for each full ``text``.

    ``base_failed`` flags too few words or too much repetition, ``reasons`` lists every failed rule, and ``kept`` is
    true if none failed. A null, missing or unlisted ``lang`` falls back to the script's bounds. Null or empty text
    scores 0 on every metric and fails. Rows are evaluated independently, without a shuffle, and existing columns with
    the same names are replaced.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        text_bytes = RaggedArray.of_bytes(texts)
        return {
            **structure_counts(text_bytes),
            "script": detect_dominant_scripts(text_bytes),
            **compute_fertility_metrics(texts, vocab_paths),
        }

    bounds = _resolve_bounds(
        col("lang") if "lang" in docs.columns else lit(None), rules
    )
    base_checks = {
        "few_words": col("n_words") < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * col("n_words"),
    }
    token_checks = {
        "short_tokens": col("chars_per_token") < bounds.min_chars_per_token,
        "long_tokens": col("chars_per_token") > bounds.max_chars_per_token,
        "byte_fallback": col("byte_fallback_share") > bounds.max_byte_fallback_share,
        "low_entropy": col("token_entropy") < bounds.min_token_entropy,
    }
    verdict_cols = {
        "base_failed": base_checks["few_words"] | base_checks["repeated_words"],
        "reasons": matching_condition_names(base_checks | token_checks),
    }
    evaluated = with_computed_columns(
        docs, compute_metrics, _METRICS_SCHEMA, "text", slice_bytes=_SLICE_BYTES
    ).withColumns(verdict_cols)
    return evaluated.withColumn("kept", size("reasons") == 0)


def drop_low_quality(
    docs: DataFrame, vocab_paths: Sequence[str], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass all quality rules, unchanged."""
    input_cols = [name for name in ("text", "lang") if name in docs.columns]
    evaluated = with_quality_verdicts(
        docs.select(*input_cols, struct("*").alias("row")), vocab_paths, rules
    )
    return evaluated.where("kept").select("row.*")


def fit_language_bounds(
    reference_docs: DataFrame,
    vocab_paths: Sequence[str],
    languages: Sequence[str],
    tail: float = 0.001,
    min_documents: int = 1000,
) -> dict[tuple[str, str], FertilityBounds]:
    """Fit ``language_bands`` for a corpus or a set of vocabularies, using all known-good documents.

    Each bound excludes roughly the fraction ``tail`` of its script and ``lang`` group. Documents that fail the default
    base rules, such as null or empty ones, are ignored. Groups with fewer than ``min_documents`` are omitted, so they
    fall back to their script's bounds.
    """

    def lower_bound(metric: str) -> Column:
        return (
            floor(percentile(floor(col(metric) * _THRESHOLD_STEPS), tail))
            / _THRESHOLD_STEPS
        )

    def upper_bound(metric: str) -> Column:
        return (
            ceil(percentile(ceil(col(metric) * _THRESHOLD_STEPS), 1 - tail))
            / _THRESHOLD_STEPS
        )

    language_docs = reference_docs.select("text", "lang").where(
        col("lang").isin(*languages)
    )
    groups = (
        with_quality_verdicts(language_docs, vocab_paths)
        .where(~col("base_failed"))
        .groupBy("script", "lang")
    )
    bound_exprs = (
        lower_bound("chars_per_token"),
        upper_bound("chars_per_token"),
        upper_bound("byte_fallback_share"),
    )
    fitted = groups.agg(
        F.count("*"), *bound_exprs, lower_bound("token_entropy")
    ).collect()
    return {
        (script, lang): FertilityBounds(*bounds)
        for script, lang, count, *bounds in fitted
        if count >= min_documents
    }


def compute_fertility_metrics(
    texts: pa.Array, vocab_paths: Sequence[str]
) -> dict[str, np.ndarray]:
    """chars_per_token: characters per token, excluding ASCII whitespace and punctuation.
    byte_fallback_share: fraction of tokens that encode only part of a character.
    token_entropy: entropy of the text's token distribution, divided by the log of its token count (capped at 128).
    """
    text_bytes = RaggedArray.of_bytes(texts)
    metrics = []
    char_counts = text_bytes.sums(_CONTENT_BYTES.take(text_bytes.values))
    for path in vocab_paths:
        ids = load_vocabulary(path).encode(texts)
        distinct, counts = value_counts(ids)
        frequencies = counts / np.repeat(ids.lengths, distinct.lengths)
        fallback_share = distinct.sums(
            frequencies * _partial_char_token_mask(path)[distinct.values]
        )
        entropy = distinct.sums(frequencies * np.log2(1 / frequencies)) / np.log2(
            ids.lengths.clip(2, _ENTROPY_TOKENS)
        )
        metrics.append(
            (char_counts / np.maximum(ids.lengths, 1), fallback_share, entropy)
        )
    return dict(
        zip(
            ("chars_per_token", "byte_fallback_share", "token_entropy"),
            np.mean(metrics, axis=0),
        )
    )


@cache
def _partial_char_token_mask(path: str) -> np.ndarray:
    return np.array(["�" in text for text in load_vocabulary(path).strings()])


def _resolve_bounds(language: Column, rules: QualityRules) -> FertilityBounds:
    """Return each row's bounds as columns. They are null for a script with no configured bounds."""
    script = col("script")
    cases = [
        ((script == script_name) & (language == lang), bounds)
        for (script_name, lang), bounds in rules.language_bands.items()
    ]
    cases += [
        (script == script_name, bounds)
        for script_name, bounds in rules.script_bands.items()
    ]
    branches = (
        when(condition, lit([*map(float, bounds)])) for condition, bounds in cases
    )
    resolved = coalesce(*branches, lit(None).cast("array<double>"))
    return FertilityBounds(
        *(resolved[index] for index in range(len(FertilityBounds._fields)))
    )
