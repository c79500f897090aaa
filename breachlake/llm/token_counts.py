"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from breachlake.llm.arrays import as_numpy
from breachlake.llm.tasks import with_computed_columns
from breachlake.llm.vocabularies import Vocabulary, load_vocabulary


def with_token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` under the given vocabulary. Requires no shuffle.

    Null or empty text has zero tokens. Rows are counted independently, and an existing ``n_tokens`` column is replaced.
    """
    # Safe to broadcast, since the list is no larger than the vocabulary.
    single_tokens = docs.sparkSession.sparkContext.broadcast(
        whole_tokens(vocabulary_path)
    )

    def count_batch_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "n_tokens": count_tokens(
                texts, load_vocabulary(vocabulary_path), single_tokens.value
            )
        }

    return with_computed_columns(docs, count_batch_tokens, "n_tokens long", "text")


@cache
def whole_tokens(path: str) -> pa.Array:
    """Return the vocabulary entries that, in isolation, encode to exactly their own token id.

    An entry may be unreachable through the merge rules, so each one is verified by encoding it before any text is read.
    """
    vocabulary = load_vocabulary(path)
    strings = vocabulary.strings()
    encoded = vocabulary.merge(strings)
    return pa.array(
        [
            text
            for token_id, text in enumerate(strings)
            if encoded[token_id].tolist() == [token_id]
        ],
        pa.binary(),
    )


def count_tokens(
    texts: pa.Array, vocabulary: Vocabulary, single_tokens: pa.Array
) -> np.ndarray:
    """Count the tokens in each text. Pre-tokens in ``single_tokens`` count as one, and only the rest are merged."""
    codes, distinct = vocabulary.pre_tokens(texts)
    needs_merging = ~as_numpy(pc.is_in(distinct, single_tokens))
    counts = np.ones(len(distinct), np.int64)
    counts[needs_merging] = vocabulary.merged(distinct.filter(needs_merging)).lengths
    return codes.sums(counts[codes.values])
