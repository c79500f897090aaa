"""Structural text statistics, used in rules and as features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from breachlake.llm.arrays import (
    RaggedArray,
    as_numpy,
    byte_lookup_table,
    changes,
    dictionary_encode,
    is_space,
    lengths_to_offsets,
    splitmix64,
    is_char_start,
    has_full_window,
    hash_words,
)

REPEAT_WINDOW = 8

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_ASCII_LETTERS = byte_lookup_table(string.ascii_letters.encode())

# UTF-8 lead bytes of each script's letters. 'brahmic' covers Devanagari through Thai and Tibetan.
SCRIPT_LEAD_BYTES = {
    "latin": range(0xC3, 0xCA),
    "greek": range(0xCE, 0xD0),
    "cyrillic": range(0xD0, 0xD5),
    "hebrew": range(0xD7, 0xD8),
    "arabic": range(0xD8, 0xDC),
    "brahmic": range(0xE0, 0xE1),
    "cjk": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
    "other": (0xD5, 0xD6, 0xDC, 0xDD, 0xDE, 0xDF, 0xE1),
}


def structure_counts(
    texts: RaggedArray, words: RaggedArray | None = None
) -> dict[str, np.ndarray]:
    """Return the following counts for each text.

    n_words: words.
    word_chars: code points within words.
    n_symbols: characters in ``#*$%&|<>``.
    n_dup_lines: non-blank lines that duplicate an earlier line.
    n_repeat_words: words covered by an 8-gram that repeats within the text, including its first occurrence.
    """
    words = hash_words(texts)[0] if words is None else words
    return {
        "n_words": words.lengths,
        "word_chars": texts.sums(is_char_start(texts.values) & ~is_space(texts.values)),
        "n_symbols": texts.sums(_SYMBOLS.take(texts.values)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def detect_dominant_scripts(texts: RaggedArray) -> np.ndarray:
    """Return the script with the most letters in each text. Ties favor 'latin', as do texts without letters."""
    lead_bytes = texts.where(texts.values >= 0xC0)
    counts = np.column_stack(
        [
            lead_bytes.sums(
                byte_lookup_table(bytes(script_bytes)).take(lead_bytes.values)
            )
            for script_bytes in SCRIPT_LEAD_BYTES.values()
        ]
    )
    counts[:, 0] += texts.sums(_ASCII_LETTERS.take(texts.values))
    return np.array(list(SCRIPT_LEAD_BYTES))[counts.argmax(axis=1)]


def value_counts(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct 32-bit values in ascending order, and their counts within the row."""
    sorted_keys = np.sort(
        np.repeat(np.arange(len(rows)) << 32, rows.lengths) | rows.values
    )
    group_starts = np.flatnonzero(changes(sorted_keys))
    return RaggedArray(
        sorted_keys[group_starts] & 0xFFFFFFFF,
        np.searchsorted(group_starts, rows.offsets),
    ), np.diff(group_starts, append=len(sorted_keys))


def _count_duplicate_lines(texts: RaggedArray) -> np.ndarray:
    lines = pc.split_pattern(texts.to_binary(), b"\n")
    codes, distinct = dictionary_encode(lines.flatten())
    line_bytes = RaggedArray.of_bytes(distinct)
    nonblank_lines = RaggedArray(codes, as_numpy(lines.offsets)).where(
        line_bytes.sums(~is_space(line_bytes.values))[codes] > 0
    )
    return nonblank_lines.lengths - value_counts(nonblank_lines)[0].lengths


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count words in repeated n-grams. Candidates are found by a short hash of row and window, then verified."""
    is_repeated = np.zeros(len(words.values), bool)
    rows = words.rows.view(np.uint64)
    window_starts = np.flatnonzero(has_full_window(words, REPEAT_WINDOW))
    hashes, ngram_size = words.values, 1
    while ngram_size < REPEAT_WINDOW:
        hashes = splitmix64(hashes[:-ngram_size]) + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    position_bits = len(words.values).bit_length()
    sorted_keys = np.sort(
        hashes[window_starts] + rows[window_starts] << position_bits
        | window_starts.view(np.uint64)
    )
    is_group_start = changes(sorted_keys >> position_bits)
    candidates = (
        sorted_keys[~(is_group_start & np.roll(is_group_start, -1))]
        & 2**position_bits - 1
    ).view(np.int64)
    if len(candidates):
        windows = np.column_stack(
            [
                rows[candidates],
                sliding_window_view(words.values, REPEAT_WINDOW)[candidates],
            ]
        )
        codes, _ = dictionary_encode(
            RaggedArray(
                windows.ravel(),
                lengths_to_offsets(np.full(len(windows), windows.shape[1])),
            ).to_binary()
        )
        is_repeated[
            candidates[np.bincount(codes)[codes] > 1, None] + np.arange(REPEAT_WINDOW)
        ] = True
    return words.sums(is_repeated)
