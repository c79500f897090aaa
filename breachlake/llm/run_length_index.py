"""A run-length index over one shard of texts: the r-index of Gagie, Navarro and Prezza (2018), built with NumPy.

The index stores only the runs of the Burrows-Wheeler transform (BWT) and the suffix array entries at both ends of each
run, so its size scales with the amount of non-repetitive content rather than text length. These samples are enough to
stream, in text order, each suffix's longest common prefix with its lexicographic predecessor. Within a run, advancing
one text position shifts the match by one and shortens it by one, so bytes are compared only at run boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from breachlake.llm.arrays import RaggedArray, changes

# Terminates each text. This byte never occurs in UTF-8, and each occurrence is treated as a distinct symbol.
SEPARATOR = 0xFF

_POSITION_BITS = 21
_PREFIX_BYTES = 5

MAX_BYTES = 2**_POSITION_BITS


@dataclass(frozen=True)
class RunLengthIndex:
    """Stores each BWT run's symbol, its length, and the text positions of its first and last suffix."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> RunLengthIndex:
        """Build an index from a byte array that ends with a separator."""
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts = np.flatnonzero(changes(bwt) | (bwt == SEPARATOR))
        ends = np.append(starts[1:], len(text))
        return cls(
            bwt[starts], ends - starts, suffix_array[starts], suffix_array[ends - 1]
        )

    def matching_statistics(
        self, text: np.ndarray, cap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each suffix's lexicographic predecessor and the length of their common prefix.

        Lengths below ``cap`` are exact. All others are reported as at least ``cap``.
        """
        predecessors = np.full(len(text), -1, np.int32)
        predecessors[self.first_samples] = np.roll(self.last_samples, 1)
        samples = np.flatnonzero(predecessors >= 0).astype(np.int32)
        gaps = np.diff(samples, append=np.int32(len(text)))
        shifts = predecessors[samples] - samples
        last_positions = samples + gaps - 1
        match_ends = last_positions + _common_prefix_lengths(
            text, last_positions, last_positions + shifts, cap
        )
        # The smallest suffix has no predecessor.
        match_ends[np.searchsorted(samples, self.first_samples[0])] = (
            self.first_samples[0]
        )
        positions = np.arange(len(text), dtype=np.int32)
        return (
            positions + np.repeat(shifts, gaps),
            np.repeat(match_ends, gaps) - positions,
        )


def find_repeated_windows(
    texts: RaggedArray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the positions whose ``width``-byte window also occurs in a text with a smaller document id."""
    text = np.insert(texts.values, texts.offsets[1:], SEPARATOR)
    predecessors, lengths = RunLengthIndex.of(text).matching_statistics(text, width)
    # Identical windows are adjacent in suffix order, so pointer jumping links each to the first in its group.
    matched = np.flatnonzero(lengths >= width)
    roots, active = np.arange(len(text)), matched
    roots[matched] = predecessors[matched]
    while len(active):
        parents = roots[active]
        roots[active] = grandparents = roots[parents]
        active = active[grandparents != parents]
    doc_ranks = np.repeat(
        np.unique(doc_ids, return_inverse=True)[1].astype(np.int32), texts.lengths + 1
    )
    min_doc_ranks = doc_ranks.copy()
    np.minimum.at(min_doc_ranks, roots[matched], doc_ranks[matched])
    return np.delete(
        min_doc_ranks[roots] < doc_ranks, texts.offsets[1:] + np.arange(len(texts))
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, skipping suffixes whose rank is final. Separators sort by position.

    Rank, next rank and position are packed into one 64-bit integer for fast sorting, which limits the text to 2 MiB.
    """
    if len(text) > MAX_BYTES:
        raise ValueError(f"An index holds at most {MAX_BYTES} bytes.")
    suffix_array = np.arange(len(text))
    ranks = np.empty(len(text), np.int32)
    slots = suffix_array.copy()
    active = suffix_array.copy()
    keys = _pack_prefixes(text)
    prefix_length = _PREFIX_BYTES
    is_separator = text == SEPARATOR
    separators = np.flatnonzero(is_separator)
    separator_distances = (
        np.repeat(separators, np.diff(separators, prepend=-1)) - suffix_array
    ).astype(np.int32)
    while len(active):
        keys <<= _POSITION_BITS
        keys |= active
        keys.sort()
        active = keys & (MAX_BYTES - 1)
        keys >>= _POSITION_BITS
        # Suffixes that are equal up to their separators are already ordered by position.
        is_group_start = changes(keys) | (
            separator_distances.take(active) < prefix_length
        )
        group_starts = np.flatnonzero(is_group_start)
        active_ranks = np.repeat(
            slots[group_starts], np.diff(group_starts, append=len(active))
        )
        suffix_array[slots], ranks[active] = active, active_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots.take(tied)
        active = active.take(tied)
        keys = active_ranks.take(tied) << _POSITION_BITS | ranks[prefix_length:].take(
            active
        )
        prefix_length *= 2
    return suffix_array


def _pack_prefixes(text: np.ndarray) -> np.ndarray:
    """Pack the leading bytes of each suffix into an integer, zero-padded after a separator."""
    padded = np.pad(text, (0, _PREFIX_BYTES))
    keys = np.zeros(len(text), np.int64)
    is_unterminated = np.ones(len(text), bool)
    for offset in range(_PREFIX_BYTES):
        symbols = padded[offset : offset + len(text)]
        keys <<= 8
        keys |= symbols * is_unterminated
        is_unterminated &= symbols != SEPARATOR
    return keys


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, cap: int
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    for offset in range(cap):
        symbols = text[offset:].take(left)
        matching = np.flatnonzero(
            (symbols == text[offset:].take(right)) & (symbols != SEPARATOR)
        )
        active = active.take(matching)
        left = left.take(matching)
        right = right.take(matching)
        lengths[active] = offset + 1
    return lengths
