"""Word shingle sets, with the prefix filters and bitmap signatures used to prune a similarity join."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from breachlake.llm.arrays import (
    RaggedArray,
    changes,
    lowercase_ascii,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    has_full_window,
    hash_words,
)
from breachlake.llm.tasks import text_batch_slices

_LENGTH_BITS = 6


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> RaggedArray:
    """Return each text's sorted, distinct shingles after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle. Each shingle is a 64-bit integer holding its
    inverted byte length followed by a hash, so long shingles, which tend to be rare, sort first.
    """
    batches = [
        _shingle_batch(RaggedArray.of_bytes(texts[row_slice]), shingle_size)
        for row_slice in text_batch_slices(texts)
    ]
    lengths = np.concatenate([batch.lengths for batch in batches])
    return RaggedArray(
        np.concatenate([batch.values for batch in batches]), lengths_to_offsets(lengths)
    )


def min_required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum number of shingles two sets must share to reach the Jaccard similarity threshold."""
    return -(
        -(sizes + other_sizes)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


class ShingleOrder:
    """A total order of shingles that puts the given common shingles last, in reverse of their listed order."""

    _FILTER_SIZE = 2**22

    def __init__(self, common_shingles: np.ndarray) -> None:
        self._ranks = np.argsort(common_shingles)
        self._common = common_shingles[self._ranks]
        self._may_be_common = np.zeros(self._FILTER_SIZE, bool)
        self._may_be_common[common_shingles % self._FILTER_SIZE] = True

    def prefixes(self, sets: RaggedArray, threshold: Fraction) -> RaggedArray:
        """Return prefixes long enough that similar sets share a shingle. Common shingles are encoded by rank."""
        candidates = np.flatnonzero(
            self._may_be_common[sets.values & (self._FILTER_SIZE - 1)]
        )
        indices = self._common.searchsorted(sets.values[candidates])
        is_hit = self._common.take(indices, mode="clip") == sets.values[candidates]
        keys = sets.values.astype(np.int64)
        is_common = np.zeros(len(sets.values), bool)
        keys[candidates[is_hit]], is_common[candidates[is_hit]] = (
            self._ranks[indices[is_hit]],
            True,
        )
        for row in np.flatnonzero(sets.sums(is_common)):
            row_slice = slice(*sets.offsets[row : row + 2])
            keys[row_slice] = np.concatenate(
                [
                    keys[row_slice][~is_common[row_slice]],
                    np.sort(keys[row_slice][is_common[row_slice]])[::-1],
                ]
            )
        max_unmatched = (
            sets.lengths
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        return RaggedArray(keys, sets.offsets).stretches(
            sets.offsets[:-1], np.minimum(max_unmatched + 1, sets.lengths)
        )


def build_bitmap_signatures(sets: RaggedArray, threshold: Fraction) -> RaggedArray:
    """Build an XOR bitmap for each set, in which each shingle flips one bit (Sandes et al., 2020).

    The Hamming distance between two signatures is a lower bound on the size of their sets' symmetric difference. Each
    signature is a power-of-two number of 64-bit words, with at least four bits for each shingle in which a similar set
    could differ, so unrelated sets almost always exceed the allowed distance.
    """
    num_words = 2 ** np.ceil(
        np.log2(np.maximum(sets.lengths * float(1 / threshold - 1) / 16, 1))
    ).astype(np.int64)
    offsets = lengths_to_offsets(num_words)
    local_bits = sets.values.view(np.int64) & np.repeat(
        64 * num_words - 1, sets.lengths
    )
    global_bits = np.repeat(64 * offsets[:-1], sets.lengths) + local_bits
    parity = np.bincount(global_bits, minlength=64 * offsets[-1]).astype(np.uint8) & 1
    return RaggedArray(np.packbits(parity, bitorder="little").view(np.uint64), offsets)


class BitmapSignatures:
    """Variable-width bitmap signatures. A wider signature is XOR-folded for comparison with a narrower one."""

    def __init__(self, signatures: RaggedArray) -> None:
        self.widths = signatures.lengths
        self._places = np.argsort(np.argsort(-self.widths, kind="stable"))
        self._folded = {}
        width = int(self.widths.max())
        matrix = np.empty((0, 2 * width), np.uint64)
        while width:
            starts = signatures.offsets[:-1][self.widths == width]
            unfolded = signatures.values[
                concat_ranges(starts, np.full(len(starts), width))
            ].reshape(-1, width)
            matrix = self._folded[width] = np.vstack(
                [matrix[:, :width] ^ matrix[:, width:], unfolded]
            )
            width //= 2

    def differing_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        widths = np.minimum(self.widths[left], self.widths[right])
        distances = np.empty(len(left), np.int64)
        for width, matrix in self._folded.items():
            pairs = np.flatnonzero(widths == width)
            left_bitmaps, right_bitmaps = (
                matrix.take(self._places[side[pairs]], axis=0) for side in (left, right)
            )
            distances[pairs] = np.bitwise_count(left_bitmaps ^ right_bitmaps).sum(
                axis=1
            )
        return distances


def _shingle_batch(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    words, word_lengths = hash_words(lowercase_ascii(texts))
    hashes = words.values.copy()
    lengths = word_lengths.copy()
    for offset in range(1, shingle_size):
        in_same_text = has_full_window(words, offset + 1)[:-offset]
        hashes[:-offset] += (
            words.values[offset:]
            * (splitmix64(np.array([offset], np.uint64)) | 1)
            * in_same_text
        )
        lengths[:-offset] += word_lengths[offset:] * in_same_text
    inverted_lengths = np.maximum(2**_LENGTH_BITS - 1 - lengths, 0).view(np.uint64)
    is_shingle_start = has_full_window(words, shingle_size)
    is_shingle_start[words.offsets[:-1][words.lengths > 0]] = True
    shingles = RaggedArray(
        inverted_lengths << 64 - _LENGTH_BITS | hashes >> _LENGTH_BITS, words.offsets
    ).where(is_shingle_start)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = changes(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)
