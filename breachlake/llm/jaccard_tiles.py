"""Executor-side steps of the Jaccard join: size filtering, signature filtering, then exact set intersection."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from breachlake.llm.arrays import (
    RaggedArray,
    as_numpy,
    changes,
    batch_slices,
    concat_ranges,
)
from breachlake.llm.components import merge_labels
from breachlake.llm.shingles import (
    BitmapSignatures,
    build_bitmap_signatures,
    intersection_size,
    min_required_overlap,
    build_shingle_sets,
)

_SIGNATURE_WORDS_PER_BATCH = 2**17


class TileRows:
    """The rows of a batch of complete tiles, sorted by ``tile`` and ``size``.

    If the ``text`` column is present, matches are verified exactly. With only ``signature``, every pair that passes
    the signature filter counts as a match.
    """

    def __init__(self, rows: pa.Table, shingle_words: int, threshold: Fraction) -> None:
        self._rows, self._threshold = rows, threshold
        self._sizes = as_numpy(rows["size"])
        self._is_resident = as_numpy(rows["resident"])
        if "text" in rows.column_names:
            self._sets = build_shingle_sets(rows["text"], shingle_words)
            self._signatures = BitmapSignatures(
                build_bitmap_signatures(self._sets, threshold)
            )
        else:
            self._sets = None
            self._signatures = BitmapSignatures(
                RaggedArray.of_bytes(rows["signature"], np.uint64)
            )

    def connections(self) -> pa.Table:
        """Return each matched row's ``group``, ``id`` and a ``partner`` in its component.

        Pairs that are already connected are skipped.
        """
        labels = np.arange(len(self._rows))
        for left, right in self._pairs():
            left, right = self._passing(left, right, labels[left] != labels[right])
            labels = (
                merge_labels(labels, left, right)
                if self._sets is None
                else self._merged(labels, left, right)
            )
        edges = self._rows.select(["group", "id"]).append_column(
            "partner", self._rows["id"].take(labels)
        )
        return edges.filter(np.bincount(labels)[labels] > 1)

    def link_counts(self) -> pa.Table:
        """Return each matched row's ``id`` and ``n_links``, the sum of ``copies`` over its matches in the tile."""
        copies = as_numpy(self._rows["copies"])
        counts = np.zeros(len(self._rows), np.int64)
        is_build_replica = self._is_resident & (
            as_numpy(self._rows["visitor_part"]) > 0
        )
        for left, right in self._pairs():
            left, right = self._passing(
                left, right, ~(is_build_replica[left] & is_build_replica[right])
            )
            is_match = self._are_similar(left, right)
            np.add.at(counts, left[is_match], copies[right[is_match]])
            np.add.at(counts, right[is_match], copies[left[is_match]])
        return (
            self._rows.select(["id"])
            .append_column("n_links", pa.array(counts))
            .filter(counts > 0)
        )

    def _pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs within each tile that pass the size filter, in bounded batches."""
        row_idx = np.arange(len(self._rows))
        tile_keys = np.cumsum(changes(as_numpy(self._rows["tile"]))) << 40
        max_candidate_size = (
            self._sizes * self._threshold.denominator // self._threshold.numerator
        )
        candidate_counts = (
            np.searchsorted(
                tile_keys + self._sizes, tile_keys + max_candidate_size, "right"
            )
            - row_idx
            - 1
        )
        for batch_slice in batch_slices(
            candidate_counts * self._signatures.widths, _SIGNATURE_WORDS_PER_BATCH
        ):
            yield np.repeat(
                row_idx[batch_slice], candidate_counts[batch_slice]
            ), concat_ranges(row_idx[batch_slice] + 1, candidate_counts[batch_slice])

    def _passing(
        self, left: np.ndarray, right: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs in ``mask`` that include a build-side (``resident``) row and pass the signature filter."""
        mask = mask & (self._is_resident[left] | self._is_resident[right])
        left, right = left[mask], right[mask]
        max_overlap = (
            self._sizes[left]
            + self._sizes[right]
            - self._signatures.differing_bits(left, right)
        ) // 2
        is_candidate = max_overlap >= min_required_overlap(
            self._sizes[left], self._sizes[right], self._threshold
        )
        return left[is_candidate], right[is_candidate]

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = [
            intersection_size(self._sets[i], self._sets[j]) for i, j in zip(left, right)
        ]
        return np.array(overlaps) >= min_required_overlap(
            self._sizes[left], self._sizes[right], self._threshold
        )

    def _merged(
        self, labels: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Merge the component labels of matching pairs.

        Each iteration verifies one pair per right-hand row, then prunes the pairs that have become connected.
        """
        while len(left):
            _, checked_idx = np.unique(right, return_index=True)
            matched_idx = checked_idx[
                self._are_similar(left[checked_idx], right[checked_idx])
            ]
            labels = merge_labels(labels, left[matched_idx], right[matched_idx])
            is_pending = labels[left] != labels[right]
            is_pending[checked_idx] = False
            left, right = left[is_pending], right[is_pending]
        return labels
