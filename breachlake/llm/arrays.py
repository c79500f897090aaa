"""Vectorized operations on texts and lists stored as flat NumPy arrays, so tasks loop per batch, not per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PADDING = np.array([2**64 - 256**size for size in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        array = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(
        cls, lists: Sequence[Sequence[int]], dtype: np.dtype | type
    ) -> RaggedArray:
        return cls(
            np.fromiter(chain.from_iterable(lists), dtype),
            lengths_to_offsets(np.fromiter(map(len, lists), np.int64)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one entry per element of ``values``."""
        dtype = np.float64 if terms.dtype.kind == "f" else np.int64
        sums = np.zeros((len(self), *terms.shape[1:]), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Copy the given slices of ``values`` into a new array with one row per slice."""
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def hash_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return 64-bit word hashes grouped by text, and the byte length of each word."""
    bounds, ends = word_bounds(texts)
    starts = bounds.values
    sizes = ends - bounds.values
    hashes = splitmix64(read_padded_uint64(texts.values, starts, sizes))
    for offset in (8, 16):
        long_words = np.flatnonzero(sizes > offset)
        next_chunks = read_padded_uint64(
            texts.values, starts[long_words] + offset, sizes[long_words] - offset
        )
        hashes[long_words] = splitmix64(hashes[long_words] + next_chunks)
    for word_idx in np.flatnonzero(sizes > 24):
        hashes[word_idx] = xxh3_64_intdigest(
            texts.values[starts[word_idx] : ends[word_idx]]
        )
    return RaggedArray(hashes, bounds.offsets), sizes


def read_padded_uint64(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start as a uint64. Short values are padded with 0xFF, never valid in UTF-8."""
    return unaligned_uint64_view(data)[np.minimum(starts, len(data))] | _PADDING.take(
        sizes, mode="clip"
    )


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def lowercase_ascii(texts: RaggedArray) -> RaggedArray:
    """Convert A-Z to lowercase, leaving all other bytes unchanged."""
    return RaggedArray(
        texts.values | ((texts.values - ord("A") < 26) * np.uint8(0x20)), texts.offsets
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - 0x09 < 5)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean membership table indexed by byte value."""
    return np.isin(np.arange(256), list(members))


def word_bounds(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of the words in ``texts.values``."""
    return find_true_runs(~is_space(texts.values), texts.offsets)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the starts (grouped by row) and ends of maximal runs of True. Runs never cross row boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    return (
        RaggedArray(starts, np.searchsorted(starts, offsets)),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )


def has_full_window(rows: RaggedArray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions where a full window fits within the row."""
    mask = np.ones(len(rows.values), bool)
    tail_lengths = np.minimum(rows.lengths, window_size - 1)
    mask[concat_ranges(rows.offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of entries that differ from the previous one in any column. The first is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized entry gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def dictionary_encode(array: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode an array, returning the indices and the distinct values."""
    encoded = array.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return combine_chunks(column).to_numpy(zero_copy_only=False)


def as_pylist(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary column to a list via NumPy, which is much faster than Arrow's ``to_pylist``."""
    return as_numpy(column).tolist()
