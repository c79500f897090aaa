"""Pack many small records into a few binary values to avoid Spark's per-row overhead in a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from breachlake.llm.arrays import RaggedArray, as_numpy, changes


def pack_records(
    destination_ids: np.ndarray, records: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct destination ids and a payload of records for each, byte-transposed to compress well."""
    order = np.argsort(
        destination_ids.astype(np.min_scalar_type(destination_ids.max(initial=0))),
        kind="stable",
    )
    group_starts = np.flatnonzero(changes(destination_ids[order]))
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    payloads = [group.T.tobytes() for group in np.split(record_bytes, group_starts)[1:]]
    return pa.array(destination_ids[order[group_starts]], pa.int64()), pa.array(
        payloads, pa.binary()
    )


def unpack_records(
    source_ids: pa.ChunkedArray, payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one or more payloads, returning the source id of each record and the records."""
    buffers = RaggedArray.of_bytes(payloads)
    record_bytes = np.concatenate(
        [
            buffers[row].reshape(dtype.itemsize, -1).T.ravel()
            for row in range(len(buffers))
        ]
    )
    return np.repeat(
        as_numpy(source_ids), buffers.lengths // dtype.itemsize
    ), record_bytes.view(dtype)
