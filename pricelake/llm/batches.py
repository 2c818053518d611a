"""Small helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each.

    Array work on a run needs many bytes for each byte of text, so this bounds
    a task's memory whatever the number of rows that Spark puts in a batch.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        runs = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(runs, prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], len(sizes)], strict=True):
            yield batch.slice(start, stop - start)


def longs(values: np.ndarray) -> pa.Array:
    """An Arrow column of signed 64-bit integers, reinterpreting unsigned ones."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def neighbours(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Stream rows sorted by ``key``; yield tables and where a row repeats its predecessor's key.

    Each table after the first starts with the last row of the one before, so
    runs of equal keys are seen whole without holding them in memory.
    """
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        keys = table[key].to_numpy()
        yield table, np.r_[False, keys[1:] == keys[:-1]]
        last = batch.slice(batch.num_rows - 1)
