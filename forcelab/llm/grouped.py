"""Shuffled rows handed to NumPy one key at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_key(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Tables of consecutive rows that are equal in their first ``n_keys`` columns."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(n_keys))))
        start = 0
        for i, key in enumerate(keys):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, start = [], key, i
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(frame: DataFrame, keys: list[str], compute: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str,
               n_partitions: int | None = None) -> DataFrame:
    """Apply ``compute`` to the rows of each key. ``keys`` must be the first columns of ``frame``."""
    spread = frame.repartition(n_partitions, *keys) if n_partitions else frame.repartition(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches, len(keys)):
            yield from compute(table)

    return spread.sortWithinPartitions(*keys).mapInArrow(run, schema)


def packed(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All values of a column of packed arrays, one row after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def pack(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One packed array for each stretch of ``values`` between two cuts."""
    width = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * width).astype(np.int32)),
                                                              pa.py_buffer(np.ascontiguousarray(values))])


def low48(hashes: np.ndarray) -> np.ndarray:
    """The lower six bytes of 64-bit hashes; the part that they are sent to stands for the upper ones."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def from48(cells: np.ndarray) -> np.ndarray:
    """Numbers from their lower six bytes."""
    wide = np.zeros((len(cells) // 6, 8), np.uint8)
    wide[:, :6] = cells.reshape(-1, 6)
    return wide.view("<u8").ravel()
