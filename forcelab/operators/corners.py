"""The few load records of an element that bound all others: corners of its force range.

A section that carries the loads at the corners of a convex range carries every
load inside it. Corners merge: those of two sets of records are among the corners
of either. Each batch of records is therefore reduced on its own, and only
its corners are shuffled and reduced again, so an element may have any number of records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("model_id", "unique_name", "moment")
SCHEMA = "model_id string, unique_name string, moment string, row_id bigint, output_case string, p double, value double"


def _scaled(values: np.ndarray) -> np.ndarray:
    """Values below 1 in size, divided by a power of two, which loses no digit."""
    return np.ldexp(values, -int(np.frexp(np.abs(values).max(initial=0.0))[1]))


def convex_corners(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Indexes of the corners of the smallest convex polygon around distinct points sorted by ``x``, then ``y``."""
    if len(x) < 3:
        return list(range(len(x)))
    xs, ys = _scaled(x).tolist(), _scaled(y).tolist()

    def chain(order: range) -> list[int]:
        kept: list[int] = []
        for i in order:
            while len(kept) > 1:
                a, b = kept[-2], kept[-1]
                if (xs[b] - xs[a]) * (ys[i] - ys[a]) - (ys[b] - ys[a]) * (xs[i] - xs[a]) > 0:
                    break
                kept.pop()
            kept.append(i)
        return kept[:-1]

    return chain(range(len(xs))) + chain(range(len(xs) - 1, -1, -1))


def batch_corners(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The corner records of each element and moment in a batch, elements in order of first appearance."""
    keys = [batch.column(name).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) for name in KEY]
    group = keys[0]
    for key in keys[1:]:
        group = np.unique(group * (key.max(initial=0) + 1) + key, return_inverse=True)[1]
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    place = first[group]
    p, value = (batch.column(name).to_numpy(zero_copy_only=False) + 0.0 for name in ("p", "value"))
    order = np.lexsort((batch.column("row_id").to_numpy(zero_copy_only=False), value, p, place))
    place, p, value = place[order], p[order], value[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (p[1:] != p[:-1]) | (value[1:] != value[:-1])
    order, place, p, value = order[fresh], place[fresh], p[fresh], value[fresh]
    cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]])) if len(order) else np.zeros(1, int)
    kept = [start + i for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()) for i in convex_corners(p[start:end], value[start:end])]
    return batch.take(pa.array(order[kept], pa.int64()))


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corners of every batch; records of equal elements in neighbouring batches are reduced together."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        batch = batch_corners(batch)
        last = [batch.column(name)[-1] for name in KEY]
        start = batch.num_rows
        while start and all(batch.column(name)[start - 1] == key for name, key in zip(KEY, last)):
            start -= 1
        yield batch.slice(0, start)
        held = batch.slice(start)
    if held is not None:
        yield held


def critical_design_loads(records: DataFrame) -> DataFrame:
    """Per element and moment (``m2``, ``m3``), the records at the corners of its range of axial force and moment.

    ``records``: force records with numbers; repeated ones don't matter. Those
    without story, element, load case, axial force or moment are left out.
    Equal points count once, as the record with the smallest ``row_id``;
    points between two corners are left out. ``value`` is the signed moment.
    """
    moments = F.array(*(F.struct(F.lit(m).alias("moment"), F.col(m).alias("value")) for m in ("m2", "m3")))
    points = (records.filter("story is not null and unique_name is not null and output_case is not null and p is not null")
              .select("model_id", "unique_name", "row_id", "output_case", "p", F.inline(moments)).filter("value is not null")
              .select(*KEY, "row_id", "output_case", "p", "value"))
    return points.mapInArrow(_reduce, SCHEMA).repartition(*KEY).sortWithinPartitions(*KEY).mapInArrow(_reduce, SCHEMA)
