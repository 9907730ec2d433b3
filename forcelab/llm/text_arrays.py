"""Whole texts as byte arrays: word positions and hashes for blocks of documents.

Tasks receive texts as Arrow batches. Cutting a batch into blocks of about a
megabyte bounds memory whatever the number of rows in a batch; a single text
is never cut. Inside a block all texts lie in one byte array, so words, lines
and their hashes come from a few NumPy passes instead of a loop over words.
Hashes are 64 bits wide and the same on every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_set(pattern: str) -> np.ndarray:
    """A lookup table over byte values, true for the bytes of ``pattern``."""
    table = np.zeros(256, bool)
    table[list(pattern.encode())] = True
    return table


#: Words of running text: everything but ASCII white space.
SPACED_WORD = ~byte_set(" \t\n\v\f\r")
#: ASCII upper-case letters mapped to lower case, every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: For a second hash, where 64 bits are too few to tell all strings apart.
OTHER_VALUES = mix(np.arange(257, 513, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.ones(size, np.uint64)
        done, step = 1, base
        while done < size:
            more = min(done, size - done)
            powers[done:done + more] = powers[:more] * np.uint64(step)
            done, step = done + more, step * step & _MASK
        both.append(powers)
    return both[0], both[1]


@dataclass
class TextBlock:
    """The UTF-8 bytes of some texts, one after the other; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, int)
        offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBlock:
        return TextBlock(LOWER[self.data], self.offsets)

    def runs(self, inside: np.ndarray) -> Spans:
        """The longest runs of bytes that the lookup table ``inside`` holds; no run crosses a text's end."""
        return self.marked(inside[self.data])

    def marked(self, member: np.ndarray) -> Spans:
        """The longest runs of bytes for which ``member`` is true; no run crosses a text's end."""
        before, after = np.zeros_like(member), np.zeros_like(member)
        before[1:], after[:-1] = member[:-1], member[1:]
        edges = self.offsets[1:-1]
        before[edges[edges < len(member)]] = False
        after[edges[edges > 0] - 1] = False
        return self.spans(np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1)

    def lines(self) -> Spans:
        """Lines between newline bytes, empty ones included; an empty text has one empty line."""
        cuts = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], cuts + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], cuts]), kind="stable")
        doc = np.sort(np.concatenate([np.arange(len(self)), np.searchsorted(self.offsets, cuts, "right") - 1]), kind="stable")
        return Spans(self, starts, ends, np.searchsorted(doc, np.arange(len(self) + 1)))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Non-empty spans in ascending order, grouped by the text that holds them."""
        return Spans(self, starts, ends, np.searchsorted(starts, self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value per byte."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.offsets])


@dataclass
class Spans:
    """Byte spans of a block; those of text i are ``first[i]`` to ``first[i + 1]``."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def docs(self) -> np.ndarray:
        """The index of the text that holds each span."""
        return np.repeat(np.arange(len(self.block)), self.counts)

    def hashes(self, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of each span's bytes. ``values``: a number for each byte value."""
        data = self.block.data
        up, down = _powers(1 << max(20, int(len(data)).bit_length()))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value per span."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.first])


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of one text, and the index of each window's first word."""
    n = max(0, len(hashes) - width + 1)
    combined = np.zeros(n, np.uint64)
    for k in range(width):
        combined = combined * np.uint64(_BASE) + hashes[k:k + n]
    last = np.repeat(first[1:], np.diff(first))[:n]
    starts = np.flatnonzero(np.arange(n) + width <= last)
    return mix(combined[starts]), starts


def covered(starts: np.ndarray, widths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a span that begins at ``starts``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(starts + widths, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def blocks(batches: Iterator[pa.RecordBatch], column: int, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Pieces of the batches with at most ``block_bytes`` of text each (or one longer text), and their texts.

    A null text becomes an empty one.
    """
    for batch in batches:
        texts = batch.column(column).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + block_bytes, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop
    # Worker processes wait for further tasks; what this one no longer needs goes back to the system.
    pa.default_memory_pool().release_unused()


def column_index(frame: DataFrame, name: str) -> int:
    """Position of a column, matched as Spark does: ignoring case."""
    names = [c.lower() for c in frame.columns]
    if name.lower() not in names:
        raise ValueError(f"no column {name} among {frame.columns}")
    return names.index(name.lower())


def add_columns(docs: DataFrame, text: str, fields: list[T.StructField], compute: Callable[[pa.Array], list[pa.Array]],
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with columns that ``compute`` makes from a block of whole texts.

    A new column takes the place of an existing one of the same name; all
    other columns stay. Rows are neither shuffled nor reordered.
    """
    at = column_index(docs, text)
    new = {f.name.lower() for f in fields}
    old = [i for i, c in enumerate(docs.columns) if c.lower() not in new]
    names = [docs.columns[i] for i in old] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in blocks(batches, at, block_bytes):
            yield pa.RecordBatch.from_arrays([piece.column(i) for i in old] + compute(texts), names=names)

    return docs.mapInArrow(run, T.StructType([docs.schema[i] for i in old] + fields))
