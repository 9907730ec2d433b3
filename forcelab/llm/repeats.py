"""Removal of passages that an earlier document holds, by blockwise suffix sorting.

Every text is a row of suffixes, and what counts are their first ``WIDTH``
bytes. Sorting all suffixes at once would take many times the room of the
texts, so they are sorted one bucket at a time, with a difference cover:

1. The cover picks 6 of every 31 positions so that for any two positions some
   shift below 31 leads from both to picked ones. Only the strings of
   ``SAMPLE`` bytes at picked positions are ranked first: held by one document,
   or by several.
2. Two suffixes that agree in ``WIDTH`` bytes agree in a picked string. A suffix
   enters its bucket only if its first 31 bytes hold a picked position whose
   string several documents have; the ranks settle all others. These suffixes
   are stored once as runs of positions, from which every bucket takes its own.
3. Each bucket is dealt to tasks by hash and sorted there, which gives the
   smallest ``doc_id`` for each string. Later documents lose these bytes.

Tasks exchange hashes of 48 bits beside those that the part number fixes. These
only choose candidates in step 1; in step 3, where bytes are removed, 48 bits of
a second hash go with them, so that different strings don't count as equal. The
answers are bit masks per document, in the order in which the document's own
text gives its hashes again, so positions are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forcelab.llm.grouped import from48, low48, map_groups, pack, packed
from forcelab.llm.stages import stored
from forcelab.llm.text_arrays import OTHER_VALUES, Spans, TextBlock, blocks, covered, mix
from forcelab.llm.wordwise import ragged

WIDTH = 50
#: A perfect difference cover: every shift modulo PERIOD is a difference of two of its members.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
SAMPLE = WIDTH - PERIOD + 1
#: Buckets of suffixes, sorted one after the other, and text bytes for each task that sorts.
BUCKETS = 4
TASK_BYTES = 12_000_000

SEGMENTS = "part int, keys binary, doc_ids binary, counts binary, hashes binary"
MASKS = "key bigint, parts binary, bits binary"


class Entries:
    """Hashed strings of a block's texts by part: those of one text and part, a *segment*, in order of position.

    Only parts from ``low`` to below ``high`` are kept.
    """

    def __init__(self, block: TextBlock, positions: np.ndarray, width: int, low: int, high: int, n_parts: int):
        hashes = Spans(block, positions, positions + width, np.searchsorted(positions, block.offsets)).hashes()
        parts = ((hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
        if (low, high) != (0, n_parts):
            own = np.flatnonzero((parts >= low) & (parts < high))
            positions, hashes, parts = positions[own], hashes[own], parts[own]
        docs = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(positions, block.offsets)))
        # Label and place in one number: sorting these is several times faster than a stable argsort of the labels.
        bits = int(len(positions)).bit_length()
        places = np.sort((parts * len(block) + docs) << bits | np.arange(len(positions)))
        order, labels = places & ((1 << bits) - 1), places >> bits
        self.positions, self.hashes = positions[order], hashes[order]
        self.starts = np.flatnonzero(np.diff(labels, prepend=-1))
        self.labels = labels[self.starts]
        self.parts, self.docs = self.labels // len(block), self.labels % len(block)
        self.ends = np.append(self.starts, len(labels))
        self.n_docs, self.block, self.width = len(block), block, width

    def rows(self, keys: np.ndarray, doc_ids: np.ndarray, twice: bool = False) -> pa.RecordBatch:
        """What goes to each part, as one row. ``twice``: with a second hash of each string."""
        hashes = low48(self.hashes)
        if twice:
            others = Spans(self.block, self.positions, self.positions + self.width, self.starts).hashes(OTHER_VALUES)
            hashes = np.hstack([hashes, low48(others)])
        parts, cuts = np.unique(self.parts, return_index=True)
        cuts = np.append(cuts, len(self.parts))
        return pa.RecordBatch.from_arrays([
            pa.array(parts, pa.int32()), pack(keys[self.docs], cuts), pack(doc_ids[self.docs], cuts),
            pack(np.diff(self.ends).astype(np.int32), cuts), pack(hashes, self.ends[cuts])], names=["part", "keys", "doc_ids", "counts", "hashes"])

    def marked(self, masks: list[tuple[int, bytes, bytes]]) -> np.ndarray:
        """Positions whose bit is set in the masks: text, parts and bits."""
        if not masks:
            return self.positions[:0]
        sizes = [len(parts) // 4 for _, parts, _ in masks]
        labels = np.frombuffer(b"".join(p for _, p, _ in masks), np.int32).astype(np.int64) * self.n_docs + np.repeat([d for d, _, _ in masks], sizes)
        segments = np.searchsorted(self.labels, labels)
        counts = np.diff(self.ends)[segments]
        widths = -(-counts // 8)
        bits = np.unpackbits(np.frombuffer(b"".join(b for _, _, b in masks), np.uint8)).astype(bool)
        at = ragged(self.starts[segments], counts)[bits[ragged(8 * (np.cumsum(widths) - widths), counts)]]
        return np.sort(self.positions[at])


def picked(block: TextBlock) -> np.ndarray:
    """Positions in the difference cover, counted from each text's start, that begin a string of ``SAMPLE`` bytes."""
    lengths = np.diff(block.offsets)
    n = np.maximum(-(-lengths // PERIOD), 0)
    at = (ragged(np.zeros(len(n), np.int64), n)[:, None] * PERIOD + np.array(COVER))
    docs = np.repeat(np.arange(len(n)), n)
    fits = at + SAMPLE <= lengths[docs][:, None]
    return (at + block.offsets[docs][:, None])[fits]


def undecided(block: TextBlock, shared: np.ndarray) -> np.ndarray:
    """Suffixes of ``WIDTH`` bytes or more with a shared picked string in their first ``PERIOD`` positions."""
    docs = np.searchsorted(block.offsets, shared, "right") - 1
    first = np.maximum(shared - PERIOD + 1, block.offsets[docs])
    inside = covered(first, shared + 1 - first, len(block.data))
    tails = np.minimum(np.diff(block.offsets), WIDTH - 1)
    inside[ragged(block.offsets[1:] - tails, tails)] = False
    return np.flatnonzero(inside)


def listed(block: TextBlock, positions: np.ndarray) -> pa.Array:
    """Ascending positions as runs: for each text, pairs of a run's start in the text and its length."""
    firsts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    starts = positions[firsts]
    docs = np.searchsorted(block.offsets, starts, "right") - 1
    runs = np.stack([starts - block.offsets[docs], np.diff(np.append(firsts, len(positions)))], axis=1)
    return pack(runs.astype(np.int32), np.searchsorted(starts, block.offsets))


def unlisted(block: TextBlock, runs: pa.Array) -> np.ndarray:
    """The positions in a block that its texts' runs stand for; null stands for none."""
    cells = [r or b"" for r in runs.to_pylist()]
    starts, lengths = np.frombuffer(b"".join(cells), np.int32).astype(np.int64).reshape(-1, 2).T
    return ragged(starts + np.repeat(block.offsets[:-1], [len(c) // 8 for c in cells]), lengths)


def shared_by_several(hashes: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """Strings that two or more documents hold."""
    return _against_first(hashes, docs, lambda docs, low, high: low != high)


def held_before(hashes: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """Strings that a document with a smaller id holds too."""
    return _against_first(hashes, docs, lambda docs, low, high: docs > low)


def _against_first(hashes: list[np.ndarray], docs: np.ndarray, decide: Callable) -> np.ndarray:
    """``hashes``: one or more of each string; strings are equal if all of them are."""
    order = np.argsort(hashes[0], kind="stable")
    new = [np.diff(h[order]) != 0 for h in hashes]
    if (new[-1] & ~new[0]).any():  # different strings with an equal first hash lie mixed
        order = np.lexsort(hashes[::-1])
        new = [np.diff(h[order]) != 0 for h in hashes]
    sorted_docs = docs[order]
    starts = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(new)]))
    sizes = np.diff(np.append(starts, len(docs)))
    out = np.empty(len(docs), bool)
    out[order] = decide(sorted_docs, np.repeat(np.minimum.reduceat(sorted_docs, starts), sizes), np.repeat(np.maximum.reduceat(sorted_docs, starts), sizes))
    return out


def answers(segments: DataFrame, decide: Callable, n_tasks: int, n_owners: int) -> DataFrame:
    """Sort each part and return a row of bit masks for each document with a marked string."""
    def sort(table: pa.Table) -> Iterator[pa.RecordBatch]:
        part, counts = table.column("part")[0].as_py(), packed(table.column("counts"), np.int32)
        keys = packed(table.column("keys"), np.int64)
        cells = packed(table.column("hashes"), np.uint8).reshape(int(counts.sum()), -1)
        hashes = [from48(cells[:, i:i + 6].ravel()) for i in range(0, cells.shape[1], 6)]
        marks = decide(hashes, np.repeat(packed(table.column("doc_ids"), np.int64), counts))
        firsts = np.cumsum(counts) - counts
        told = np.flatnonzero(np.add.reduceat(marks, firsts))
        if not len(told):
            return
        owner = (mix(keys[told].view(np.uint64)) % np.uint64(n_owners)).astype(np.int64)
        told = told[np.argsort(owner, kind="stable")]
        owners, cuts = np.unique(np.sort(owner), return_index=True)
        widths = -(-counts[told].astype(np.int64) // 8)
        padded = np.zeros(8 * int(widths.sum()), bool)
        padded[ragged(8 * (np.cumsum(widths) - widths), counts[told])] = marks[ragged(firsts[told], counts[told])]
        cuts, ends = np.append(cuts, len(told)), np.concatenate([[0], np.cumsum(widths)])
        yield pa.RecordBatch.from_arrays([
            pa.array(owners, pa.int32()), pa.array(np.full(len(owners), part), pa.int32()), pack(keys[told], cuts), pack(widths.astype(np.int32), cuts),
            pack(np.packbits(padded), ends[cuts])], names=["owner", "part", "keys", "widths", "bits"])

    def gather(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, widths = packed(table.column("keys"), np.int64), packed(table.column("widths"), np.int32).astype(np.int64)
        parts = np.repeat(table.column("part").to_numpy(), [len(k) // 8 for k in table.column("keys").to_pylist()]).astype(np.int32)
        bits, firsts = packed(table.column("bits"), np.uint8), np.cumsum(widths) - widths
        order = np.lexsort((parts, keys))
        new = np.ones(len(order), bool)  # repeated rows get the same answer twice
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(parts[order]) != 0)
        order = order[new]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        for i in range(0, len(starts), 5000):
            cuts = np.append(starts, len(order))[i:i + 5001]
            own = order[cuts[0]:cuts[-1]]
            ends = np.concatenate([[0], np.cumsum(widths[own])])
            yield pa.RecordBatch.from_arrays([pa.array(keys[order[cuts[:-1]]]), pack(parts[own], cuts - cuts[0]),
                                              pack(bits[ragged(firsts[own], widths[own])], ends[cuts - cuts[0]])], names=["key", "parts", "bits"])

    marked = map_groups(segments, ["part"], sort, "owner int, part int, keys binary, widths binary, bits binary", n_tasks)
    return map_groups(marked, ["owner"], gather, MASKS, n_owners)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", n_buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining UTF-8 bytes, of every document.

    A byte goes if it lies in a string of ``WIDTH`` bytes that also begins in a
    document with a smaller id; strings are judged on the texts as given.
    Spans are the longest runs of removed bytes. Null texts are empty; a null id
    counts as larger than any other; rows with equal ids don't affect each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(doc_id, text).alias("key"), F.coalesce(F.col(doc_id).cast("bigint"), F.lit((1 << 63) - 1)).alias("rank"),
                       F.coalesce(text, F.lit("")).alias("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    n_owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_owners, total // TASK_BYTES + 1)
    n_parts = n_buckets * n_tasks

    def columns(piece: pa.RecordBatch, *which: int) -> list[np.ndarray]:
        return [piece.column(i).to_numpy() for i in which]

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in blocks(batches, 2):
            block = TextBlock.of(texts)
            yield Entries(block, picked(block), SAMPLE, 0, n_tasks, n_tasks).rows(*columns(piece, 0, 1))

    def open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in blocks(batches, 2):
            block = TextBlock.of(texts)
            told = list(zip(range(len(block)), piece.column(3).to_pylist(), piece.column(4).to_pylist()))
            shared = Entries(block, picked(block), SAMPLE, 0, n_tasks, n_tasks).marked(told)
            yield pa.RecordBatch.from_arrays([*piece.columns[:3], listed(block, undecided(block, shared))], names=["key", "rank", "text", "runs"])

    def bucket(number: int) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece, texts in blocks(batches, 2):
                block = TextBlock.of(texts)
                own = Entries(block, unlisted(block, piece.column(3)), WIDTH, number * n_tasks, (number + 1) * n_tasks, n_parts)
                yield own.rows(*columns(piece, 0, 1), twice=True)
        return run

    ranks = stored(answers(rows.mapInArrow(samples, SEGMENTS), shared_by_several, n_tasks, n_owners), "cover_ranks")
    ranked = rows.join(ranks, "key").select("key", "rank", "text", "parts", "bits")
    open_docs = stored(ranked.mapInArrow(open_runs, "key bigint, rank bigint, text string, runs binary").filter(F.length("runs") > 0), "open_suffixes")
    found = [stored(answers(open_docs.mapInArrow(bucket(b), SEGMENTS), held_before, n_tasks, n_owners), "suffix_bucket") for b in range(n_buckets)]
    hits = reduce(DataFrame.unionByName, found).groupBy("key").agg(F.collect_list(F.struct("parts", "bits")).alias("hits"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in blocks(batches, 1):
            block = TextBlock.of(texts)
            removed = np.zeros(len(block.data), bool)
            told = [(i, h["parts"], h["bits"]) for i, hits in enumerate(piece.column(3).to_pylist()) for h in hits or []]
            if told:
                suffixes = Entries(block, unlisted(block, piece.column(2)), WIDTH, 0, n_parts, n_parts)
                removed = covered(suffixes.marked(told), WIDTH, len(removed))
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edges = block.offsets[:-1][np.diff(block.offsets) > 0]
            begins[edges] = removed[edges]
            kept = np.concatenate([[0], np.cumsum(~removed)])[block.offsets]
            yield pa.RecordBatch.from_arrays([
                piece.column(0), pa.array(np.diff(block.offsets), pa.int64()), pa.array(block.sums(removed), pa.int64()),
                pa.array(block.sums(begins), pa.int64()), pack(block.data[~removed], kept)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(doc_id, text).alias("key"))
    runs = open_docs.select("key", "runs").dropDuplicates(["key"])  # repeated rows have one key
    judged = named.join(runs.join(hits, "key"), "key", "left").select("doc_id", "text", "runs", "hits")
    id_type = T.StructType([named.schema["doc_id"]])
    return judged.mapInArrow(cut, T.StructType([*id_type, *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                                                T.StructField("kept", T.BinaryType())]))
