"""N-gram Jaccard join by vertical partitioning.

Every document is a set of word n-grams. One global order of the n-grams is cut
into fragments, and each fragment is counted on its own:

1. A fragment finds the n-grams that several sets share and how often each
   occurs. The sum of these partial counts bounds a set's overlap with any
   other one, so a set that shares less than the threshold is done.
2. Of the remaining sets, those that can be similar have one of their rarest
   n-grams in common. These links form candidate groups.
3. Within a group, overlaps are counted fragment by fragment and summed for
   each pair. A set that is linked already is not counted again, so a group of
   many near copies costs little more than its size. Large groups are dealt out
   as pairs of blocks.

Texts with equal sets are one set from the start. Only n-gram hashes (64 bits)
are shuffled, packed in arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forcelab.llm.grouped import from48, low48, map_groups, pack, packed
from forcelab.llm.stages import stored
from forcelab.llm.text_arrays import SPACED_WORD, TextBlock, add_columns, blocks, mix, window_hashes
from forcelab.llm.wordwise import ragged
from forcelab.operators.stacks import connected_labels

WORDS = 5
#: Two sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: N-grams that one fragment holds, and those of one block of a candidate group.
FRAGMENT_GRAMS = 3_000_000
BLOCK_GRAMS = 3_000_000
#: Parts in which the overlaps within a group are counted.
GROUP_FRAGMENTS = 4

SET_FIELDS = [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType())]


def gram_sets(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in a row, where each text's begin, and a key that is equal for equal sets.

    A text with fewer words than ``width`` has all of them as its only n-gram; one without words has none.
    """
    words = TextBlock.of(texts).lower().runs(SPACED_WORD)
    hashes, docs, counts = words.hashes(), words.docs, words.counts
    grams, at = window_hashes(hashes, words.first, width)
    owners = docs[at]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for size in np.unique(counts[short]):
        few = short[counts[short] == size]
        rows = hashes[words.first[few][:, None] + np.arange(size)]
        alone, _ = window_hashes(rows.ravel(), np.arange(len(few) + 1) * size, int(size))
        grams, owners = np.concatenate([grams, alone + np.uint64(size)]), np.concatenate([owners, few])
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    grams, owners = grams[new], owners[new]
    first = np.searchsorted(owners, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))])[first]
    return grams, first, mix(np.diff(sums) + np.diff(first).astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles``, the size of the set, and ``set_key``, equal for equal sets."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        _, first, keys = gram_sets(texts)
        return [pa.array(np.diff(first), pa.int64()), pa.array(keys)]

    return add_columns(docs, text, SET_FIELDS, compute)


SEGMENTS = "fragment int, keys binary, sizes binary, counts binary, grams binary"


def segments(docs: DataFrame, n_fragments: int) -> DataFrame:
    """Each block of sets cut at the fragments' bounds: one row per block and fragment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, 0):
            grams, first, keys = gram_sets(texts)
            _, one = np.unique(keys, return_index=True)
            one = one[np.diff(first)[one] > 0]
            sizes = np.diff(first)[one]
            grams = grams[ragged(first[one], sizes)]
            owners = np.repeat(np.arange(len(one)), sizes)
            part = ((grams >> np.uint64(32)) * np.uint64(n_fragments) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part * len(one) + owners, kind="stable")
            part, owners, grams = part[order], owners[order], grams[order]
            starts = np.flatnonzero(np.diff(part * len(one) + owners, prepend=-1))
            fragments, cuts = np.unique(part[starts], return_index=True)
            cuts = np.append(cuts, len(starts))
            ends = np.append(starts, len(grams))
            yield pa.RecordBatch.from_arrays([
                pa.array(fragments, pa.int32()), pack(keys[one][owners[starts]], cuts), pack(sizes[owners[starts]].astype(np.int32), cuts),
                pack(np.diff(ends).astype(np.int32), cuts), pack(low48(grams), ends[cuts])], names=["fragment", "keys", "sizes", "counts", "grams"])

    return docs.mapInArrow(run, SEGMENTS)


def shared_grams(segment_rows: DataFrame, n_fragments: int, n_owners: int) -> DataFrame:
    """Per fragment, the n-grams that several sets hold, sent to the part that owns each set."""
    def count(table: pa.Table) -> Iterator[pa.RecordBatch]:
        fragment = table.column("fragment")[0].as_py()
        counts = packed(table.column("counts"), np.int32)
        keys, sizes = (np.repeat(packed(table.column(c), t), counts) for c, t in (("keys", np.int64), ("sizes", np.int32)))
        grams = from48(packed(table.column("grams"), np.uint8))
        order = np.lexsort((keys, grams))
        keys, sizes, grams = keys[order], sizes[order], grams[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
        keys, sizes, grams = keys[new], sizes[new], grams[new]
        starts = np.flatnonzero(np.diff(grams, prepend=grams[:1] + np.uint64(1)))
        times = np.repeat(np.diff(np.append(starts, len(grams))), np.diff(np.append(starts, len(grams))))
        many = times > 1
        keys, sizes, grams, times = keys[many], sizes[many], grams[many], times[many]
        if not len(keys):
            return
        owner = (mix(keys.view(np.uint64)) % np.uint64(n_owners)).astype(np.int64)
        order = np.lexsort((keys, owner))
        owner, keys, sizes, grams, times = (a[order] for a in (owner, keys, sizes, grams, times))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        owners, cuts = np.unique(owner[starts], return_index=True)
        cuts, ends = np.append(cuts, len(starts)), np.append(starts, len(keys))
        yield pa.RecordBatch.from_arrays([
            pa.array(owners, pa.int32()), pa.array(np.full(len(owners), fragment), pa.int32()), pack(keys[starts], cuts), pack(sizes[starts], cuts),
            pack(np.diff(ends).astype(np.int32), cuts), pack(low48(grams), ends[cuts]), pack((8 * np.log2(times)).astype(np.uint8), ends[cuts])],
            names=["owner", "fragment", "keys", "sizes", "counts", "grams", "ranks"])

    return map_groups(segment_rows, ["fragment"], count, "owner int, " + SEGMENTS + ", ranks binary", n_fragments)


def candidates(shared: DataFrame, percent: int, n_owners: int) -> DataFrame:
    """Sets that share enough n-grams: ``set_key``, ``size``, shared ``grams`` and their ``rarest``.

    A set may miss ``size - needed`` n-grams of a similar one. Of one n-gram
    more, taken from the rarest on, similar sets have at least one in common.
    """
    def gather(table: pa.Table) -> Iterator[pa.RecordBatch]:
        counts = packed(table.column("counts"), np.int32)
        rows = np.array([len(c) // 4 for c in table.column("counts").to_pylist()])
        fragments = np.repeat(np.repeat(table.column("fragment").to_numpy(), rows), counts).astype(np.uint64)
        keys, sizes = (np.repeat(packed(table.column(c), t), counts) for c, t in (("keys", np.int64), ("sizes", np.int32)))
        grams = mix(from48(packed(table.column("grams"), np.uint8)) ^ (fragments << np.uint64(48)) ^ (fragments >> np.uint64(16)))
        order = np.lexsort((grams, packed(table.column("ranks"), np.uint8), keys))
        keys, sizes, grams = keys[order], sizes[order].astype(np.int64), grams[order].view(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        shares = np.diff(np.append(starts, len(keys)))
        sizes, needed = sizes[starts], -(-percent * sizes[starts] // 100)
        for i in range(0, len(starts), 2000):
            own = np.arange(i, min(i + 2000, len(starts)))
            own = own[shares[own] >= needed[own]]
            at = ragged(starts[own], shares[own])
            rare = shares[own] - needed[own] + 1
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[starts[own]]), pa.array(sizes[own]), pack(grams[at], np.concatenate([[0], np.cumsum(shares[own])])),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()), pa.array(grams[ragged(starts[own], rare)]))],
                names=["set_key", "size", "grams", "rarest"])

    return map_groups(shared, ["owner"], gather, "set_key bigint, size bigint, grams binary, rarest array<bigint>", n_owners)


def components(edges: DataFrame) -> DataFrame:
    """``(a, label)``: equal labels for all nodes that the edges ``(a, b)`` connect."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.select(F.lit(0).alias("model_id"), "a", "b")
    nodes = both.select("model_id", F.col("a").alias("node")).distinct()
    return connected_labels(nodes, both).select(F.col("node").alias("a"), "label")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``(a, label)``: sets that may be similar, directly or through others, have equal labels."""
    rare = sets.select("set_key", F.explode("rarest").alias("gram"))
    hubs = rare.groupBy("gram").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last")).filter("last > hub").select("gram", "hub")
    return components(rare.join(hubs, "gram").filter("set_key > hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct())


class Overlaps:
    """The n-grams of some sets by fragment, to count how many a set shares with each set that is still open."""

    def __init__(self, owners: np.ndarray, grams: np.ndarray, n: int):
        self.n, self.fragments = n, []
        _, codes = np.unique(grams, return_inverse=True)
        cuts = np.linspace(0, codes.max(initial=0) + 1, GROUP_FRAGMENTS + 1).astype(np.int64)
        for low, high in zip(cuts[:-1], cuts[1:]):
            inside = (codes >= low) & (codes < high)
            own, code = owners[inside], codes[inside] - low
            mine = np.searchsorted(own, np.arange(n + 1))
            order = np.argsort(code, kind="stable")
            self.fragments.append([code, mine, own[order], np.searchsorted(code[order], np.arange(high - low + 1))])

    def keep(self, open_sets: np.ndarray) -> None:
        """Forget all sets but the open ones as partners."""
        for fragment in self.fragments:
            _, _, holders, first = fragment
            kept = open_sets[holders]
            fragment[2], fragment[3] = holders[kept], np.concatenate([[0], np.cumsum(kept)])[first]

    def of(self, one: int) -> np.ndarray:
        total = np.zeros(self.n, np.int64)
        for code, mine, holders, first in self.fragments:
            own = code[mine[one]:mine[one + 1]]
            total += np.bincount(holders[ragged(first[own], first[own + 1] - first[own])], minlength=self.n)
        return total


def connect(sizes: np.ndarray, owners: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it is connected with by links."""
    n = len(sizes)
    overlaps, roots, is_open, kept = Overlaps(owners, grams, n), np.arange(n), np.ones(n, bool), n
    for root in range(n):
        if not is_open[root]:
            continue
        is_open[root] = False
        waiting = [root]
        while waiting:
            one = waiting.pop()
            if 2 * is_open.sum() < kept:
                overlaps.keep(is_open)
                kept = int(is_open.sum())
            if not kept:
                break
            shared = overlaps.of(one)
            found = np.flatnonzero(is_open & (shared > 0) & (100 * shared >= percent * (sizes[one] + sizes - shared)))
            roots[found], is_open[found] = root, False
            waiting += found.tolist()
    return roots


def links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: enough of the links between similar sets to connect all that belong together."""
    sized = sets.join(groups.withColumnRenamed("a", "set_key"), "set_key").select(
        F.col("label").alias("group"), "set_key", "size", "grams", (F.length("grams") / 8).alias("n"))
    parts = sized.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).cast("int").alias("parts"))
    block = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    pairs = sized.join(parts, "group").withColumn("one", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.select("group", F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high"), "set_key", "size", "grams")

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, sizes = table.column("set_key").to_numpy(), table.column("size").to_numpy()
        counts = np.array([len(g) // 8 for g in table.column("grams").to_pylist()])
        roots = connect(sizes, np.repeat(np.arange(len(keys)), counts), packed(table.column("grams"), np.int64), percent)
        linked = roots != np.arange(len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[roots[linked]])], names=["a", "b"])

    return map_groups(pairs, ["group", "low", "high"], compare, "a bigint, b bigint")


def group_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a document reaches by links
    between similar documents, itself included. Null and empty texts have no
    n-grams and are linked with nothing. Repeated rows and texts are one group.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = stored(document_sets(rows).select("doc_id", "n_shingles", "set_key"), "sets")
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_fragments = max(n_tasks, total // FRAGMENT_GRAMS + 1)
    shared = shared_grams(segments(rows.select("text"), n_fragments), n_fragments, n_tasks)
    similar = stored(candidates(shared, percent, n_tasks), "candidate_sets")
    linked = stored(links(similar, candidate_groups(similar), percent), "similar_sets")
    labels = components(linked).select(F.col("a").alias("set_key"), "label")

    grouped = sets.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set_key")).alias("group"))
    firsts = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    return grouped.join(firsts.filter("n > 1"), "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """The documents without those that are connected with one of a smaller id, with their own columns.

    A repeated row stays once. Documents without an id all stay, as no id is smaller.
    """
    dropped = group_similar(docs, text, doc_id, percent).filter("component_id < doc_id").select("doc_id").distinct()
    apart = docs.select(F.struct("*").alias("own"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    copies = Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))
    kept = apart.join(dropped, "doc_id", "left_anti").withColumn("copy", F.row_number().over(copies))
    return kept.filter("copy = 1 or doc_id is null").select("own.*")
