"""The prefix trie of conversations: what conversations share from their first turn on.

Each conversation becomes a path, the digests of its turns in a row. Paths are
dealt out by range, with conversation ids as tie-breakers, so that shards hold
about equally many conversations however many of them are alike. In a sorted
shard, one pass with a stack completes every node whose conversations all lie in
it. The others are exactly the beginnings of the splitters between shards: a
small trie, the skeleton, that is broadcast. For these nodes each shard returns
partial results, which a second step adds up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forcelab.llm.stages import stored

DIGEST = 16
#: Splitters are cut to so many turns; conversations that share more are told apart by the turns after them.
SPLITTER_TURNS = 64
#: Conversations looked at to place each splitter.
SAMPLES = 20
LOWEST = -(1 << 63)
#: Ids of conversations that end at a shared node travel in texts of about this many characters.
CHUNK = 1 << 16
ROWS = 4096

NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("parent_split", pa.int32()), ("split", pa.int32()), ("shard", pa.int32()), ("part", pa.int64()), ("words", pa.int64()), ("ids", pa.string())])
#: A skeleton node also has the names of the nodes from the root to itself.
SKELETON = NODES.append(pa.field("line", pa.list_(pa.int32())))
_SCHEMA = ", ".join(f"{f.name} {({'int64': 'bigint', 'int32': 'int'}).get(str(f.type), 'string')}" for f in NODES)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    most = min(len(a), len(b)) // DIGEST
    if a[:most * DIGEST] == b[:most * DIGEST]:
        return most
    low = 0
    while most - low > 1:
        middle = (low + most) // 2
        low, most = (middle, most) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle)
    return low


@dataclass
class Skeleton:
    """The trie of the splitters. A node is named by the first splitter that begins with it, and its depth."""

    splitters: list[tuple[bytes, int]]
    names: list[list[int]] = field(init=False)
    children: dict[tuple[int, int], int] = field(init=False)

    def __post_init__(self):
        self.names, self.children, before = [], {}, b""
        for i, (path, _) in enumerate(self.splitters):
            shared = shared_turns(before, path) if i else -1
            self.names.append((self.names[-1][:shared + 1] if i else []) + [i] * (len(path) // DIGEST - shared))
            for depth in range(max(shared, 0), len(path) // DIGEST):
                parent = self.names[i][depth], depth
                self.children[parent] = self.children.get(parent, 0) + 1
            before = path

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def along(self, shard: int, path: bytes) -> list[int]:
        """Names of the skeleton nodes at the beginning of a path of this shard, from the root on."""
        best = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                shared = shared_turns(self.splitters[i][0], path)
                best = max(best, self.names[i][:shared + 1], key=len)
        return best


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Per conversation ``conv_id``, ``path`` (digests of role and text, one after the other) and ``words`` of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(F.col("turn"), role.alias("role"), F.md5(F.concat_ws(":", F.char_length(role), role, text)).alias("digest"),
                 F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if members is not None:
        listed = members.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().join(listed, "conv_id", "full")
    return listed.select("conv_id", F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("path"),
                         F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


def choose_splitters(paths: DataFrame, n_shards: int, seed: int = 1) -> Skeleton:
    """Splitters that cut the conversations into ``n_shards`` parts of about the same size, from a bounded sample."""
    share = min(1.0, n_shards * SAMPLES / max(1, paths.count()))
    cut = SPLITTER_TURNS * DIGEST
    sample = paths.sample(share, seed).select(
        F.substring("path", 1, cut).alias("path"), F.when(F.length("path") > cut, LOWEST).otherwise(F.col("conv_id")).alias("conv_id"))
    found = sorted((bytes(r.path), r.conv_id) for r in sample.collect())
    return Skeleton(sorted({found[i * len(found) // n_shards] for i in range(1, n_shards)} if found else ()))


@dataclass(slots=True)
class Node:
    words: int = 0
    split: int | None = None
    conv_id: int = 1 << 63
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    part: int = 0
    ends: object = None
    waiting: list = field(default_factory=list)


def _batches(rows: Iterator[dict], schema: pa.Schema = NODES) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def shard_nodes(rows: Iterator[tuple[int, bytes, int, list[int]]], skeleton: Skeleton) -> Iterator[dict]:
    """Nodes of sorted shards: complete ones, and the parts of skeleton nodes (with ``split``) that each shard has.

    ``rows``: shard, path, conversation and words per turn, in this order.
    """
    open_nodes: list[Node] = []
    shard, path = None, b""

    def part(node: Node, depth: int, last: bool) -> dict:
        ids, node.ends = ",".join(map(str, node.ends or ())), []
        node.part += 1
        row = {"split": node.split, "depth": depth, "shard": shard, "part": node.part, "ids": ids}
        return row | {"conv_id": node.conv_id, "n_convs": node.n_convs, "n_children": node.n_children, "n_leaves": node.n_leaves,
                      "saved_tokens": node.saved, "words": node.words} if last else row

    def close(depth: int) -> Iterator[dict]:
        """End the open nodes from ``depth`` on."""
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            above = open_nodes[-1] if open_nodes else None
            if above:
                above.n_convs += node.n_convs
                above.conv_id = min(above.conv_id, node.conv_id)
            if node.split is not None:
                yield part(node, len(open_nodes), True)
                continue
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.words
            above.n_children, above.n_leaves, above.saved = above.n_children + 1, above.n_leaves + node.n_leaves, above.saved + node.saved
            for row in node.waiting:
                yield row | {"parent_conv_id": node.conv_id}
            row = {"conv_id": node.conv_id, "depth": len(open_nodes), "n_convs": node.n_convs, "n_children": node.n_children, "n_leaves": node.n_leaves,
                   "saved_tokens": node.saved, "ends_sha256": (node.ends or hashlib.sha256()).hexdigest()}
            if above.split is not None:
                yield row | {"parent_split": above.split}
            else:
                above.waiting.append(row)

    for at, new, conv_id, words in rows:
        if at != shard:
            yield from close(0)
            shard, path = at, b""
        if new != path or not open_nodes:
            yield from close(shared_turns(path, new) + 1)
            shared = skeleton.along(shard, new)
            for depth in range(len(open_nodes), len(new) // DIGEST + 1):
                open_nodes.append(Node(words[depth - 1] if depth else 0, shared[depth] if depth < len(shared) else None))
            path = new
        node = open_nodes[-1]
        node.n_convs, node.conv_id = node.n_convs + 1, min(node.conv_id, conv_id)
        if node.split is None:
            if node.ends:
                node.ends.update(b",%d" % conv_id)
            else:
                node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) * 8 >= CHUNK:
                yield part(node, len(open_nodes) - 1, False)
    yield from close(0)


def merge_parts(rows: Iterator[dict], skeleton: Skeleton) -> Iterator[dict]:
    """Skeleton nodes from the parts of all shards, sorted by node, shard and part; without what lies below their skeleton children."""
    key, node, digest = None, None, None

    def finished() -> dict:
        below = node["n_children"] + skeleton.children.get(key, 0)
        line = skeleton.names[key[0]][:key[1] + 1] if skeleton.names else [0]
        return node | {"split": key[0], "depth": key[1], "n_children": below, "n_leaves": node["n_leaves"] + (not below),
                       "saved_tokens": node["saved_tokens"] + (node["n_convs"] - 1) * node["words"], "ends_sha256": digest.hexdigest(), "line": line}

    for row in rows:
        if (row["split"], row["depth"]) != key:
            if key:
                yield finished()
            key, digest, some = (row["split"], row["depth"]), hashlib.sha256(), False
            node = {"conv_id": 1 << 63, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "words": 0}
        if row["ids"]:
            digest.update((("," if some else "") + row["ids"]).encode())
            some = True
        if row["n_convs"] is not None:
            node["conv_id"], node["words"] = min(node["conv_id"], row["conv_id"]), row["words"]
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += row[name]
    if key:
        yield finished()


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, null first, then role and a digest
    of the text, so repeated rows are repeated turns. A null role or text is
    empty; rows without ``conv_id`` are left out. ``members`` may name
    conversations (``conv_id``) that have no turns. No conversations give no rows.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (words of turns that needn't
    be stored or encoded again, over the subtree) and ``ends_sha256`` (the
    conversations that end here, comma-joined in ascending order). A task holds
    16 bytes and a number for each turn of one conversation, never a conversation's texts.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, members), "conversation_paths")
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(choose_splitters(paths, n_shards))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [shared.value.shard(p, c) for c, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), *batch.columns], names=["shard", "conv_id", "path", "words"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(name).to_pylist() for name in ("shard", "path", "conv_id", "words"))))
        yield from _batches(shard_nodes(rows, shared.value))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(merge_parts((row for b in batches for row in b.to_pylist()), shared.value), SKELETON)

    placed = paths.select("conv_id", "path", "words").mapInArrow(place, "shard int, conv_id bigint, path binary, words array<int>")
    sorted_shards = placed.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    nodes = stored(sorted_shards.mapInArrow(build, _SCHEMA), "prefix_nodes")

    parts = nodes.filter("split is not null").repartition("split", "depth").sortWithinPartitions("split", "depth", "shard", "part")
    skeleton = stored(parts.mapInArrow(merge, f"{_SCHEMA}, line array<int>"), "prefix_skeleton")
    subtrees = skeleton.select("n_leaves", "saved_tokens", F.posexplode("line").alias("depth", "split")).groupBy("split", "depth").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = skeleton.filter("depth > 0").select("split", "depth", F.get("line", F.col("depth").cast("int") - 1).alias("parent_split"))
    whole = skeleton.drop("n_leaves", "saved_tokens", "parent_split", "line").join(subtrees, ["split", "depth"]).join(parents, ["split", "depth"], "left")

    own = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = nodes.filter("split is null").select(*own, "parent_split").unionByName(whole.select(*own, "parent_split"))
    upper = skeleton.select(F.col("split").alias("parent_split"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("upper"))
    return below.join(upper, ["parent_split", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper")).select(*own)
