"""Benchmark decontamination with suffix arrays over the training documents.

Each task builds suffix arrays over its documents, a few megabytes (a *shard*)
at a time, and binary-searches every suffix of every benchmark item in them.
A hit gives the longest verbatim match from that place on and its location.
Documents are neither shuffled nor joined: every shard sees the whole
benchmark, ``ITEMS_BYTES`` of it in each pass over them.

Words are runs of letters and digits, ASCII letters in lower case. A match
needs ``WINDOW`` consecutive words of an item, or all words of a shorter item.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forcelab.llm.stages import stored
from forcelab.llm.text_arrays import TextBlock, add_columns

WINDOW = 13
#: A document is contaminated when matches cover at least one word in so many.
MAX_CLEAN_RATIO = 20
#: Benchmark text that one pass over the documents searches for; each task holds it in memory.
ITEMS_BYTES = 16 << 20

BENCHMARK_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

MATCH = T.StructType([T.StructField("start", T.LongType()), T.StructField("words", T.LongType()),
                      T.StructField("item", T.StringType())])
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))]


class Searcher:
    """The suffixes of some benchmark items, ready to be looked up in suffix arrays."""

    def __init__(self, ids: list, texts: list[str | None], window: int):
        words = TextBlock.of(pa.array([t or "" for t in texts], pa.large_string())).lower().runs(BENCHMARK_WORD)
        hashes = words.hashes()
        self.ids, self.window, self.first = ids, window, words.first
        self.vocabulary = np.unique(hashes)
        ranks = np.searchsorted(self.vocabulary, hashes) + 1
        starts = np.arange(len(hashes))
        ends = np.repeat(words.first[1:], words.counts)
        begins = np.repeat(words.first[:-1], words.counts)
        wanted = (starts + window <= ends) | (starts == begins)
        self.starts, self.items = starts[wanted], words.docs[wanted]
        self.widths = np.minimum(window, ends[wanted] - self.starts)
        self.shortest = int(self.widths.min()) if len(self.widths) else 0
        keys = self.keys(ranks, self.starts, ends[wanted])
        self.low, self.high = keys.copy(), keys
        short = np.arange(window)[None, :] >= self.widths[:, None]
        self.high[short] = 0xFFFFFFFF

    def keys(self, ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The first words of each suffix as ranks; 0 after the end of its text."""
        at = starts[:, None] + np.arange(self.window)[None, :]
        return np.where(at < ends[:, None], ranks[np.minimum(at, len(ranks) - 1)], 0).astype(">u4")

    def sortable(self, keys: np.ndarray) -> np.ndarray:
        """Keys as byte strings, which sort like their words."""
        return np.ascontiguousarray(keys).view(f"S{4 * self.window}").ravel()

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word counts per text; document, first word, number of words and item of each longest match."""
        words = TextBlock.of(texts).lower().runs(BENCHMARK_WORD)
        nothing = np.zeros(0, np.int64)
        if not self.shortest or not len(words.starts):
            return words.counts, nothing, nothing, nothing, nothing
        hashes = words.hashes()
        found = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ranks = np.where(self.vocabulary[found] == hashes, found + 1, 0)

        # A suffix that begins with fewer known words than the shortest window can't match, so the array leaves it out.
        ends = np.repeat(words.first[1:], words.counts)
        stops = np.append(np.flatnonzero(ranks == 0), len(ranks))
        known = np.minimum(stops[np.searchsorted(stops, np.arange(len(ranks)))], ends) - np.arange(len(ranks))
        suffixes = np.flatnonzero(known >= self.shortest)
        keys = self.sortable(self.keys(ranks, suffixes, ends[suffixes]))
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        lows = np.searchsorted(keys, self.sortable(self.low), "left")
        highs = np.searchsorted(keys, self.sortable(self.high), "right")

        # From an item's last suffix to its first: a match that the next suffix continues grows by one word.
        reach = np.zeros(len(ranks) + 1, np.int64)
        touched, previous, out = nothing, -2, []
        for k in np.flatnonzero(highs > lows)[::-1]:
            places = suffixes[lows[k]:highs[k]]
            follows = previous == self.starts[k] + 1 and self.items[k] == last_item
            lengths = np.maximum(reach[places + 1] + 1, self.widths[k]) if follows else np.full(len(places), self.widths[k])
            reach[touched] = 0
            reach[places] = lengths
            touched, previous, last_item = places, self.starts[k], self.items[k]
            out.append((places, lengths, np.full(len(places), self.items[k])))
        if not out:
            return words.counts, nothing, nothing, nothing, nothing
        places, lengths, items = map(np.concatenate, zip(*out))
        docs = words.docs[places]

        # Keep the longest match of each run: one that doesn't continue a match begun a word earlier in the same item.
        order = np.lexsort((places, places + lengths, items))
        places, lengths, items, docs = places[order], lengths[order], items[order], docs[order]
        new = np.ones(len(places), bool)
        new[1:] = (items[1:] != items[:-1]) | ((places + lengths)[1:] != (places + lengths)[:-1])
        places, lengths, items, docs = places[new], lengths[new], items[new], docs[new]
        order = np.lexsort((places, docs))
        return words.counts, docs[order], (places - words.first[docs])[order], lengths[order], items[order]

    def columns(self, texts: pa.Array) -> list[pa.Array]:
        counts, docs, starts, lengths, items = self.matches(texts)
        offsets = np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32)
        names = pa.array([None if i is None else str(i) for i in self.ids], pa.string()).take(pa.array(items, pa.int64()))
        structs = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), names],
                                             fields=[pa.field(f.name, t) for f, t in zip(MATCH, (pa.int64(), pa.int64(), pa.string()))])
        return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), structs)]


def words_hit(matches: Column) -> Column:
    """Number of words that lie in any match."""
    def add(done: Column, match: Column) -> Column:
        stop = match.start + match.words
        return F.struct((done.hit + F.greatest(F.lit(0), stop - F.greatest(match.start, done.end))).alias("hit"),
                        F.greatest(done.end, stop).alias("end"))

    nothing = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(F.array_sort(matches), nothing, add, lambda done: done.hit)


def find_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                 window: int = WINDOW, items_bytes: int = ITEMS_BYTES) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: first word, length in words and item of each longest verbatim match.

    Null and empty texts, of documents or items, have no words and match
    nothing. Repeated documents are searched alike; repeated items give
    repeated matches. Items without an id match with a null ``item``.
    """
    sized = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"), F.coalesce(F.octet_length(item_text), F.lit(0)).alias("size"))
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n = max(1, -(-2 * total // items_bytes))
    found, earlier = docs, None
    for k in range(n):
        rows = sized.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).select("id", "text").collect()
        if k:  # each pass reads the documents with the matches so far
            earlier = f"matches_{uuid.uuid4().hex}"
            found = stored(found.withColumnRenamed("matches", earlier), "benchmark_matches")
        found = add_columns(found, text, FIELDS, Searcher([r.id for r in rows], [r.text for r in rows], window).columns)
        if k:
            found = found.withColumn("matches", F.concat(earlier, "matches")).drop(earlier)
    return found


def mark_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` with their matches and ``contaminated``: matches cover a twentieth of the words or more."""
    matches = F.col("matches")
    matched = F.array_sort(F.array_distinct(F.array_compact(matches.item)))
    return find_matches(docs, items, **options).withColumns({
        "n_hit": words_hit(matches), "n_items": F.size(matched).cast("bigint"), "items_sha256": F.sha2(F.concat_ws(",", matched), 256),
        "longest_match": F.coalesce(F.array_max(matches.words), F.lit(0).cast("bigint")),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (MAX_CLEAN_RATIO * F.col("n_hit") >= F.col("n_words")))


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that aren't contaminated, with all their own columns as they were."""
    apart = docs.select(F.struct("*").alias("own"), F.col(text).alias("text"))
    return mark_contaminated(apart, items, **options).filter(~F.col("contaminated")).select("own.*")
