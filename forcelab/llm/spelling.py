"""Spelling variants: words that differ by one character, grouped under the commonest spelling.

Comparing all words with one another is out of reach, and so are the full
one-edit neighbourhoods of words over an alphabet of thousands of letters.
Letters are therefore first hashed to ``SYMBOLS`` symbols. Over so small an
alphabet the neighbourhood of a reduced word is short: itself, each deletion and
each replacement. Joining it with the reduced vocabulary gives all pairs that may
be one edit apart, and the original strings decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forcelab.llm.stages import stored
from forcelab.llm.text_arrays import LOWER, TextBlock, blocks, byte_set, column_index, mix
from forcelab.llm.wordwise import ragged

SYMBOLS = 8
#: Longer words are looked up again for the last comparison instead of going along with each of their neighbours.
CARRIED_CHARS = 64
#: Characters of words of one length that are worked on at once.
CELLS = 1 << 18

_LETTER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
#: First byte of the characters U+00C0 to U+00FF in UTF-8.
_LATIN1 = 0xC3
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def document_words(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The distinct words of every document and how often each occurs in it: ``doc_id``, ``word``, ``times``.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    only A-Z in lower case. Large documents may list a word in several rows.
    A null text has no words.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in blocks(batches, 1):
            block = TextBlock.of(texts)
            member = _LETTER[block.data] | (block.data == _LATIN1)
            member[1:] |= block.data[:-1] == _LATIN1
            words = TextBlock(LOWER[block.data], block.offsets).marked(member)
            keys = mix(words.hashes() + mix(words.docs.astype(np.uint64) + np.uint64(1)))
            _, at, times = np.unique(keys, return_index=True, return_counts=True)
            lengths = words.ends[at] - words.starts[at]
            letters = words.block.data[ragged(words.starts[at], lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            found = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(words.docs[at])), found, pa.array(times, pa.int64())],
                                             names=["doc_id", "word", "times"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, word string, times bigint")


def vocabulary(words: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words that are long and common enough."""
    counts = words.filter(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("times").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def neighbourhood(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of the reduced words one edit away: index of the word, key, and whether it is the word's own key.

    Being near is mutual, so a pair is met from one side only: by deletions from
    the longer word, and by replacements from the word with the smaller symbol.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(lengths[lengths > 0]).tolist():
        alike = np.flatnonzero(lengths == size)
        step = max(1, CELLS // size)
        for at in (alike[i:i + step] for i in range(0, len(alike), step)):
            letters = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, size)
            symbols = mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
            powers = np.full(size, _BASE, np.uint64)
            powers[0] = 1
            powers = np.cumprod(powers)
            terms = symbols * powers
            upto = np.cumsum(terms, axis=1)
            own = upto[:, -1]
            yield at, own, np.ones(len(at), bool)
            # Deleting any letter of a run of equal symbols gives the same word.
            fresh = np.ones(symbols.shape, bool)
            fresh[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
            shorter = upto - terms + (own[:, None] - upto) * _INVERSE
            yield np.repeat(at, fresh.sum(axis=1)), shorter[fresh], np.zeros(int(fresh.sum()), bool)
            for symbol in range(2, SYMBOLS + 1):
                smaller = symbols < symbol
                replaced = own[:, None] + (np.uint64(symbol) - symbols) * powers
                yield np.repeat(at, smaller.sum(axis=1)), replaced[smaller], np.zeros(int(smaller.sum()), bool)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words with exactly one inserted, deleted or replaced character, each once.

    ``words``: a stored table of distinct words with ``word`` and ``n``. Returns
    ``a``, ``a_n``, ``b`` and ``b_n``.
    """
    numbered = words.select("word", "n", F.xxhash64("word").alias("id"))
    word, n, code = (column_index(numbered, c) for c in ("word", "n", "id"))
    schema = "key bigint, own boolean, id bigint, n bigint, word string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(word).to_pylist()
            carried = pa.array([t if len(t) <= CARRIED_CHARS else None for t in texts], pa.string())
            for at, keys, own in neighbourhood(texts):
                rows = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(own), batch.column(code).take(rows), batch.column(n).take(rows), carried.take(rows)],
                    names=["key", "own", "id", "n", "word"])

    keys = numbered.mapInArrow(run, schema)
    side = lambda name, frame: frame.select("key", *(F.col(c).alias(f"{name}_{c}") for c in ("own", "id", "n", "word")))
    met = side("a", keys).join(side("b", keys.filter("own")), "key").filter(
        # Words with equal reduced forms meet from both sides.
        "not a_own or a_id < b_id")
    # Written first, so that Spark knows its size: as a rule it is empty or small enough to send to all tasks.
    texts = stored(numbered.filter(F.char_length("word") > CARRIED_CHARS).select("id", F.col("word").alias("text")), "long_words")
    for side_name in "ab":
        found = texts.select(F.col("id").alias(f"{side_name}_id"), "text")
        met = met.join(found, f"{side_name}_id", "left").withColumn(f"{side_name}_word", F.coalesce(f"{side_name}_word", "text")).drop("text")
    # The distance is -1 where it exceeds the limit.
    return met.filter(F.levenshtein("a_word", "b_word", 1) == 1).select(
        F.col("a_word").alias("a"), "a_n", F.col("b_word").alias("b"), "b_n")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word reached from each ``word`` by way of ``form``.

    Each round doubles the distance covered. Chains of forms have no circles, as a form is more common than its word.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = stored(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                     F.col("further").isNotNull().alias("moved")), "spelling_roots")
        reached = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, times_commoner: int = 2) -> DataFrame:
    """Each word with its commoner spelling: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words``: distinct words with ``word`` and ``n``, as returned by
    ``vocabulary``; other columns are ignored, null words left out. ``form`` is
    the commonest of the words one edit away (ties: the first in code-point
    order) if it occurs at least ``times_commoner`` times as often, otherwise
    null; ``times_commoner`` must exceed 1. ``root`` is where following the
    forms ends. An empty table gives an empty one.
    """
    if times_commoner <= 1:
        raise ValueError("a form must be commoner than its word")
    known = stored(words.filter("word is not null").select("word", F.col("n").cast(T.LongType()).alias("n")), "vocabulary")
    pairs = near_pairs(known)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    commoner = -F.col("best.less") >= F.col("n") * times_commoner
    judged = stored(known.join(best, "word", "left").select(
        "word", F.when(commoner, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(commoner, -F.col("best.less")).alias("form_n")), "spelling_forms")
    roots = follow(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
