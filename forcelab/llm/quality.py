"""Line-first cleaning: judge every line, drop the failing ones, then reject texts that lost too much.

A line fails when

* punctuation: no sentence ends in it, though its script has marks for that, or a third of its words or more end in repeated marks such as
  ``!!`` or ``###``;
* navigation: it strings entries together with separators such as ``|`` or ``»``;
* boilerplate: a fifth of it or more are phrases of page furniture, such as a cookie or copyright notice.

Beside the line rules, a text needs ten words, and at most a fifth of its words
may lie in passages of five words that occur twice or more in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from forcelab.llm.text_arrays import SPACED_WORD, TextBlock, add_columns, byte_set, covered, mix, window_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A text is rejected when its failing lines hold more than this share of its word bytes.
MAX_LOST_SHARE = 0.5

#: The end of a sentence, closing quotes and brackets included; 。 and its like need no space after them.
SENTENCE_END = r"[.!?…:;।॥؟۔։።\"')\]”’»][\"')\]”’»]*(\s|$)|[。！？]"
#: Thai, Lao, Burmese, Khmer and Tibetan do without such marks.
UNMARKED_SCRIPT = r"[\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}]"
#: Share of a line from which on phrases of page furniture make it fail.
FURNITURE_SHARE = 0.2
#: Entries of a menu are strung together with these.
SEPARATORS = ("|", "»", "·", "•", ">")
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "privacy policy", "terms of use", "terms of service", "cookie policy",
    "we use cookies", "accept cookies", "enable javascript", "subscribe to our newsletter", "click here to",
)
SYMBOLS = byte_set("#*$%&|<>")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIELDS = [T.StructField(name, T.LongType()) for name in COUNTS] + [
    T.StructField("base_failed", T.BooleanType()), T.StructField("lost_share", T.DoubleType()),
    T.StructField("kept", T.BooleanType()), T.StructField("clean_text", T.StringType())]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_twice[order[1:][same]] = any_twice[order[:-1][same]] = True
    return any_twice, later


def _in_text(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes in the same text."""
    return mix(hashes + mix(docs.astype(np.uint64) + np.uint64(1)))


def _failing(texts: pa.Array, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which lines fail a rule. ``words``: the number of words of each line."""
    bare = pc.utf8_trim_whitespace(texts)
    proper = pc.match_substring_regex(bare, f"{SENTENCE_END}|{UNMARKED_SCRIPT}").to_numpy(zero_copy_only=False)
    littered = pc.count_substring_regex(bare, r"[!?#*$%&]{2,}(\s|$)").to_numpy(zero_copy_only=False)
    separators = sum(pc.count_substring(bare, f" {mark}").to_numpy(zero_copy_only=False) for mark in SEPARATORS)
    furniture = pc.match_substring_regex(bare, "|".join(BOILERPLATE), ignore_case=True).to_numpy(zero_copy_only=False)
    named = bare.filter(pa.array(furniture))
    left = pc.binary_length(pc.replace_substring_regex(named, f"(?i){'|'.join(BOILERPLATE)}", "")).to_numpy(zero_copy_only=False)
    furniture[furniture] = left <= (1 - FURNITURE_SHARE) * pc.binary_length(named).to_numpy(zero_copy_only=False)
    navigation = (separators >= 2) & (4 * separators >= words)
    return ~proper | (3 * littered >= np.maximum(words, 1)) | navigation | furniture


def judge(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``FIELDS`` for a block of whole texts."""
    block = TextBlock.of(texts)
    words, lines = block.runs(SPACED_WORD), block.lines()
    in_word, lead = SPACED_WORD[block.data], (block.data & 0xC0) != 0x80
    n_words, docs = words.counts, words.docs

    line_words = np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(block.data))))
    full = np.flatnonzero(line_words)
    _, later = _repeated(_in_text(lines.hashes()[full], lines.docs[full]))
    duplicate = np.zeros(len(lines.starts), bool)
    duplicate[full[later]] = True

    windows, at = window_hashes(words.hashes(), words.first, 5)
    twice, _ = _repeated(_in_text(windows, docs[at]))
    repeated = covered(at[twice], 5, len(docs))

    raw = pa.LargeStringArray.from_buffers(
        len(lines.starts), pa.py_buffer(np.append(lines.starts, len(block.data)).astype(np.int64)), pa.py_buffer(block.data))
    failing = np.zeros(len(lines.starts), bool)
    failing[full] = _failing(raw.take(pa.array(full)), lines.ends[full], line_words[full])
    size = np.diff(np.concatenate([[0], np.cumsum(in_word)])[np.stack([lines.starts, lines.ends])], axis=0)[0]
    lost, whole = lines.total(size * failing), lines.total(size)
    share = lost / np.maximum(whole, 1)

    counts = [n_words, block.sums(in_word & lead), block.sums(SYMBOLS[block.data]), lines.total(duplicate), words.total(repeated)]
    failed = (n_words < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * n_words)
    dropped = lines.total(failing)
    cleaned = texts.to_pylist() if dropped.any() else texts
    for i in np.flatnonzero(dropped):
        passed = ~failing[lines.first[i]:lines.first[i + 1]]
        cleaned[i] = "\n".join(line for line, ok in zip(cleaned[i].split("\n"), passed) if ok)
    return [*(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(share),
            pa.array(~failed & (share <= MAX_LOST_SHARE)), pa.array(cleaned, pa.string()) if dropped.any() else texts]


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts, the verdict ``kept`` and ``clean_text`` (the text without its failing lines).

    A null or empty text has no words and fails. Repeated rows are judged
    alike; columns of the same names are replaced; an empty table stays empty.
    """
    return add_columns(docs, text, FIELDS, judge)
