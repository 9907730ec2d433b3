"""Exact tokenisation that encodes every distinct word once.

Texts repeat words far more often than they bring new ones. Where a tokeniser
always cuts before a single space between two other characters, the ids of a
text are the ids of its words in a row. Texts with any other white space
pattern are encoded whole.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_WORDS = 400_000
#: Threads that encode a batch; each keeps buffers of its own.
THREADS = 2
#: Words that are handed to the tokeniser as one text.
JOINED = 256

#: Characters that some regular expression dialect counts as white space.
SPACE = r"[\s\x{85}\x{1C}-\x{1F}\x{180E}\x{200B}\x{FEFF}\pZ]"
#: A space at either end of the text or next to other white space.
UNEVEN = f"^ | $| {SPACE}|{SPACE} "


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs ``start, start + 1, ...`` in a row."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids in a row, and the length of each."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths


class WordwiseEncoder:
    """Encodes blocks of texts to ids, each distinct word once.

    ``token_bytes``: bytes of (normalised) text that each id stands for, and
    ``space_bytes`` those of a space. ``lone_first``: whether a text's first
    word is encoded without a leading space.
    """

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray, space_bytes: int, lone_first: bool, by_word: bool = True,
                 max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        self.tokenizer, self.token_bytes, self.space_bytes = tokenizer, token_bytes, space_bytes
        self.lone_first, self.by_word, self.max_words = lone_first, by_word, max_words
        self.forget()

    def forget(self) -> None:
        self.known, self.used = pa.array([], pa.string()), np.zeros(0, np.int64)
        self.pool, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def forget_rare(self) -> None:
        """Keep the half of the words that most blocks had."""
        kept = np.sort(np.argsort(-self.used, kind="stable")[:self.max_words // 2])
        self.known, self.used = self.known.take(pa.array(kept)), self.used[kept] // 2
        self.pool, self.lengths = self.pool[ragged(self.starts[kept], self.lengths[kept])], self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that are encoded as they are, in a row, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return joined(found)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a space, in a row, and how many each word has."""
        lead = " " if self.lone_first else ""
        sizes = pc.binary_length(pa.array(words, pa.string())).to_numpy().astype(np.int64) + self.space_bytes
        groups = range(0, len(words), JOINED)
        texts = [lead + " ".join(words[i:i + JOINED]) for i in groups]
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            own = np.array(encoded.ids, np.int32)
            ends, reached = np.cumsum(sizes[i:i + JOINED]), np.cumsum(self.token_bytes[own])
            cuts = np.searchsorted(reached, ends)
            if len(own) and cuts[-1] < len(own) and np.array_equal(reached[cuts], ends):
                ids.append(own[:cuts[-1] + 1])
                lengths.append(np.diff(cuts, prepend=-1))
            else:
                for part, found in zip((ids, lengths), WordwiseEncoder.whole(self, [lead + w for w in words[i:i + JOINED]])):
                    part.append(found)
        return np.concatenate(ids), np.concatenate(lengths)

    def learn(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Append ids to the store; returns their slots."""
        slots = np.arange(len(self.starts), len(self.starts) + len(lengths))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths, self.pool = np.concatenate([self.lengths, lengths]), np.concatenate([self.pool, ids])
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (with the end as last entry)."""
        if len(self.known) > self.max_words:
            self.forget_rare()
        uneven = pc.match_substring_regex(texts, UNEVEN) if self.by_word else pa.array(np.ones(len(texts), bool))
        pieces = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        first = pieces.offsets.to_numpy().astype(np.int64)
        coded = pieces.flatten().dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.known)
        new = coded.dictionary.filter(pc.is_null(at))
        found = at.fill_null(-1).to_numpy().astype(np.int64)
        found[found < 0] = self.learn(*self.words(new.to_pylist()))
        self.known, self.used = pa.concat_arrays([self.known, new]), np.concatenate([self.used, np.zeros(len(new), np.int64)])
        self.used[found] += 1
        slots = found[coded.indices.to_numpy()]

        alone = np.ones(len(texts), bool) if self.lone_first else uneven.to_numpy(zero_copy_only=False) | (pc.binary_length(texts).to_numpy() == 0)
        at = np.flatnonzero(alone)
        own = pc.if_else(uneven, texts, pieces.flatten().take(pa.array(first[:-1]))).take(pa.array(at)).to_pylist()
        kept = len(self.starts), len(self.pool)
        slots[first[at]] = self.learn(*self.whole(own))

        lengths = self.lengths[slots]
        ids = self.pool[ragged(self.starts[slots], lengths)]
        self.starts, self.lengths, self.pool = self.starts[:kept[0]], self.lengths[:kept[0]], self.pool[:kept[1]]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[first]
