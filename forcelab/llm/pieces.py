"""SentencePiece models on the ``tokenizers`` library: encoding and decoding of whole texts.

The model file is a protobuf message. Its pieces, scores, normaliser and byte
fallback are read from it and rebuilt as a ``tokenizers`` pipeline, which
encodes batches on several threads. Every word that is encoded for the first
time is also encoded by SentencePiece itself; should the two ever differ,
SentencePiece's ids are taken and counted.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from forcelab.llm.text_arrays import add_columns
from forcelab.llm.wordwise import WordwiseEncoder, joined, ragged

MARKER = "▁"
#: Three libraries hold parts of each block here, so blocks are smaller than elsewhere, and so is the store of words.
BLOCK_BYTES = 1 << 19
MAX_WORDS = 100_000
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

FIELDS = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
          T.StructField("round_trip", T.BooleanType())]


def message(data: bytes) -> dict[int, list]:
    """The fields of a protobuf message by number: integers, or bytes for everything of stated length."""
    fields, at = defaultdict(list), 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            value, at = data[at:at + size], at + size
        fields[key >> 3].append(value)
    return fields


class PieceModel:
    """What a SentencePiece model file holds, and the same model as a ``tokenizers`` pipeline."""

    def __init__(self, data: bytes):
        root = message(data)
        pieces = [message(p) for p in root[1]]
        trainer, normalizer = message(root[2][0]), message(root[3][0])
        self.pieces = [p[1][0].decode() for p in pieces]
        self.scores = [struct.unpack("<f", p[2][0])[0] if p[2] else 0.0 for p in pieces]
        self.types = [p[3][0] if p[3] else NORMAL for p in pieces]
        self.kind = trainer[3][0] if trainer[3] else UNIGRAM
        self.byte_fallback = bool(trainer[35] and trainer[35][0])
        self.charsmap = normalizer[2][0] if normalizer[2] else b""
        self.dummy_prefix, self.trims, self.escapes = (not normalizer[n] or bool(normalizer[n][0]) for n in (3, 4, 5))

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, best score first."""
        usable = {p for p, t in zip(self.pieces, self.types) if t == NORMAL}
        ranked = sorted(zip(self.scores, self.pieces), key=lambda x: -x[0])
        return [(p[:i], p[i:]) for _, p in ranked if p in usable for i in range(1, len(p)) if p[:i] in usable and p[i:] in usable]

    def tokenizer(self) -> Tokenizer:
        unknown = self.types.index(UNKNOWN)
        if self.kind == BPE:
            model = models.BPE({p: i for i, p in enumerate(self.pieces)}, self.merges(), unk_token=self.pieces[unknown],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        elif self.kind == UNIGRAM:
            model = models.Unigram(list(zip(self.pieces, self.scores)), unknown, self.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models can be encoded")
        built = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")] if self.trims else []
        steps += [normalizers.Prepend(MARKER)] if self.dummy_prefix else []
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        built.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if self.dummy_prefix else [])])
        return built

    @property
    def cuts_at_spaces(self) -> bool:
        """Whether no piece reaches over a space, so that words can be encoded on their own."""
        return self.dummy_prefix and self.byte_fallback and not self.charsmap and not self.trims and not any(
            MARKER in p.lstrip(MARKER) or t == USER_DEFINED for p, t in zip(self.pieces, self.types))


class PieceEncoder(WordwiseEncoder):
    """Encodes texts and spells ids; ``differences`` counts the texts or words on which SentencePiece disagreed."""

    def __init__(self, data: bytes):
        model = PieceModel(data)
        sizes = np.array([1 if t == BYTE else len(p.encode()) for p, t in zip(model.pieces, model.types)])
        self.original = SentencePieceProcessor(model_proto=data)
        self.differences = 0
        spellings = [bytes([int(p[3:5], 16)]) if t == BYTE else b"" if t == CONTROL else p.replace(MARKER, " ").encode()
                     for p, t in zip(model.pieces, model.types)]
        self.spellings = np.frombuffer(b"".join(spellings), np.uint8)
        self.spelling_ends = np.concatenate([[0], np.cumsum([len(x) for x in spellings])])
        self.lead = int(model.dummy_prefix)
        super().__init__(model.tokenizer(), sizes, len(MARKER.encode()), lone_first=False, by_word=model.cuts_at_spaces, max_words=MAX_WORDS)

    def agreed(self, texts: list[str], ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What SentencePiece makes of the texts; counts those for which that differs."""
        wanted, sizes = joined(self.original.encode(texts, num_threads=1))
        if not (np.array_equal(sizes, lengths) and np.array_equal(wanted, ids)):
            own, theirs = (np.split(x, np.cumsum(n)[:-1]) for x, n in ((ids, lengths), (wanted, sizes)))
            self.differences += sum(not np.array_equal(a, b) for a, b in zip(own, theirs))
        return wanted, sizes

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.agreed(words, *super().words(words))

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.agreed(texts, *super().whole(texts))

    def spelled(self, ids: np.ndarray, first: np.ndarray) -> list[bytes]:
        """The bytes that each text's ids stand for, put together from the pieces without decoding one by one."""
        lengths = self.spelling_ends[ids + 1] - self.spelling_ends[ids]
        data = self.spellings[ragged(self.spelling_ends[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[first]
        return [data[a:b][self.lead:] for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def encoder(data: bytes) -> PieceEncoder:
    """One encoder for each worker process, with the words that it has met."""
    return PieceEncoder(data)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``round_trip``: whether the decoded ids give the text again.

    ``model``: content of the SentencePiece model file. Null and empty texts
    have no ids. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = encoder(shared.value)
        ids, first = own.encode(texts)
        same = pc.equal(pa.array(own.spelled(ids, first), pa.binary()), texts.cast(pa.binary()))
        return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids, pa.int32())),
                pa.array(np.diff(first), pa.int64()), same]

    return add_columns(docs, text, FIELDS, compute, BLOCK_BYTES)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``text`` made from its ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    others = [c for c in encoded.columns if c.lower() != text.lower()]
    source = encoded.select(*others)

    def run(batches):
        for batch in batches:
            rows = batch.column(others.index(ids)).to_pylist()
            texts = encoder(shared.value).tokenizer.decode_batch([r or [] for r in rows], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*others, text])

    return source.mapInArrow(run, T.StructType([*source.schema, T.StructField(text, T.StringType())]))
