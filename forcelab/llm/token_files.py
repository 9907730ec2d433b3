"""Token ids in files of compressed byte or bit planes.

Neighbouring ids share their high bytes far more often than their low ones.
Each block of ``BLOCK_IDS`` ids is therefore transposed: first all highest
bytes (or bits), then the next ones. Every plane is compressed on its own with
zstandard. A file holds the blocks, then an index of them and of its documents,
so any document can be read without the blocks before it:

    magic, planes of block 0, planes of block 1, ..., documents, blocks, footer

The two indexes are Arrow streams; the footer has their lengths and the magic
again. Ids take 32 bits, little-endian once put together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forcelab.llm.stages import stored
from forcelab.llm.text_arrays import blocks, column_index
from forcelab.llm.wordwise import WordwiseEncoder
from forcelab.sinks.storage import locate, publishing

MAGIC = b"IDPLANE1"
FOOTER = struct.Struct("<QQB8s")
BLOCK_IDS = 1 << 16
#: Texts encoded at once; larger blocks repeat more of their words.
ENCODED_BYTES = 2 << 20
BYTE_PLANES, BIT_PLANES = 4, 32
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
BLOCKS = pa.schema([("offset", pa.int64()), ("n_ids", pa.int64()), ("plane_bytes", pa.list_(pa.int32()))])


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """Transposed ids, highest byte or bit first."""
    cells = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if planes == BIT_PLANES:
        return [row.tobytes() for row in np.packbits(np.unpackbits(cells, axis=1).T, axis=1)]
    return [row.tobytes() for row in np.ascontiguousarray(cells.T)]


def from_planes(parts: list[bytes], n: int) -> np.ndarray:
    cells = np.stack([np.frombuffer(p, np.uint8) for p in parts])
    if len(parts) == BIT_PLANES:
        cells = np.packbits(np.unpackbits(cells, axis=1, count=n).T, axis=1)
    else:
        cells = np.ascontiguousarray(cells.T)
    return cells.reshape(-1).view(">u4").astype("<u4")


class IdWriter:
    """Writes documents' ids to a binary stream; call ``close`` at the end."""

    def __init__(self, stream, planes: int = BYTE_PLANES, level: int = 3):
        self.stream, self.planes, self.pack = stream, planes, zstandard.ZstdCompressor(level=level)
        self.waiting, self.n_waiting, self.at = [], 0, len(MAGIC)
        self.blocks, self.documents = [], []
        stream.write(MAGIC)

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Add documents whose ids lie in ``ids`` one after the other."""
        self.documents.append(pa.RecordBatch.from_arrays([doc_ids.cast(pa.int64()), pa.array(lengths, pa.int64())], schema=DOCUMENTS))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self.write(ids[start:start + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def write(self, ids: np.ndarray) -> None:
        parts = [self.pack.compress(p) for p in to_planes(ids, self.planes)]
        self.blocks.append({"offset": self.at, "n_ids": len(ids), "plane_bytes": [len(p) for p in parts]})
        self.stream.write(b"".join(parts))
        self.at += sum(map(len, parts))

    def close(self) -> None:
        if self.n_waiting:
            self.write(np.concatenate(self.waiting))
        sizes = []
        for schema, batches in ((DOCUMENTS, self.documents), (BLOCKS, [pa.RecordBatch.from_pylist(self.blocks, BLOCKS)])):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                for batch in batches:
                    writer.write_batch(batch)
            sizes.append(self.stream.write(sink.getvalue()) or len(sink.getvalue()))
        self.stream.write(FOOTER.pack(*sizes, self.planes, MAGIC))


class IdReader:
    """Reads a file of ids from a seekable binary stream."""

    def __init__(self, stream):
        self.stream, self.unpack = stream, zstandard.ZstdDecompressor()
        stream.seek(0, 2)
        end = stream.tell() - FOOTER.size
        documents, index, self.planes, magic = FOOTER.unpack(self.read(end, FOOTER.size)) if end > 0 else (0, 0, 0, b"")
        if magic != MAGIC:
            raise ValueError("not a complete file of token ids")
        self.documents = pa.ipc.open_stream(self.read(end - index - documents, documents)).read_all().combine_chunks()
        self.blocks = pa.ipc.open_stream(self.read(end - index, index)).read_all().to_pylist()

    def read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def block(self, number: int) -> np.ndarray:
        """The ids of one block; those of a document may begin in one block and end in a later one."""
        entry = self.blocks[number]
        raw, parts = self.read(entry["offset"], sum(entry["plane_bytes"])), []
        for size in entry["plane_bytes"]:
            parts.append(self.unpack.decompress(raw[:size]))
            raw = raw[size:]
        return from_planes(parts, entry["n_ids"])

    def pieces(self) -> Iterator[tuple[int, np.ndarray]]:
        """Number of the document and some of its ids, in order; every document comes at least once."""
        lengths = self.documents.column("n_tokens").to_pylist()
        number, ids = -1, np.zeros(0, "<u4")
        for doc, left in enumerate(lengths):
            if not left:
                yield doc, ids[:0]
            while left:
                if not len(ids):
                    number += 1
                    ids = self.block(number)
                yield doc, ids[:left]
                left, ids = left - len(ids[:left]), ids[left:]


@lru_cache(maxsize=1)
def byte_encoder(content: str) -> WordwiseEncoder:
    """An encoder for a tokeniser file, kept by each worker process; special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(piece) for piece in vocabulary]
    split = getattr(tokenizer.pre_tokenizer, "use_regex", False) and not tokenizer.pre_tokenizer.add_prefix_space
    return WordwiseEncoder(tokenizer, sizes, 1, lone_first=True, by_word=split and tokenizer.normalizer is None)


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int, text: str = "text", doc_id: str = "doc_id",
              planes: int = BYTE_PLANES) -> DataFrame:
    """Encode every text and write its ids, with ``end_id`` after each document, in ascending order of ``doc_id``.

    ``tokenizer``: content of a byte-level tokeniser file. Writes one file per
    range of ids to ``folder``, which every executor must see, and returns
    ``file``, ``path``, ``n_docs`` and ``n_tokens`` of each file with documents.
    Null and empty texts consist of the end id; documents without an id come first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    n_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches):
        first = next(batches, None)
        if first is None:
            return
        number, encoder = TaskContext.get().partitionId(), byte_encoder(shared.value)
        path, n_docs, n_tokens = f"{folder}/ids-{number:06d}.planes", 0, 0
        with publishing(path) as stream:
            writer = IdWriter(stream, planes)
            for piece, texts in blocks((b for part in ([first], batches) for b in part), 1, ENCODED_BYTES):
                ids, starts = encoder.encode(texts)
                writer.add(piece.column(0), np.diff(starts) + 1, np.insert(ids, starts[1:], end_id).astype("<u4"))
                n_docs, n_tokens = n_docs + len(texts), n_tokens + len(ids) + len(texts)
            writer.close()
        yield pa.RecordBatch.from_pydict({"file": [number], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    return stored(ordered.mapInArrow(write, "file bigint, path string, n_docs bigint, n_tokens bigint"), "token_files")


def read_documents(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    ``files``: as returned by ``write_ids``. Each task reads whole files, one block at a time.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    based = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))  # one row per file
    n_tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path, base = column_index(based, "path"), column_index(based, "base")

    def read(batches):
        for batch in batches:
            for where, start in zip(batch.column(path).to_pylist(), batch.column(base).to_pylist()):
                system, name = locate(where)
                with system.open_input_file(name) as stream:
                    reader = IdReader(stream)
                    sums = np.zeros(len(reader.documents), np.int64)
                    for doc, ids in reader.pieces():
                        sums[doc] = zlib.crc32(ids, int(sums[doc]))
                    lengths = reader.documents.column("n_tokens").to_numpy()
                    table = reader.documents.add_column(1, "start", pa.array(start + np.cumsum(lengths) - lengths))
                    yield from table.append_column("ids_crc32", pa.array(sums)).to_batches()

    return based.repartition(n_tasks, "file").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
