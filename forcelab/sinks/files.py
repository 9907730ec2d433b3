"""Named-file sinks that stay correct when tasks are retried.

Spark writes ``part-*`` files; these sinks need chosen names (one CSV per
model, one design file per element, one archive per group folder). Files are
published through ``forcelab.sinks.storage``: whole or not at all, in folders
given as paths or URIs. The folder must be on storage that every executor sees.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forcelab.schema import REPORT_COLUMNS
from forcelab.sinks.storage import publish, publishing

#: Titles of a governing-rows report by column.
GOVERNING_TITLES = {"maximum_type": "Maximum Type", **dict(REPORT_COLUMNS)}


def folder_name(text: Column) -> Column:
    """``text`` as a folder or archive name that stays where it belongs.

    Empty names, names of dots only and names that begin with ``_`` get ``_``
    in front, so different texts keep different names.
    """
    return F.when(text.rlike(r"^(\.*$|_)"), F.concat(F.lit("_"), text)).otherwise(text)


def model_folder(model: Column) -> Column:
    """A model's folder; characters that have a meaning in paths are percent-encoded."""
    return folder_name(F.url_encode(model))


def csv_text(frame: pd.DataFrame) -> bytes:
    """UTF-8 CSV with header and no index; quotes doubled; NULL as empty field."""
    return frame.to_csv(index=False).encode("utf-8")


def model_csv_files(rows: DataFrame, order: str, titles: dict[str, str], out: str) -> DataFrame:
    """Write ``<out>/<model>.csv`` with the titled columns of each model's few rows, by ``order``.

    A row without ``order`` stands for a model without rows, which gets a
    header-only file. Returns ``path`` and ``bytes`` of each file.
    """
    def write(frame: pd.DataFrame) -> pd.DataFrame:
        body = frame[frame[order].notna()].sort_values(order)
        data = csv_text(body[list(titles)].set_axis(list(titles.values()), axis=1))
        target = f"{out}/{frame['folder'].iloc[0]}.csv"
        publish(target, data)
        return pd.DataFrame({"path": [target], "bytes": [len(data)]})

    return rows.withColumn("folder", model_folder(F.col("model_id"))).groupBy("folder").applyInPandas(write, "path string, bytes bigint")


def governing_csv_files(governing: DataFrame, models: DataFrame, out: str) -> DataFrame:
    """One CSV file per model from its governing rows, of which there are at most seven."""
    return model_csv_files(models.select("model_id").distinct().join(governing, "model_id", "left"), "metric_order", GOVERNING_TITLES, out)


#: Fields as spreadsheets expect them: quotes doubled, spaces kept, NULL as empty field.
CSV_FIELDS = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def report_csv(rows: DataFrame, out: str, order: list[str]) -> DataFrame:
    """Write report rows as one CSV file per model, ``<out>/model_id=<id>/report.csv``, in ``order``.

    All tasks turn rows into lines; the one that writes a model's file only
    copies them, so its memory doesn't grow with the model. Writing a model
    again replaces its file. Returns ``path``, ``n_rows`` and ``bytes`` of each file.
    """
    fields = F.struct(*(F.col(name).alias(title) for name, title in REPORT_COLUMNS))
    lines = rows.select(F.concat(F.lit("model_id="), F.url_encode("model_id")).alias("folder"), *order, F.encode(F.to_csv(fields, CSV_FIELDS), "utf-8").alias("line"))
    header = csv_text(pd.DataFrame(columns=[title for _, title in REPORT_COLUMNS]))

    def write(batches):
        for folder, own in groupby(_rows(batches), key=itemgetter("folder")):
            target, n_rows, size = f"{out}/{folder}/report.csv", 0, len(header)
            with publishing(target) as stream:
                stream.write(header)
                for row in own:
                    stream.write(row["line"] + b"\n")
                    n_rows, size = n_rows + 1, size + len(row["line"]) + 1
            yield pa.RecordBatch.from_pydict({"path": [target], "n_rows": [n_rows], "bytes": [size]})

    ordered = lines.repartition("folder").sortWithinPartitions("folder", *order).select("folder", "line")
    return ordered.mapInArrow(write, "path string, n_rows bigint, bytes bigint")


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def latin1_files(files: DataFrame) -> DataFrame:
    """Design files with ``data``, their Latin-1 bytes, or NULL for a text with a character above U+00FF."""
    data = F.when(~F.col("text").rlike(r"[^\x00-\xff]"), F.encode("text", "ISO-8859-1"))
    return files.select("model_id", "group_dir", "group_name", "unique_name", "path", data.alias("data"))


def placed_files(files: DataFrame, *content: str) -> DataFrame:
    """Design files with ``folder``, ``file_name`` and the columns named in ``content``.

    Where elements of a group folder share a file name, all but the first get a
    number in brackets, which no file name has of itself.
    """
    name = F.element_at(F.split("path", "/", -1), -1)
    shared = Window.partitionBy("model_id", "group_dir", "file_name").orderBy("group_name", "unique_name")
    numbered = files.withColumn("file_name", name).withColumn("n", F.row_number().over(shared))
    unique = F.when(F.col("n") == 1, F.col("file_name")).otherwise(
        F.concat(F.regexp_replace("file_name", r"\.SCO$", ""), F.lit(" ("), F.col("n"), F.lit(").SCO")))
    return numbered.select(
        "model_id", "group_dir", "group_name", "unique_name", F.concat_ws("/", model_folder(F.col("model_id")), folder_name(F.col("group_dir"))).alias("folder"),
        unique.alias("file_name"), *content)


def write_design_files(files: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/<model>/<group folder>/<element>.SCO`` for every generated design file.

    Returns ``model_id``, ``group_name``, ``unique_name``, ``path`` below
    ``out`` and ``n_bytes``; the last two are NULL for a text that Latin-1
    can't hold, which is not written.
    """
    rows = placed_files(latin1_files(files), "data").select("model_id", "group_name", "unique_name", F.concat_ws("/", "folder", "file_name").alias("path"), "data")

    def write(batches):
        for batch in batches:
            paths, sizes = [], []
            for path, data in zip(batch.column("path"), batch.column("data")):
                data = data.as_buffer()  # the batch's own memory, not a copy
                if data is not None:
                    publish(f"{out}/{path}", data)
                paths.append(path.as_py() if data is not None else None)
                sizes.append(data.size if data is not None else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(paths, pa.string()), pa.array(sizes, pa.int64())],
                                             names=["model_id", "group_name", "unique_name", "path", "n_bytes"])

    return rows.mapInArrow(write, "model_id string, group_name string, unique_name string, path string, n_bytes bigint")


class _Forward(io.RawIOBase):
    """An output stream that is only ever appended to, as archives on object stores must be."""

    def __init__(self, stream):
        self.stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.stream.write(bytes(data))
        return len(data)


class _Archive(zipfile.ZipFile):
    """A ZIP archive that takes members as other tasks have compressed them."""

    def add(self, name: str, crc: int, size: int, packed: bytes) -> None:
        member = zipfile.ZipInfo(name)
        member.compress_type, member.CRC, member.file_size, member.compress_size = zipfile.ZIP_DEFLATED, crc, size, len(packed)
        member.header_offset = self.fp.tell()
        self.fp.write(member.FileHeader() + packed)
        self.filelist.append(member)
        self.start_dir, self._didModify = self.fp.tell(), True


def _deflated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces ``data`` by its checksum, size and compressed bytes."""
    for batch in batches:
        crcs, sizes, packed = [], [], []
        for data in batch.column("data"):
            data = data.as_buffer()
            press = zlib.compressobj(wbits=-zlib.MAX_WBITS)  # without a header of its own
            crcs.append(zlib.crc32(data) if data is not None else None)
            sizes.append(data.size if data is not None else None)
            packed.append(press.compress(data) + press.flush() if data is not None else None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(crcs, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                                         names=[*batch.schema.names[:5], "crc", "size", "packed"])


def bundle_design_archives(files: DataFrame, out: str) -> DataFrame:
    """Pack design files into one ZIP archive per model and group folder, ``<out>/<model>/<group folder>.zip``.

    All tasks compress files, however few folders there are; the one that
    writes an archive only copies their bytes as they arrive. Returns
    ``model_id``, ``group_dir``, ``archive_name``, ``n_files`` and
    ``total_bytes`` before compression.
    """
    # Compressed where they are made, so that only compressed bytes are shuffled, and once.
    packed = latin1_files(files).mapInArrow(
        _deflated, "model_id string, group_dir string, group_name string, unique_name string, path string, crc bigint, size bigint, packed binary")
    placed = placed_files(packed.repartition("model_id", "group_dir"), "crc", "size", "packed").filter("packed is not null")
    ordered = placed.select("model_id", "group_dir", F.concat("folder", F.lit(".zip")).alias("archive"), "file_name", "crc", "size", "packed") \
        .sortWithinPartitions("model_id", "group_dir")

    def pack(batches):
        for (model, group, archive), own in groupby(_rows(batches), key=itemgetter("model_id", "group_dir", "archive")):
            n_files = total = 0
            with publishing(f"{out}/{archive}") as stream, _Archive(_Forward(stream), "w") as book:
                for row in own:
                    book.add(row["file_name"], row["crc"], row["size"], row["packed"])
                    n_files, total = n_files + 1, total + row["size"]
            yield pa.RecordBatch.from_pydict({"model_id": [model], "group_dir": [group], "archive_name": [archive.rpartition("/")[2]],
                                              "n_files": [n_files], "total_bytes": [total]})

    return ordered.mapInArrow(pack, "model_id string, group_dir string, archive_name string, n_files bigint, total_bytes bigint")
