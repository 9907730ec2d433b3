"""Reading analysis workbooks (``.xlsx``) into the five typed sheet tables.

Workbooks come as a table of files, or lie in a folder on any storage that Spark
reads. Tasks parse one file at a time and hand on its rows as they come. Each
file is parsed once, into a staged table: its data rows, and at the end what is
wrong with it. Only then are the rows of whole files let through, so a file that
breaks off halfway leaves nothing behind and stops no other.

* row 1 (title) is skipped, row 2 is the header, row 3 (units) is dropped and
  data starts at row 4, keeping the sheet row number as ``row_id``;
* every named column is looked up by its header text, so column order and
  extra columns do not matter.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelab.schema import REQUIRED_SHEETS
from forcelab.session import stored
from forcelab.sources.tables import Sheets

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Spreadsheet rows that a task hands on at once.
BATCH_ROWS = 5000

# Header text of each sheet's columns, as the analysis program exports them.
SHEET_COLUMNS = {
    "Element Forces - Columns": {
        "story": "Story", "unique_name": "Unique Name", "output_case": "Output Case", "step_type": "Step Type",
        "station": "Station", "p": "P", "t": "T", "v2": "V2", "v3": "V3", "m2": "M2", "m3": "M3",
    },
    "Column Object Connectivity": {
        "unique_name": "Unique Name", "length": "Length", "pt_i": "UniquePtI", "pt_j": "UniquePtJ",
    },
    "Point Object Connectivity": {"point_id": "UniqueName", "x": "X", "y": "Y", "z": "Z"},
    "Frame Assigns - Summary": {
        "unique_name": "UniqueName", "design_type": "Design Type", "analysis_section": "Analysis Section",
    },
    "Group Assignments": {
        "object_type": "Object Type", "unique_name": "Object Unique Name", "group_name": "Group Name",
    },
}
# Columns that a workbook may lack.
OPTIONAL = {"Step Type", "Station", "Design Type", "Object Type"}
NUMERIC = {"station", "length", "x", "y", "z"}


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = {}
    for sheet in workbook.find("m:sheets", _NS):
        target = targets[sheet.get(_REL)].lstrip("/")
        out[sheet.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t")) or None
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)] or None
    # Names made of digits are stored as numbers in some files; 12.0 and 1.2E1 are the name 12.
    if kind in (None, "n") and re.search("[.eE]", value.text) and abs(number := float(value.text)) < 1e15 and number.is_integer():
        return str(int(number))
    return value.text


def _sheet_rows(book: zipfile.ZipFile, member: str, shared: list[str]):
    with book.open(member) as handle:
        for _, element in ElementTree.iterparse(handle):
            if element.tag != f"{{{_NS['m']}}}row":
                continue
            cells: dict[int, str | None] = {}
            for cell in element.findall("m:c", _NS):
                ref = _CELL_REF.match(cell.get("r", ""))
                index = _column_index(ref.group(1)) if ref else len(cells)
                cells[index] = _cell_text(cell, shared)
            width = max(cells) + 1 if cells else 0
            yield int(element.get("r")), [cells.get(i) for i in range(width)]
            element.clear()


def _cell(name: str):
    position = F.array_position(F.col("header"), name)
    return F.when(position > 0, F.get(F.col("cells"), (position - 1).cast("int")))


ROW = [pa.field("sheet", pa.string()), pa.field("row_id", pa.int64()), pa.field("header", pa.list_(pa.string())),
       pa.field("cells", pa.list_(pa.string())), pa.field("reason", pa.string())]
ROW_SCHEMA = "file_id bigint, model_id string, file_name string, sheet string, row_id bigint, header array<string>, cells array<string>, reason string"


def workbook_rows(content: bytes | None) -> Iterator[tuple]:
    """``(sheet, row_id, header, cells, reason)`` of the five sheets' data rows.

    A last row with nothing but ``reason`` says why the workbook can't be used:
    it is damaged, or lacks sheets or columns.
    """
    faults = []
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as book:
            paths, shared = _sheet_paths(book), _shared_strings(book)
            for sheet, columns in SHEET_COLUMNS.items():
                missing, header = set(columns.values()) - OPTIONAL, []
                for row_no, cells in _sheet_rows(book, paths[sheet], shared) if sheet in paths else ():
                    if row_no == 2:
                        header = [c or "" for c in cells]
                        missing -= set(header)
                    elif row_no >= 4:
                        yield sheet, row_no, header, cells, None
                if missing:
                    faults.append(f"sheet {sheet!r} is missing or lacks the columns {sorted(missing)}")
    except MemoryError:  # says nothing about the file
        raise
    except Exception as error:
        faults.append(f"can't be read: {error}")
    if faults:
        yield None, None, None, None, "; ".join(faults)


@dataclass(frozen=True)
class ParsedFiles:
    """``rows``: data rows of all usable workbooks with their sheet's header; ``unusable``: the other files, with the reason."""

    rows: DataFrame
    unusable: DataFrame


def parse_files(files: DataFrame) -> ParsedFiles:
    """Parse a table of workbook files (``file_id``, ``model_id``, ``file_name``, ``content``), each file once."""
    # Parsing costs far more than moving the files, and a few large ones may lie in one partition.
    n_tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("file_id", "model_id", "file_name", "content").repartition(n_tasks, "file_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = workbook_rows(batch.column(3)[i].as_py())
                while chunk := list(islice(rows, BATCH_ROWS)):
                    own = [pa.array([batch.column(k)[i].as_py()] * len(chunk), batch.column(k).type) for k in range(3)]
                    made = [pa.array(values, field.type) for values, field in zip(zip(*chunk), ROW)]
                    yield pa.RecordBatch.from_arrays(own + made, names=batch.schema.names[:3] + [f.name for f in ROW])

    staged = stored(spread.mapInArrow(run, ROW_SCHEMA), "workbook_rows")
    unusable = staged.filter("reason is not null").select("file_id", "model_id", "file_name", "reason")
    rows = staged.filter("reason is null").join(unusable.select("file_id"), "file_id", "left_anti").drop("reason")
    return ParsedFiles(rows, unusable)


def typed_rows(rows: DataFrame) -> DataFrame:
    """The rows of all five sheets in one table, told apart by ``sheet``; columns that a sheet doesn't have are null."""
    titles: dict[str, dict[str, str]] = {}
    for sheet, columns in SHEET_COLUMNS.items():
        for name, title in columns.items():
            titles.setdefault(name, {})[sheet] = title
    values = []
    for name, by_sheet in titles.items():
        value = F.coalesce(*(F.when(F.col("sheet") == sheet, _cell(title)) for sheet, title in by_sheet.items()))
        values.append((value.try_cast("double") if name in NUMERIC else value).alias(name))
    return rows.select("file_id", "model_id", "sheet", "row_id", *values)


def file_sheets(rows: DataFrame, model_id) -> Sheets:
    """The five sheet tables of parsed workbooks. ``model_id``: the column that keeps their keys apart."""
    tables = []
    for sheet, columns in SHEET_COLUMNS.items():
        values = [(_cell(title).try_cast("double") if name in NUMERIC else _cell(title)).alias(name) for name, title in columns.items()]
        tables.append(rows.filter(F.col("sheet") == sheet).select(model_id.alias("model_id"), "row_id", *values))
    return Sheets(*tables)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.xlsx`` files of a folder as a table of files; a model is named like its file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(folder)
    name = F.url_decode(F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\+", "%2B"))
    return files.select(F.xxhash64("path").alias("file_id"), F.regexp_replace(name, r"(?i)\.xlsx$", "").alias("model_id"), name.alias("file_name"), "content")


def read_workbooks(spark: SparkSession, folder: str) -> Sheets:
    """The five sheet tables of every workbook in ``folder``, a path or URI; an unusable workbook is an error."""
    parsed = parse_files(folder_files(spark, folder))
    if faults := parsed.unusable.limit(5).collect():
        raise ValueError("; ".join(f"{f.file_name}: {f.reason}" for f in faults))
    return file_sheets(parsed.rows, F.col("model_id"))
