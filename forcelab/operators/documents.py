"""Design files as tables: lines, emitted tables, parameters and load rows.

A design file is a preamble, then blocks: ``@Object@<name>@`` names a block,
``@Table@...`` opens its data, ``@EndTable@`` emits the data read since the
last object or end line as one table of that block. Tables of the five
``S-CONCRETE`` tabular objects hold a header and rows; all others hold
tab-separated key/value pairs, several per line.

Documents are processed as rows of a line table keyed by ``(doc_id,
line_no)``; state that depends on earlier lines (current block, whether a
table is open) comes from running window aggregates per document, so the
corpus is processed in parallel and no document passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forcelab.functions.numbers import strip_text, typed_cell
from forcelab.schema import LOADS_OBJECT, TABULAR_OBJECTS

# Line breaks of design-file text: CRLF, LF, CR and the other separators that
# Latin-1 text can hold.
LINE_BREAK = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085]"

# One piece of a key/value line: a key token (holding a non-blank character)
# with an optional tab and value token, or a blank token, or a tab. The pieces
# concatenate back to the line.
PAIR = r"([^\t]*[^\s\x1f\xa0][^\t]*)(\t[^\t]*)?|[^\t]+|\t"

OBJECT_MARK, TABLE_MARK, END_MARK = "@Object@", "@Table@", "@EndTable@"


def decode_latin1(content: Column) -> Column:
    """Bytes to text, one character per byte."""
    return F.decode(content, "ISO-8859-1")


def encode_latin1(text: Column) -> Column:
    """Text to Latin-1 bytes; fails on a character above U+00FF."""
    return F.encode(text, "ISO-8859-1")


def split_lines(text: Column) -> Column:
    """Lines of a text, without a final empty piece after a trailing break."""
    pieces = F.split(text, LINE_BREAK, -1)
    ends = text.rlike(f"({LINE_BREAK})$")
    trimmed = F.when(ends, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(trimmed)


def read_design_files(files: DataFrame) -> DataFrame:
    """Decoded text of every design file with line and block counts."""
    text = decode_latin1(F.col("content"))
    decoded = files.select("doc_id", "path", text.alias("text"))
    lines = split_lines(F.col("text"))
    breaks = F.size(F.regexp_extract_all("text", F.lit(f"({LINE_BREAK})"), 1))
    crlf = F.size(F.regexp_extract_all("text", F.lit("(\r\n)"), 1))
    objects = F.size(F.filter(lines, lambda ln: strip_text(ln).startswith(OBJECT_MARK)))
    return decoded.select(
        "doc_id", "path", "text", F.size(lines).cast("int").alias("n_lines"),
        objects.cast("int").alias("n_objects"), (breaks == crlf).alias("crlf"),
        F.col("text").rlike(f"({LINE_BREAK})$").alias("ends_with_break"),
    )


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line with its role, block number and block name.

    ``docs`` has ``(doc_id, text)``. Roles: object, table, end, data (inside an
    open table), preamble (before the first object) or dropped. Extra columns
    used by later steps: ``seg`` counts object and end lines, so that all data
    lines between two of them share it, however many table lines lie between,
    and an end line closes the data of ``seg - 1``; ``object_line`` and ``table_line`` are the raw
    marker lines an emitted table is written back with.
    """
    lines = docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "raw"))
    s = strip_text(F.col("raw"))
    is_object = s.startswith(OBJECT_MARK)
    is_table = ~is_object & s.startswith(TABLE_MARK)
    is_end = ~is_object & ~is_table & (s == END_MARK)
    marker = F.when(is_object, "object").when(is_table, "table").when(is_end, "end")
    named = lines.select(
        "doc_id", F.col("line_no").cast("int").alias("line_no"), "raw", marker.alias("marker"),
        F.when(is_object, strip_text(F.get(F.split(s, "@", -1), 2))).alias("own_name"),
    )
    upto = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    staged = named.select(
        "*",
        F.sum(F.when(F.col("marker") == "object", 1).otherwise(0)).over(upto).cast("int").alias("block_no"),
        F.last("own_name", ignorenulls=True).over(upto).alias("object_name"),
        F.last("marker", ignorenulls=True).over(before).alias("prev_marker"),
        F.sum(F.when(F.col("marker").isin("object", "end"), 1).otherwise(0)).over(upto).cast("int").alias("seg"),
        F.last(F.when(F.col("marker") == "object", F.col("raw")), ignorenulls=True).over(upto).alias("last_object"),
        F.last(F.when(F.col("marker").isin("object", "table"), F.struct(F.col("marker"), F.col("raw"))),
               ignorenulls=True).over(upto).alias("last_head"),
    )
    role = F.coalesce(
        F.col("marker"),
        F.when(F.col("prev_marker") == "table", "data").when(F.col("block_no") == 0, "preamble").otherwise("dropped"),
    )
    # The table line of the current block: the latest object-or-table line, if it is a table line.
    table_line = F.when(F.col("last_head.marker") == "table", F.col("last_head.raw"))
    return staged.select(
        "doc_id", "line_no", "block_no", "object_name", role.alias("role"), "raw", "seg",
        F.coalesce(F.col("last_object"), F.lit("")).alias("object_line"),
        F.coalesce(table_line, F.lit("")).alias("table_line"),
    )


def table_kind(name: Column) -> Column:
    return F.when(name.isin(*TABULAR_OBJECTS), "tabular").otherwise("kv")


def document_objects(lines: DataFrame) -> DataFrame:
    """One row per emitted table (per end line), with its kind and data lines."""
    ends = lines.filter(F.col("role") == "end")
    order = Window.partitionBy("doc_id").orderBy("line_no")
    tables = ends.select(
        "doc_id", F.row_number().over(order).cast("int").alias("table_no"),
        F.coalesce("object_name", F.lit("")).alias("object_name"), "block_no",
        F.col("line_no").alias("end_line_no"), (F.col("seg") - 1).alias("seg"), "object_line", "table_line",
    ).withColumn("kind", table_kind(F.col("object_name")))
    counts = lines.filter(F.col("role") == "data").groupBy("doc_id", "seg").agg(
        F.count(F.lit(1)).cast("int").alias("n_data_lines"))
    return tables.join(counts.hint("merge"), ["doc_id", "seg"], "left").withColumn(
        "n_data_lines", F.coalesce("n_data_lines", F.lit(0)))


def table_lines(lines: DataFrame, tables: DataFrame) -> DataFrame:
    """Data lines of every emitted table: ``(doc_id, table_no, kind, line_no, raw)``."""
    data = lines.filter(F.col("role") == "data").select("doc_id", "seg", "line_no", "raw")
    # Spark takes the tables of a compressed corpus for small and would broadcast them, however many there are.
    return data.join(tables.select("doc_id", "seg", "table_no", "kind").hint("merge"), ["doc_id", "seg"]).select(
        "doc_id", "table_no", "kind", "line_no", "raw")


def _pair_pieces(raw: Column) -> Column:
    """``ARRAY<STRUCT<key_token, value_part>>`` of a key/value line."""
    keys = F.regexp_extract_all(raw, F.lit(PAIR), 1)
    values = F.regexp_extract_all(raw, F.lit(PAIR), 2)
    return F.arrays_zip(keys.alias("key_token"), values.alias("value_part"))


def param_tokens(data: DataFrame) -> DataFrame:
    """Every key/value pair of kv tables with its position on the line."""
    kv = data.filter(F.col("kind") == "kv")
    exploded = kv.select("doc_id", "table_no", "line_no", F.posexplode(_pair_pieces(F.col("raw"))).alias("pos", "piece"))
    pairs = exploded.filter(F.col("piece.key_token") != "")
    value = F.col("piece.value_part")
    return pairs.select(
        "doc_id", "table_no", "line_no", "pos", strip_text(F.col("piece.key_token")).alias("param_key"),
        F.when(value.startswith("\t"), F.substring(value, 2, 1 << 30)).otherwise(F.lit("")).alias("raw_value"),
    )


def document_params(data: DataFrame) -> DataFrame:
    """Typed parameters of kv tables; for a repeated key the last value wins."""
    tokens = param_tokens(data)
    where = F.struct("line_no", "pos")
    per_key = tokens.groupBy("doc_id", "table_no", "param_key").agg(
        F.min(where).alias("first_at"), F.max("line_no").alias("line_no"),
        F.max_by("raw_value", where).alias("raw_value"),
    )
    order = Window.partitionBy("doc_id", "table_no").orderBy("first_at")
    cell = typed_cell(F.col("raw_value"))
    return per_key.select(
        "doc_id", "table_no", "param_key", F.row_number().over(order).cast("int").alias("key_order"),
        F.col("line_no").cast("int").alias("line_no"), "raw_value",
        cell["kind"].alias("kind"), cell["int_value"].alias("int_value"),
        cell["float_value"].alias("float_value"), cell["text_value"].alias("text_value"),
    )


def table_headers(data: DataFrame) -> DataFrame:
    """Header line and stripped column names of every tabular table."""
    tab = data.filter(F.col("kind") == "tabular")
    first = tab.groupBy("doc_id", "table_no").agg(F.min_by("raw", "line_no").alias("header"),
                                                  F.min("line_no").alias("header_line_no"))
    return first.withColumn("columns", F.transform(F.split("header", "\t", -1), strip_text))


def document_rows(data: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Cells of tabular tables under their header's column names, typed.

    Blank lines are skipped, short rows padded with ``''``, long rows cut; of
    two same-named columns only the last position is returned.
    """
    headers = headers if headers is not None else table_headers(data)
    tab = data.filter(F.col("kind") == "tabular").join(
        headers.select("doc_id", "table_no", "header_line_no", "columns"), ["doc_id", "table_no"])
    body = tab.filter((F.col("line_no") > F.col("header_line_no")) & (strip_text(F.col("raw")) != ""))
    order = Window.partitionBy("doc_id", "table_no").orderBy("line_no")
    rows = body.select("doc_id", "table_no", F.row_number().over(order).cast("int").alias("row_no"),
                       F.split("raw", "\t", -1).alias("cells"), "columns")
    cells = rows.select("doc_id", "table_no", "row_no", "cells", "columns",
                        F.posexplode("columns").alias("column_pos", "column_name"))
    later = F.slice(F.col("columns"), F.col("column_pos") + 2, F.size("columns"))
    last_of_name = F.coalesce(~F.array_contains(later, F.col("column_name")), F.lit(True))
    raw_cell = F.coalesce(F.get(F.col("cells"), F.col("column_pos")), F.lit(""))
    kept = cells.filter(last_of_name).select(
        "doc_id", "table_no", "row_no", "column_name", F.col("column_pos").cast("int").alias("column_pos"),
        raw_cell.alias("raw_cell"))
    typed = typed_cell(F.col("raw_cell"))
    return kept.select("*", typed["kind"].alias("kind"), typed["int_value"].alias("int_value"),
                       typed["float_value"].alias("float_value"), typed["text_value"].alias("text_value"))


def find_object(tables: DataFrame, text: str) -> DataFrame:
    """Per document, the first emitted table whose name contains ``text``, ignoring case."""
    named = tables.filter(F.lower("object_name").contains(text.lower()))
    first = named.groupBy("doc_id").agg(F.min_by(F.struct("table_no", "kind"), "table_no").alias("t"))
    return first.select("doc_id", F.col("t.table_no").alias("table_no"), F.col("t.kind").alias("kind"))


def loads_tables(tables: DataFrame) -> DataFrame:
    """Per document, its first table named like the loads table, if tabular."""
    return find_object(tables, LOADS_OBJECT).filter(F.col("kind") == "tabular").select("doc_id", "table_no")


def document_loads(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Typed load rows of each document's loads table."""
    return rows.join(loads_tables(tables), ["doc_id", "table_no"], "left_semi").select(
        "doc_id", "table_no", "row_no", "column_name", "kind", "int_value", "float_value", "text_value")


def update_params_report(params: DataFrame, docs: DataFrame, keys) -> DataFrame:
    """Per document and key: whether any kv table holds the key, and how many."""
    wanted = docs.select("doc_id", F.explode(F.array(*(F.lit(k) for k in keys))).alias("param_key"))
    holders = params.filter(F.col("param_key").isin(list(keys))).groupBy("doc_id", "param_key").agg(
        F.count_distinct("table_no").cast("int").alias("n_tables"))
    joined = wanted.join(holders, ["doc_id", "param_key"], "left")
    n = F.coalesce("n_tables", F.lit(0))
    return joined.select("doc_id", "param_key", (n > 0).alias("found"), n.alias("n_tables"))
