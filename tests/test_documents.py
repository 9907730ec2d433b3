"""Parsing of design files, on a small file written for the test with its expected rows."""

import datetime

import pytest

from forcelab.plans import documents, export

LOADS = "S-CONCRETE Sectional Loads"
#: Line ends are CRLF. The file repeats a key, ends one without a value, has text and an end line
#: outside tables, a blank, a short and a long load row, and a last block that isn't closed.
LINES = [
    "top note", "@Object@General@", "@Table@1@", "B\t300\tH\t 2.5\tB\t400\tTail", "", "@EndTable@", "between", "@EndTable@",
    f"@Object@{LOADS}@", "@Table@1@", "LC\tName\tN", "1\tDead", "", "2\tLive\t-5\textra", "@EndTable@",
    "@Object@Open@", "@Table@1@", "K\tlost",
]
ROLES = ["preamble", "object", "table", "data", "data", "end", "dropped", "end", "object", "table", "data", "data", "data", "data", "end",
         "object", "table", "data"]
BLOCKS = [0] + [1] * 7 + [2] * 7 + [3] * 3
#: Blocks that open their table twice.
TWICE_OPENED = ["@Object@General@", "@Table@1@", "a\t1", "@Table@2@", "b\t2", "@EndTable@",
                f"@Object@{LOADS}@", "@Table@1@", "LC\tN", "@Table@1@", "1\t5", "@EndTable@"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(1, "M", "M/g/a.SCO", datetime.datetime(2024, 1, 1), bytearray("".join(f"{line}\r\n" for line in LINES), "latin-1")),
            (2, "M", "M/g/b.SCO", datetime.datetime(2024, 1, 1), bytearray()),
            (3, "M", "M/g/c.SCO", datetime.datetime(2024, 1, 1), bytearray("".join(f"{line}\r\n" for line in TWICE_OPENED), "latin-1"))]
    schema = "doc_id bigint, model_id string, path string, modified_at timestamp, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/design_files.parquet")
    return folder


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.filter("doc_id = 1").select(*columns).collect()), key=str)


def test_lines_have_roles(spark, root):
    names = [None, "General", LOADS, "Open"]
    found = sorted(tuple(r) for r in documents.document_lines(spark, root).filter("doc_id = 1").drop("doc_id").collect())
    assert found == [(i, block, names[block], role, line) for i, (block, role, line) in enumerate(zip(BLOCKS, ROLES, LINES))]


def test_file_counts(spark, root):
    row = documents.read_design_files(spark, root).filter("doc_id = 1").first()
    assert (row.n_lines, row.n_objects, row.crlf, row.ends_with_break) == (len(LINES), 3, True, True)


def test_a_stray_end_line_gives_an_empty_table_and_an_open_block_none(spark, root):
    assert rows(documents.document_objects(spark, root), "table_no", "object_name", "kind", "n_data_lines") == [
        (1, "General", "kv", 2), (2, "General", "kv", 0), (3, LOADS, "tabular", 4)]


def test_a_second_table_line_loses_nothing(spark, root):
    def found(job, *columns):
        return sorted(tuple(r) for r in job(spark, root).filter("doc_id = 3").select(*columns).collect())

    assert found(documents.document_objects, "table_no", "n_data_lines") == [(1, 2), (2, 2)]
    assert found(documents.document_params, "param_key", "int_value") == [("a", 1), ("b", 2)]
    assert found(documents.document_loads, "row_no", "column_name", "int_value") == [(1, "LC", 1), (1, "N", 5)]
    text = export.assemble_documents(spark, root).filter("doc_id = 3").first().text.split("\r\n")
    assert [line for line in text if line[:1] != "@"] == ["a\t1", "b\t2", "LC\tN", "1\t5", ""]


def test_the_last_value_of_a_repeated_key_counts(spark, root):
    found = rows(documents.document_params(spark, root), "param_key", "key_order", "line_no", "raw_value", "kind", "int_value", "float_value", "text_value")
    assert found == [("B", 1, 3, "400", "int", 400, None, None), ("H", 2, 3, " 2.5", "float", None, 2.5, None), ("Tail", 3, 3, "", "text", None, None, "")]


def test_settable_keys_are_found(spark, root):
    found = {(r.doc_id, r.param_key): (r.found, r.n_tables) for r in documents.update_params_report(spark, root, ("B", "a", "LC", "K")).collect()}
    assert found == {(d, k): ((d, k) in {(1, "B"), (3, "a")}, int((d, k) in {(1, "B"), (3, "a")})) for d in (1, 2, 3) for k in ("B", "a", "LC", "K")}


def test_short_rows_are_filled_and_long_ones_cut(spark, root):
    cells = [(1, "LC", "int", 1, None), (1, "N", "text", None, ""), (1, "Name", "text", None, "Dead"),
             (2, "LC", "int", 2, None), (2, "N", "int", -5, None), (2, "Name", "text", None, "Live")]
    columns = ("row_no", "column_name", "kind", "int_value", "text_value")
    assert rows(documents.document_rows(spark, root), *columns) == cells
    assert rows(documents.document_loads(spark, root), *columns) == cells


def test_assembled_text_has_the_emitted_tables_only(spark, root):
    text = export.assemble_documents(spark, root).filter("doc_id = 1").first().text
    assert text.split("\r\n") == [*LINES[:6], "@Object@General@", "@Table@1@", "@EndTable@", *LINES[8:12], *LINES[13:15], ""]


def test_template_check_flags(spark, data_root):
    by_template = {}
    for r in documents.template_check(spark, f"{data_root}/sf0.01").collect():
        by_template.setdefault(r.template_id, set()).add((r.param_key, r.found, r.has_loads))
    loads = {t: {h for _, _, h in v} for t, v in by_template.items()}
    assert loads[1] == {True} and loads[3] == {False} and loads[4] == {False}
    assert all(len(v) == 6 for v in by_template.values())
