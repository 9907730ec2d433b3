"""Selections, exports and stored files of the seven-row model, through the jobs that users run."""

import pytest

from forcelab.operators import envelopes as env
from forcelab.operators import filters as flt
from forcelab.plans import analysis, design, export, operations, reports
from forcelab.sources import workbooks as wb
from forcelab.sources.tables import SCHEMAS, SHEET_TABLES
from tests import small_model
from tests.workbook_samples import xlsx_bytes


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """The model's tables, with the elements ``C/3`` and ``C_3`` that share a file name."""
    folder = str(tmp_path_factory.mktemp("model"))
    sheets = small_model.sheets(spark)
    twin = spark.createDataFrame([("m1", 7, "2F", "C_3", "DL", None, 0.0, "-1", "0", "0", "0", "0", "0")], SCHEMAS["column_forces"])
    grouped = spark.createDataFrame([("m1", 3, "Frame", "C_3", "Core")], SCHEMAS["group_assignments"])
    for name, table in zip(SHEET_TABLES, sheets):
        extra = {"column_forces": twin, "group_assignments": grouped}.get(name)
        (table.unionByName(extra) if extra else table).write.parquet(f"{folder}/{name}.parquet")
    # Design files and requests made up for the test.
    text = (small_model.EXPECTED_C1.replace("Comment\tExtra", "Comment\tMfz").replace("DL\t\r", "DL\t10\r")
            .replace("WL\t\r", "WL\t-12.00001\r").encode("latin-1"))
    files = [(i, "m1", path, None, text) for i, path in enumerate(["m1/Old/C1.SCO", "m1/None/C_3.SCO", "m1/Core/C_3.SCO", "m1/Gone/C_3.SCO", "m1/Core/X.SCO"])]
    requests = [(1, "m1", 1, ["Core"], ["2F", "B1"], None, None, "a"), (1, "m1", 1, ["Core"], ["2F", "B1"], None, None, "a"),
                (2, "m1", 9, None, None, [], None, "b"), (3, "other", 1, None, None, None, None, "c"), (4, "m1", 9, ["None"], None, None, None, "d")]
    tables = {"design_files": files, "export_requests": requests, "design_templates": [(1, "t", small_model.TEMPLATE.encode("latin-1"))],
              "workbooks": [("m1", "m1.xlsx", "1", "N, MM , C", [], 1, None, None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("chosen", [{}, {"groups": ["A/B"]}, {"groups": ["None"]}, {"groups": ["Core", "None"], "cases": ["DL"]}, {"stories": ["2F"]}, {"groups": []}])
def test_envelopes_follow_the_selection(spark, root, chosen):
    rows = flt.filter_forces(analysis.master_rows(spark, root), **chosen)
    for job, plain in ((analysis.story_envelope, env.story_envelope), (analysis.element_envelope, env.element_envelope), (analysis.governing_rows, env.governing_rows)):
        got, want = job(spark, root, **chosen), plain(rows)
        assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_ranges_follow_the_selection(spark, root):
    ranges = {r.metric: (r.lo, r.hi) for r in analysis.metric_ranges(spark, root, groups=["A/B"]).collect()}
    assert ranges["p_compression"] == (-100.0, -100.0) and ranges["p_tension"] == (40.0, 40.0)


def test_saved_selections(spark, root):
    rows = {(r.request_id, r.scope, r["item"], r.metric): (r.value, r.row_id) for r in operations.selection_envelopes(spark, root).collect()}
    assert {k[0] for k in rows} == {1, 4}
    assert rows[1, "model", None, "p_compression"] == (-250.0, 2) and rows[1, "model", None, "m3_abs"] == (30.0, 2)
    assert rows[1, "story", "2F", "v2_abs"] == (5.0, 0) and rows[1, "element", "C1", "t_abs"] == (3.0, 1)
    assert rows[1, "low", "B1", "p_compression"] == (-250.0, 2) and rows[1, "high", "2F", "p_compression"] == (-100.0, 0)
    assert {k[2] for k in rows if k[0] == 1 and k[1] == "element"} == {"C1", "C2"}
    assert {k[2] for k in rows if k[0] == 4 and k[1] == "element"} == {"C4"}


def test_unserved_and_empty_requests(spark, root):
    assert {(r.request_id, r.reason) for r in operations.unserved_requests(spark, root).collect()} == {
        (2, "unknown template"), (3, "unknown model"), (4, "unknown template")}
    assert operations.requests_selecting_nothing(spark, root).count() == 0
    assert {r.path for r in operations.process_export_requests(spark, root).collect()} == {"Core A_B/C1.SCO", "Core/C2.SCO", "Core/C_3.SCO"}


def test_files_of_elements_that_share_a_name(spark, root):
    rows = {r.path: (r.candidates, r.unique_name, r.file_loads, r.changed_loads, r.stale) for r in export.design_file_staleness(spark, root).collect()}
    assert rows == {"m1/Old/C1.SCO": (1, "C1", 2, 0, False), "m1/None/C_3.SCO": (2, "C/3", 2, 2, True), "m1/Core/C_3.SCO": (2, "C_3", 2, 2, True),
                    "m1/Gone/C_3.SCO": (2, None, 2, None, None), "m1/Core/X.SCO": (0, None, 2, None, None)}
    loads = export.replace_load_rows(spark, root).collect()
    assert sorted((r.doc_id, r.row_no) for r in loads) == [(0, 1), (0, 2), (1, 1), (2, 1)]
    names = {r.doc_id: r.new_raw for r in export.rewrite_param_lines(spark, root).collect() if "Member Name" in r.raw}
    assert {k: v.split("\t")[1] for k, v in names.items()} == {0: "C1", 1: "C/3", 2: "C_3"}
    assert export.refreshed_design_files(spark, root).count() == 5


def test_unknown_template_gives_no_files(spark, root):
    assert export.generate_design_files(spark, root, 7).count() == 0
    assert export.generate_design_files(spark, root).count() == 5


def test_lengths_in_declared_units(spark, root):
    rows = {r.unique_name: (r.length_unit, r.lu_mm) for r in design.export_elements_in_model_units(spark, root).collect()}
    assert rows["C1"] == ("mm", 3.5) and rows["C/3"] == ("mm", None)


def test_picked_cells_are_written(spark, root, tmp_path):
    rows = reports.picked_cells_csv(spark, root, out=str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [("m1", 1, "WL", 40.0, "2F"), ("m1", 2, "WL", 40.0, "2F")]
    assert (tmp_path / "m1.csv").read_text().splitlines() == ["Output Case,P,Story", "WL,40.0,2F", "WL,40.0,2F"]


def test_workbooks_read_back_and_incomplete_ones_are_errors(spark, tmp_path):
    def book(name, sheets):
        (tmp_path / name).mkdir()
        (tmp_path / name / "m1.xlsx").write_bytes(xlsx_bytes(sheets))
        return wb.read_workbooks(spark, str(tmp_path / name))

    full = {s: [(1, ["title"]), (2, list(c.values())), (3, [""]), (4, ["1"] * len(c))] for s, c in wb.SHEET_COLUMNS.items()}
    assert [t.count() for t in book("full", full)] == [1] * 5
    row = book("again", full).points.first()
    assert (row.model_id, row.row_id, row.point_id, row.x) == ("m1", 4, "1", 1.0)
    points = "Point Object Connectivity"
    for name, sheets in (("sheet", {s: r for s, r in full.items() if s != points}), ("column", full | {points: [(2, ["UniqueName", "X", "Y"]), (4, ["1"])]})):
        with pytest.raises(Exception, match="is missing or lacks the columns"):
            book(name, sheets).points.collect()


def test_stored_workbook_files_load_beside_damaged_and_incomplete_ones(spark):
    # Invented workbooks; one is cut off on purpose.
    full = {s: [(1, ["title"]), (2, list(c.values())[::-1]), (3, [""]), (4, ["7"] * len(c)), (5, ["8"])] for s, c in wb.SHEET_COLUMNS.items()}
    points = "Point Object Connectivity"
    contents = [xlsx_bytes(full), xlsx_bytes(full)[:900], xlsx_bytes({s: r for s, r in full.items() if s != points}),
                xlsx_bytes(full | {points: [(2, ["UniqueName", "X", "Y"]), (4, ["1"])]}), None]
    files = spark.createDataFrame([(i, f"m{i}", f"book {i}.xlsx", bytearray(c) if c else None) for i, c in enumerate(contents)],
                                  "file_id bigint, model_id string, file_name string, content binary")
    parsed = wb.parse_files(files)
    rows = wb.typed_rows(parsed.rows)
    assert {(r.model_id, r.sheet, r.row_id) for r in rows.collect()} == {("m0", s, n) for s in full for n in (4, 5)} and rows.count() == 10
    first = rows.filter((rows.sheet == points) & (rows.row_id == 4)).first()
    assert (first.point_id, first.x, first.y, first.z, first.story) == ("7", 7.0, 7.0, 7.0, None)
    reasons = {r.file_id: r.reason for r in parsed.unusable.collect()}
    assert set(reasons) == {1, 2, 3, 4} and points in reasons[2] and "['Z']" in reasons[3]
