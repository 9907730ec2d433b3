"""Column schedules, load combinations, changes of design files and loads of workbook files against plain restatements."""

import datetime
import itertools
from collections import defaultdict

import pytest

from forcelab.operators import combinations, stacks
from forcelab.plans import analysis, documents, operations
from forcelab.schema import METRIC_NAMES
from forcelab.sources import workbooks as wb
from forcelab.sources.tables import SCHEMAS
from tests import small_model
from tests.workbook_samples import xlsx_bytes


def test_runs_of_one_section(spark):
    #: Element, height, section, largest tension; made up. B1 lacks a section, as does B2 above it; A returns to its first section.
    rows = [("A1", 0.0, "C40", 5.0), ("A2", 3.0, "C40", 9.0), ("A3", 6.0, "C30", None), ("A4", 9.0, "C40", 1.0), ("A5", None, "C40", 99.0),
            ("B1", 0.0, None, 2.0), ("B2", 0.0, None, 1.0), ("B3", 3.0, "C40", 4.0), ("X1", 0.0, "C40", 7.0)]
    values = ", ".join(f"{m} double" for m in METRIC_NAMES)
    elements = spark.createDataFrame([("M", e, z, f"S{e[1]}", s, *[p] * 7) for e, z, s, p in rows],
                                     f"model_id string, unique_name string, zi double, story string, analysis_section string, {values}")
    lines = spark.createDataFrame([("M", e, e[0] + "1", 4) for e, *_ in rows if e != "X1"], "model_id string, unique_name string, stack_id string, stack_size int")
    found = stacks.column_schedule(elements, lines).orderBy("stack_id", "run_no").collect()
    assert [(r.stack_id, r.run_no, r.analysis_section, r.from_element, r.from_story, r.to_element, r.to_story, r.elements, r.p_tension) for r in found] == [
        ("A1", 1, "C40", "A1", "S1", "A2", "S2", 2, 9.0), ("A1", 2, "C30", "A3", "S3", "A3", "S3", 1, None), ("A1", 3, "C40", "A4", "S4", "A4", "S4", 1, 1.0),
        ("B1", 1, None, "B1", "S1", "B2", "S2", 2, 2.0), ("B1", 2, "C40", "B3", "S3", "B3", "S3", 1, 4.0)]


def test_schedule_covers_the_stack_envelope(spark, sf_tiny):
    schedule, envelope = (job(spark, sf_tiny).collect() for job in (operations.column_schedule, operations.stack_envelope))
    located = {(r.model_id, r.unique_name): r.zi for r in analysis.element_envelope(spark, sf_tiny).collect()}
    incomplete = {(r.model_id, r.stack_id) for r in operations.column_stacks(spark, sf_tiny).collect() if located.get((r.model_id, r.unique_name), 0) is None}
    runs = defaultdict(list)
    for r in schedule:
        runs[r.model_id, r.stack_id].append(r)
    assert len(envelope) > 5
    for whole in envelope:
        own = runs[whole.model_id, whole.stack_id]
        if (whole.model_id, whole.stack_id) not in incomplete:
            assert sum(r.elements for r in own) == whole.elements
            for name in METRIC_NAMES:
                values = [r[name] for r in own if r[name] is not None]
                assert whole[name] == ((min if name == "p_compression" else max)(values) if values else None)


def test_combined_cases_match_plain_sums(spark, sf_tiny):
    factors = {"A": {"dead": 1.2, "LIVE": 1.6}, "B": {"Dead": 0.9, "Wind X+": -1.0}, "C": {"RSX": 1.0}, "none": {"No such case": 1.0}}
    records = analysis.coerce_forces(spark, sf_tiny).drop("bad_cells")
    stations = spark.read.parquet(f"{sf_tiny}/column_forces.parquet").select("model_id", "row_id", "station").distinct()
    records = records.join(stations, ["model_id", "row_id"])
    values = defaultdict(list)
    for r in records.collect():
        if None not in (r.unique_name, r.output_case, r.station):
            for force in ("p", "m3"):
                if r[force] is not None:
                    values[r.model_id, r.unique_name, r.station, force, r.output_case.lower()].append(r[force])
    want = {}
    for (model, element, station, force), name in itertools.product({k[:4] for k in values}, factors):
        shares = [[f * v for v in values.get((model, element, station, force, case.lower()), ())] for case, f in factors[name].items()]
        if all(shares):
            want[model, element, station, name, force] = (sum(map(min, shares)), sum(map(max, shares)))
    found = combinations.combine_load_cases(records, factors).filter("force in ('p', 'm3')").collect()
    got = {(r.model_id, r.unique_name, r.station, r.combination, r.force): (r.lo, r.hi) for r in found}
    assert len(found) == len(got) > 100 and {k[3] for k in got} == {"A", "B", "C"}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)


def test_changes_between_versions(spark, tmp_path):
    def text(*tables):
        return "".join(f"@Object@{name}@\r\n@Table@1@\r\n{body}\r\n@EndTable@\r\n" for name, body in tables)

    loads = "S-CONCRETE Sectional Loads"
    versions = [(1, "a", 1, text(("Size", "B\t3000\tH\t 5"), (loads, "LC\tN\r\n1\t7"))), (4, "a", 3, text(("Size", "H\t6\tB\t3000.0"), ("Size", "B\t9"), (loads, "LC\tN\r\n1\t7.0\r\n2\tx"))),
                (2, "a", 3, text(("Size", "B\t3000\r\nH\t5 "), (loads, "LC\tN\r\n1\t 7")).replace("\r\n", "\n")), (3, "b", 1, text(("Size", "B\t1")))]
    rows = [(i, "M", path, datetime.datetime(2024, 1, day), bytearray(body, "latin-1")) for i, path, day, body in versions]
    spark.createDataFrame(rows, SCHEMAS["design_files"]).write.parquet(f"{tmp_path}/design_files.parquet")
    assert sorted(tuple(r) for r in documents.design_file_changes(spark, str(tmp_path)).collect()) == [
        (4, 2, "a", loads, 2, "LC", None, "2"), (4, 2, "a", loads, 2, "N", None, "x"), (4, 2, "a", "Size", 0, "H", "5", "6")]


def test_workbook_files_load_into_master_rows(spark, tmp_path):
    """The small model as invented workbooks: two for one model, and one that is cut off."""
    data = {"Element Forces - Columns": [[r[1], r[2], r[3], *r[4:]] for r in small_model.FORCES], "Column Object Connectivity": [r[1:] for r in small_model.CONNECTIVITY],
            "Point Object Connectivity": [r[1:] for r in small_model.POINTS], "Frame Assigns - Summary": [[r[1], r[3]] for r in small_model.SECTIONS],
            "Group Assignments": [r[2:] for r in small_model.GROUPS]}
    headers = {s: [t for t in columns.values() if t not in wb.OPTIONAL] for s, columns in wb.SHEET_COLUMNS.items()}
    book = xlsx_bytes({s: [(2, headers[s]), *((4 + i, [None if v is None else str(v) for v in row]) for i, row in enumerate(rows))] for s, rows in data.items()})
    now = datetime.datetime(2024, 1, 1)
    files = [(i, "m1", f"{i}.xlsx", now, bytearray(content)) for i, content in enumerate((book, book, book[:500]))]
    spark.createDataFrame(files, SCHEMAS["workbook_files"]).write.parquet(f"{tmp_path}/workbook_files.parquet")
    for _ in range(2):  # loading again replaces
        found = operations.load_workbook_files(spark, str(tmp_path), str(tmp_path / "out")).collect()
    want = {(r.row_id + 4, r.story, r.unique_name, r.group_name, r.p, r.zi, r.analysis_section) for r in
            operations.mst.build_master(small_model.sheets(spark)).collect()}
    for i in (0, 1):
        assert {(r.row_id, r.story, r.unique_name, r.group_name, r.p, r.zi, r.analysis_section) for r in found if r.file_id == i} == want
    assert len(found) == 2 * len(want) and {r.model_id for r in found} == {"m1"}
    assert [r.file_id for r in spark.read.parquet(str(tmp_path / "out/unusable")).collect()] == [2]
