"""A seven-row model with hand-derived expectations, built as DataFrames."""

from __future__ import annotations

from forcelab.sources.tables import SCHEMAS, Sheets

FORCES = [
    # row_id, story, unique_name, output_case, p, t, v2, v3, m2, m3
    (0, "2F", "C1", "DL", "-100", "1", "-5", "2", "10", "-20"),
    (1, "2F", "C1", "WL", "40", "-3", "5", "-8", "-12", "15"),
    (2, "B1", "C2", "DL", "-250", "0", "4", "1", "6", "30"),
    (3, "B1", "C2", "WL", "bad", "2", "-9", "3", "-7", "-30"),
    (4, "Roof", "C/3", "DL", "0", "0.5", "1", "-1", "2", "3"),
    (5, None, "C1", "DL", "-999", "9", "99", "99", "99", "99"),
    (6, "GF", "C4", "DL", "-10", "0", "0", "0", "0", "0"),
]
CONNECTIVITY = [(0, "C1", 3.5, "p1", "p2"), (1, "C2", 4.0, "p3", "p1"), (2, "C4", 3.0, "p2", "p9")]
POINTS = [(0, "p1", 0.0, 0.0, 0.0), (1, "p2", 0.0, 0.0, 3.5), (2, "p3", 0.0, 0.0, -4.0)]
SECTIONS = [(0, "C1", "Column", "C400x600"), (1, "C2", "Column", "D750"), (2, "C4", "Column", "C30-400x600")]
GROUPS = [(0, "Frame", "C1", "Core"), (1, "Frame", "C1", "A/B"), (2, "Frame", "C2", "Core")]

# A made-up design-file template: markers as the design program writes them,
# invented object names, and a loads table with one extra column.
TEMPLATE = "\r\n".join([
    "preamble",
    "@Object@Ids@",
    "@Table@1@",
    "Member Name\t old\tCm bcol\t1",
    "@EndTable@",
    "dropped line",
    "@Object@Section@",
    "@Table@3@",
    "LuYY\t 1",
    "\tCm bcol\t 300\tCm hcol\t 300\tKeep\t 1.50",
    "LuYY\t 2\tCm D",
    "@EndTable@",
    "@Object@S-CONCRETE Sectional Loads@",
    "@Table@1@",
    "LC\tNf\tMfy\tComment\tExtra",
    "1\t0\t0\told\tx",
    "@EndTable@",
]) + "\r\n"

EXPECTED_C1 = "\r\n".join([
    "preamble",
    "@Object@Ids@",
    "@Table@1@",
    "Member Name\tC1\tCm bcol\t400",
    "@EndTable@",
    "@Object@Section@",
    "@Table@3@",
    "LuYY\t 1",
    "\tCm bcol\t 400\tCm hcol\t 600\tKeep\t 1.50",
    "LuYY\t 3500\tCm D",
    "@EndTable@",
    "@Object@S-CONCRETE Sectional Loads@",
    "@Table@1@",
    "LC\tNf\tMfy\tComment\tExtra",
    "1\t-100.0\t-20.0\tDL\t",
    "2\t40.0\t15.0\tWL\t",
    "@EndTable@",
]) + "\r\n"


def _rows(model, rows):
    return [(model, *r) for r in rows]


def sheets(spark, models=("m1",)) -> Sheets:
    forces, conn, pts, secs, grps = [], [], [], [], []
    for m in models:
        forces += [(m, r[0], r[1], r[2], r[3], None, 0.0, *r[4:]) for r in FORCES]
        conn += _rows(m, CONNECTIVITY)
        pts += _rows(m, POINTS)
        secs += _rows(m, SECTIONS)
        grps += _rows(m, GROUPS)
    return Sheets(
        spark.createDataFrame(forces, SCHEMAS["column_forces"]),
        spark.createDataFrame(conn, SCHEMAS["column_connectivity"]),
        spark.createDataFrame(pts, SCHEMAS["point_coords"]),
        spark.createDataFrame(secs, SCHEMAS["frame_sections"]),
        spark.createDataFrame(grps, SCHEMAS["group_assignments"]),
    )
