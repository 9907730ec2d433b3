"""Scalar expressions on hand-derived cases."""

import math

import pytest
from pyspark.sql import functions as F
from forcelab.functions.numbers import parse_force, typed_cell
from forcelab.functions.sections import section_dims
from forcelab.operators import filters as flt
from forcelab.operators import master as mst
from tests import small_model


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_section_sizes(spark):
    names = ["C400x600", "D750", "C30-400x600", "0.5x0.6", "COL", None]
    got = [(r.b, r.h, r.digit_runs) for r in _one_column(spark, names, section_dims)]
    assert got == [(400, 600, 2), (750, 750, 1), (30, 400, 3), (0, 5, 4), (500, 500, 0), (500, 500, 0)]


def test_force_cells(spark):
    # Made-up raw cells covering the spreadsheet junk seen in exports.
    cells = ["12.5", " -3 ", "1e3", "#VALUE!", "N/A", "1,234.5", "12.5 kN", "inf", "NaN", "1e400", "", "٣", None, ".5", "5."]
    want = [12.5, -3.0, 1000.0, None, None, None, None, None, None, None, None, None, None, 0.5, 5.0]
    assert _one_column(spark, cells, parse_force) == want


def test_typed_cells(spark):
    cells = ["007", "1.0", "1e3", "1_000", "3F", "1,000", " ", "nan", "-inf"]
    got = [(r.kind, r.int_value, r.float_value, r.text_value) for r in _one_column(spark, cells, typed_cell)]
    assert got[:6] == [("int", 7, None, None), ("float", None, 1.0, None), ("float", None, 1000.0, None),
                       ("int", 1000, None, None), ("text", None, None, "3F"), ("text", None, None, "1,000")]
    assert got[6] == ("text", None, None, "")
    assert got[7][0] == "float" and math.isnan(got[7][2])
    assert got[8] == ("float", None, float("-inf"), None)


def test_empty_selection_keeps_nothing(spark):
    master = mst.build_master(small_model.sheets(spark))
    assert flt.filter_forces(master, groups=[]).count() == 0
    assert flt.filter_forces(master, cases=[]).count() == 0
    assert flt.filter_forces(master, stories=["2F"], cases=["WL"]).count() == 1
