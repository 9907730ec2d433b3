"""Column stacks, sketches and box-plot statistics against direct computations."""

import math
import os
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from forcelab.operators import stacks
from forcelab.plans import analysis, operations, selection
from forcelab.schema import METRIC_NAMES, REQUIRED_SHEETS
from forcelab.sources.tables import SCHEMAS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _stacks_by_union_find(conn: pd.DataFrame) -> dict:
    rows = conn.dropna(subset=["unique_name", "pt_i", "pt_j"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for model, part in rows.groupby("model_id"):
        bottoms = defaultdict(set)
        for name, pt_i in zip(part["unique_name"], part["pt_i"]):
            bottoms[pt_i].add(name)
        for name, pt_j in zip(part["unique_name"], part["pt_j"]):
            find((model, name))
            for other in bottoms.get(pt_j, ()):
                parent[find((model, name))] = find((model, other))
    members = defaultdict(list)
    for key in {(m, n) for m, n in zip(rows["model_id"], rows["unique_name"])}:
        members[find(key)].append(key[1])
    out = {}
    for root_key, names in members.items():
        for name in names:
            out[(root_key[0], name)] = (min(names), len(names))
    return out


def test_column_stacks_are_not_sent_through_the_driver(spark):
    ends = [("m1", i, f"C{i}", 3.0, f"p{i}", f"p{i + 1}") for i in range(9)]
    found = stacks.column_stacks(spark.createDataFrame(ends, SCHEMAS["column_connectivity"]))
    assert {(r.stack_id, r.stack_size) for r in found.collect()} == {("C0", 9)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_column_stacks_match_union_find(spark, root):
    conn = pq.read_table(f"{root}/column_connectivity.parquet").to_pandas()
    got = {(r.model_id, r.unique_name): (r.stack_id, r.stack_size)
           for r in operations.column_stacks(spark, root).collect()}
    assert got == _stacks_by_union_find(conn)


def test_stack_envelopes_are_extremes_of_their_elements(spark, root):
    stack_of = _stacks_by_union_find(pq.read_table(f"{root}/column_connectivity.parquet").to_pandas())
    want = defaultdict(list)
    for r in analysis.element_envelope(spark, root).collect():
        if (r.model_id, r.unique_name) in stack_of:
            want[r.model_id, stack_of[r.model_id, r.unique_name][0]].append(r)
    found = {(r.model_id, r.stack_id): r for r in operations.stack_envelope(spark, root).collect()}
    assert set(found) == set(want)
    for key, elements in want.items():
        assert found[key].elements == len(elements)
        for name in METRIC_NAMES:
            values = [e[name] for e in elements if e[name] is not None]
            assert found[key][name] == ((min if name == "p_compression" else max)(values) if values else None)


def test_rejected_workbooks_name_the_missing_sheets(spark, root):
    books = pq.read_table(f"{root}/workbooks.parquet").to_pandas()
    missing = {m: [s for s in REQUIRED_SHEETS if s not in list(sheets if sheets is not None else ())] for m, sheets in zip(books.model_id, books.sheets)}
    found = {r.model_id: (r.missing_sheets, r.reason) for r in operations.rejected_workbooks(spark, root).collect()}
    assert found == {m: (names, "missing sheets: " + "; ".join(names)) for m, names in missing.items() if names}


def test_quantiles_within_rank_tolerance(spark, root):
    exact = analysis.coerce_forces(spark, root).toPandas()
    exact = exact[exact["story"].notna()]
    got = operations.approx_force_quantiles(spark, root).collect()
    assert got
    for r in got:
        values = sorted(exact.loc[(exact.model_id == r.model_id) & (exact.story == r.story), r.force].dropna())
        assert r.n == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * r.n


def test_group_elements_close_to_exact(spark, root):
    master = analysis.master_rows(spark, root).select("model_id", "group_name", "unique_name").toPandas()
    domain = selection.group_domain(spark, root).toPandas()
    got = {(r.model_id, r.group_value): r.approx_elements for r in operations.approx_group_elements(spark, root).collect()}
    for model, value in zip(domain.model_id, domain.group_value):
        rows = master[(master.model_id == model)
                      & master.group_name.map(lambda g: value in str(g).split(", "))]
        exact = rows.unique_name.dropna().nunique()
        approx = got.get((model, value), 0)
        assert abs(approx - exact) <= (1 if exact < 30 else 0.03 * exact)


def test_metric_distribution_formula(spark, root):
    series = analysis.metric_series(spark, root).toPandas()
    got = {(r.model_id, r.metric): r for r in analysis.metric_distribution(spark, root).collect()}
    for (model, metric), part in series.groupby(["model_id", "metric"]):
        v = sorted(part["value"])
        n = len(v)

        def q(p):
            x = min(max(p * n - 0.5, 0.0), n - 1)
            lo, hi = math.floor(x), math.ceil(x)
            return v[lo] + (v[hi] - v[lo]) * (x - lo)

        q1, med, q3 = q(0.25), q(0.5), q(0.75)
        iqr = q3 - q1
        low = min(x for x in v if x >= q1 - 1.5 * iqr)
        high = max(x for x in v if x <= q3 + 1.5 * iqr)
        row = got[(model, metric)]
        assert row.n == n
        for a, b in ((row.q1, q1), (row.median, med), (row.q3, q3), (row.lower_whisker, low),
                     (row.upper_whisker, high)):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        assert row.outliers == sum(1 for x in v if x < low or x > high)


def test_load_takedown_counts_each_supported_element_once(spark):
    """A bears B at two points, itself at one, and C; D bears nothing."""
    ends = [("A", "0", "1"), ("A", "9", "2"), ("A", "2", "8"), ("B", "1", "3"), ("B", "2", "4"), ("C", "1", "5"), ("D", "5", "6"), ("D", None, "1")]
    connectivity = spark.createDataFrame([("m", *e) for e in ends], "model_id string, unique_name string, pt_i string, pt_j string")
    forces = spark.createDataFrame(
        [("m", "A", "dead", -9.0), ("m", "A", "dead", -10.0), ("m", "B", "dead", -4.0), ("m", "C", "dead", -1.0), ("m", "D", "dead", None),
         ("m", "D", "live", -2.0), ("m", "C", "live", -3.0), ("m", None, "dead", -99.0)], "model_id string, unique_name string, output_case string, p double")
    got = {(r.unique_name, r.output_case): (r.p, r.n_above, r.p_above, r.added) for r in stacks.load_takedown(forces, connectivity).collect()}
    assert got == {("A", "dead"): (-10.0, 2, -5.0, -5.0), ("B", "dead"): (-4.0, 0, 0.0, -4.0), ("C", "dead"): (-1.0, 0, 0.0, -1.0),
                   ("C", "live"): (-3.0, 1, -2.0, -1.0), ("D", "live"): (-2.0, 0, 0.0, -2.0)}
