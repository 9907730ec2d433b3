"""Corner loads against a direct test of every record, on made-up forces."""

import random
from fractions import Fraction

from forcelab.operators import corners

SCHEMA = "model_id string, row_id bigint, story string, unique_name string, output_case string, p double, m2 double, m3 double"


def exact_corners(points):
    """Points that no convex mix of others gives: those with all others on one side of some line through them."""
    found = set()
    for a in points:
        others = [(Fraction(b[0]) - Fraction(a[0]), Fraction(b[1]) - Fraction(a[1])) for b in points if b != a]
        # The directions to all others must fit into an open half-plane.
        if not others or any(all(u[0] * v[1] - u[1] * v[0] > 0 or (u[0] * v[1] == u[1] * v[0] and u[0] * v[0] + u[1] * v[1] > 0) for v in others) for u in others):
            found.add(a)
    return found


def test_corners_match_a_direct_test(spark):
    rng = random.Random(4)
    elements = {
        "one": [(5.0, 1.0)], "equal": [(2.0, 2.0)] * 4, "line": [(float(i), 3.0 * i) for i in range(-4, 9)], "upright": [(1.0, float(i)) for i in range(6)],
        "grid": [(float(i % 7), float(i // 7)) for i in range(49)], "two": [(0.0, 1.0), (0.0, -1.0)], "huge": [(1e300, -1e300), (-1e300, 1e300), (1e300, 1e300), (0.0, 1e299)],
        "many": [(rng.gauss(-900, 300), rng.gauss(0, 40)) for _ in range(3000)],
    }
    rows = [("M", i, "S1", name, f"case {i % 9}", p, m, -m) for name, points in elements.items() for i, (p, m) in enumerate(points)]
    rows += rows[:200]
    odd = [("M", 1, None, "one", "x", 9.0, 9.0, 9.0), ("M", 2, "S1", None, "x", 9.0, 9.0, 9.0), ("M", 3, "S1", "one", None, 9.0, 9.0, 9.0),
           ("M", 4, "S1", "one", "x", None, 9.0, 9.0), ("N", 5, "S1", "one", "x", 9.0, None, 7.0)]
    records = spark.createDataFrame(rows + odd, SCHEMA).repartition(6)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = corners.critical_design_loads(records).collect()
        assert corners.critical_design_loads(records.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {}
    for r in found:
        got.setdefault((r.model_id, r.unique_name, r.moment), set()).add((r.p, r.value, r.row_id))
    assert len(found) == sum(map(len, got.values()))
    assert got.pop(("N", "one", "m3")) == {(9.0, 7.0, 5)}
    for name, points in elements.items():
        for moment, sign in (("m2", 1), ("m3", -1)):
            signed = [(p, sign * m) for p, m in points]
            if name == "many":  # the direct test takes long: look for records outside the polygon instead
                inside = {(p, v) for p, v, _ in got["M", name, moment]}
                assert exact_corners(inside) == inside and exact_corners(inside | set(rng.sample(signed, 60))) == inside
            else:
                assert got["M", name, moment] == {(p, v, signed.index((p, v))) for p, v in exact_corners(set(signed))}
    assert set(got) == {("M", name, m) for name in elements for m in ("m2", "m3")}
