"""Properties that must hold whatever the data: partitioning, consistency, round trips."""

import math
from hypothesis import strategies as st
from pyspark.sql import functions as F
from forcelab.operators import envelopes as env
from forcelab.operators import master as mst
from forcelab.plans import analysis
from forcelab.sources.tables import Sheets, read_sheets


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    sheets = read_sheets(spark, sf_small)
    shuffled = Sheets(*(t.repartition(7, F.rand(seed=3)) for t in sheets))
    a = env.governing_rows(mst.selected_rows(mst.build_master(sheets))).collect()
    b = env.governing_rows(mst.selected_rows(mst.build_master(shuffled))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_governing_values_equal_story_extremes(spark, sf_small):
    governing = analysis.governing_rows(spark, sf_small).collect()
    stories = analysis.story_envelope(spark, sf_small).collect()
    by_model = {}
    for s in stories:
        by_model.setdefault(s.model_id, []).append(s)
    names = {m.order: m for m in env.METRICS}
    for g in governing:
        metric = names[g.metric_order]
        value = getattr(g, metric.force)
        candidates = [getattr(s, metric.name) for s in by_model[g.model_id] if getattr(s, metric.name) is not None]
        if metric.kind == "max_pos":
            assert value == max(candidates)
        elif metric.kind == "min_neg":
            assert value == min(candidates)
        else:
            assert math.isclose(abs(value), max(candidates))


# Made-up document text for the test: kv and tabular blocks with arbitrary tokens.
token = st.text(alphabet=st.sampled_from(list("ab1.- ")), min_size=0, max_size=4)
kv_line = st.lists(token, min_size=1, max_size=5).map("\t".join)
header = st.lists(st.sampled_from(["LC", "Nf", "Mfy", "Comment"]), min_size=1, max_size=4).map("\t".join)
row = st.lists(token.filter(lambda t: t.strip()), min_size=1, max_size=4).map("\t".join)
kv_block = st.tuples(st.sampled_from(["General", "Geometry"]), st.lists(kv_line, max_size=3))
tab_block = st.tuples(st.just("S-CONCRETE Sectional Loads"), st.tuples(header, st.lists(row, max_size=3)).map(
    lambda hr: [hr[0], *hr[1]]))


def _document(preamble, blocks):
    lines = list(preamble)
    for name, data in blocks:
        lines += [f"@Object@{name}@", "@Table@1@", *data, "@EndTable@"]
    return "\r\n".join(lines) + "\r\n"
