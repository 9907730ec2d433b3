"""Hand-derived results for the seven-row model."""

from pyspark.sql import functions as F
from forcelab.operators import envelopes as env
from forcelab.operators import facets as fac
from forcelab.operators import filters as flt
from forcelab.operators import master as mst
from tests import small_model


def _master(spark, models=("m1",)):
    return mst.build_master(small_model.sheets(spark, models))


def test_master_rows_and_groups(spark):
    master = _master(spark)
    assert master.count() == 7
    groups = {r.unique_name: r.group_name for r in master.select("unique_name", "group_name").distinct().collect()}
    assert groups == {"C1": "Core, A/B", "C2": "Core", "C/3": "None", "C4": "None"}
    assert flt.filter_forces(master).count() == 6


def test_story_envelope(spark):
    got = {r.story: r for r in env.story_envelope(mst.selected_rows(_master(spark))).collect()}
    assert set(got) == {"B1", "GF", "2F", "Roof"}
    b1 = got["B1"]
    assert (b1.story_num, b1.story_label, b1.p_tension, b1.p_compression) == (-1, "B1", None, -250.0)
    assert (b1.t_abs, b1.v2_abs, b1.v3_abs, b1.m2_abs, b1.m3_abs) == (2, 9, 3, 7, 30)
    assert (got["GF"].story_num, got["GF"].story_label) == (0, "G")
    two = got["2F"]
    assert (two.story_num, two.p_tension, two.p_compression, two.v3_abs, two.m3_abs) == (2, 40, -100, 8, 20)
    roof = got["Roof"]
    assert (roof.story_num, roof.story_label, roof.p_tension, roof.p_compression, roof.t_abs) == (
        999, "Roo", None, None, 0.5)


def test_governing_rows_pick_first_row_on_ties(spark):
    rows = env.governing_rows(mst.selected_rows(_master(spark))).orderBy("metric_order").collect()
    assert [r.row_id for r in rows] == [1, 2, 1, 3, 1, 1, 2]
    assert rows[0].maximum_type == "P(T) [Max Axial Tension]"
    assert rows[6].m3 == 30.0


def test_elements_wireframe_and_segments(spark):
    rows = mst.selected_rows(_master(spark))
    assert sorted(r.unique_name for r in env.element_envelope(rows).collect()) == ["C1", "C2", "C4"]
    assert sorted(r.unique_name for r in env.wireframe(rows).collect()) == ["C1", "C2", "C4"]
    segments = env.force_segments(env.element_envelope(rows))
    assert sorted({r.unique_name for r in segments.collect()}) == ["C1", "C2"]
    ranges = {r.metric: r for r in env.metric_ranges(env.story_envelope(rows)).collect()}
    assert (ranges["p_compression"].lo, ranges["p_compression"].hi) == (-250.0, -10.0)
    assert ranges["p_tension"].label == "40.00"


def test_domains(spark):
    master = _master(spark)
    groups = [r.group_value for r in fac.group_domain(master).orderBy("position").collect()]
    assert groups == ["A/B", "Core", "None"]
    facets = fac.facet_domain(small_model.sheets(spark).forces).orderBy("facet", "position").collect()
    assert [r.facet_value for r in facets if r.facet == "story"] == ["2F", "B1", "GF", "Roof"]
    assert [r.facet_value for r in facets if r.facet == "output_case"] == ["DL", "WL"]


def test_models_never_meet(spark):
    master = _master(spark, ("m1", "m2"))
    assert master.count() == 14
    assert master.filter(F.col("group_name") == "Core, A/B").count() == 6


def test_facet_selection_table_filters_rows(spark):
    master = _master(spark)
    chosen = spark.createDataFrame(
        [("m1", "group", "A/B"), ("m1", "story", "2F"), ("m1", "output_case", "WL"), ("m1", "output_case", "DL")],
        "model_id string, facet string, facet_value string")
    rows = flt.apply_facet_selection(master, chosen).collect()
    assert sorted(r.row_id for r in rows) == [0, 1]


def test_custom_bounds_replace_computed_ones(spark):
    rows = mst.selected_rows(_master(spark))
    ranges = {r.metric: r for r in env.metric_ranges(env.story_envelope(rows), overrides={"t_abs": (-1000, 1000)}).collect()}
    assert (ranges["t_abs"].lo, ranges["t_abs"].hi) == (-1000.0, 1000.0)
    assert (ranges["p_compression"].lo, ranges["p_compression"].hi) == (-250.0, -10.0)


def test_design_folder_reader(spark, tmp_path):
    from forcelab.plans import documents as docplans
    from forcelab.sources.design_folder import read_design_folder

    folder = tmp_path / "export" / "m1" / "Core"
    folder.mkdir(parents=True)
    (folder / "C1.SCO").write_bytes(small_model.EXPECTED_C1.encode("latin-1"))
    files = read_design_folder(spark, str(tmp_path / "export")).collect()
    assert [(r.model_id, r.path) for r in files] == [("m1", "m1/Core/C1.SCO")]
    assert files[0].content.decode("latin-1") == small_model.EXPECTED_C1
    assert docplans.latest_files(read_design_folder(spark, str(tmp_path / "export"))).count() == 1


def test_si_envelope_scales_by_declared_units(spark, sf_small):
    from forcelab.plans import analysis

    raw = {r.model_id: r for r in analysis.model_envelope(spark, sf_small).collect()}
    si = {r.model_id: r for r in analysis.model_envelope_si(spark, sf_small).collect()}
    scale = {"kN, m, C": (1.0, 1.0), "N, mm, C": (0.001, 1e-6), "kip, ft, F": (4.4482216152605, 4.4482216152605 * 0.3048)}
    for model, row in si.items():
        force, moment = scale[row.units]
        for name, factor in (("p_compression", force), ("v2_abs", force), ("t_abs", moment), ("m3_abs", moment)):
            a, b = getattr(row, name), getattr(raw[model], name)
            assert (a is None and b is None) or abs(a - b * factor) <= 1e-9 * max(1.0, abs(a))


def test_column_filters_chain_on_previous_results(spark):
    report = flt.report_table(flt.filter_forces(_master(spark)))
    out = flt.apply_column_filters(report, [("p", (-150.0, 50.0)), ("analysis_section",), ("length",)])
    # p in range keeps rows 0, 1, 4, 6; a section is needed (drops row 4); length then keeps rows 0, 1, 6.
    assert sorted(r.row_id for r in out.collect()) == [0, 1, 6]
    chosen = flt.apply_column_filters(report, [("group_name", ["None"]), ("story", None)])
    assert sorted(r.row_id for r in chosen.collect()) == [4, 6]


def test_select_cells_keeps_pick_order_and_columns(spark):
    report = flt.report_table(flt.filter_forces(_master(spark)))
    picks = spark.createDataFrame([("m1", 3, 1), ("m1", 0, 2)], "model_id string, row_id bigint, pick_order int")
    out = flt.select_cells(report, picks, ["story", "p"]).orderBy("pick_order").collect()
    assert [(r.row_id, r.story, r.p) for r in out] == [(3, "B1", None), (0, "2F", -100.0)]
    assert out[0].__fields__[-2:] == ["story", "p"]


def test_repeated_records_are_dealt_out_before_they_are_compared(spark):
    forces = small_model.sheets(spark).forces
    typed = mst.coerce_forces(forces.unionByName(forces))
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert typed.count() == len(small_model.FORCES)


def test_named_force_records_keep_all_their_parts(spark):
    named, _ = mst.distinct_records(small_model.sheets(spark).forces)
    assert named.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert named.count() == 7
