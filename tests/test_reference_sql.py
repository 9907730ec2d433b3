"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import os

import pytest

from forcelab.plans import (
    analysis, analysis_sql, design, design_sql, documents, operations, operations_sql, selection, selection_sql,
)
from tests.helpers import assert_same, duck_connection

CASES = [
    ("coerce_forces", analysis.coerce_forces, analysis_sql.COERCE_FORCES_SQL),
    ("group_lists", analysis.group_lists, analysis_sql.GROUP_LISTS_SQL),
    ("with_connectivity", analysis.with_connectivity, analysis_sql.WITH_CONNECTIVITY_SQL),
    ("with_endpoints", analysis.with_endpoints, analysis_sql.WITH_ENDPOINTS_SQL),
    ("with_section", analysis.with_section, analysis_sql.WITH_SECTION_SQL),
    ("build_master_table", analysis.master_rows, analysis_sql.BUILD_MASTER_TABLE_SQL),
    ("story_envelope", analysis.story_envelope, analysis_sql.STORY_ENVELOPE_SQL),
    ("element_envelope", analysis.element_envelope, analysis_sql.ELEMENT_ENVELOPE_SQL),
    ("governing_rows", analysis.governing_rows, analysis_sql.GOVERNING_ROWS_SQL),
    ("wireframe", analysis.wireframe, analysis_sql.WIREFRAME_SQL),
    ("metric_series", analysis.metric_series, analysis_sql.METRIC_SERIES_SQL),
    ("force_segments", analysis.force_segments, analysis_sql.FORCE_SEGMENTS_SQL),
    ("metric_ranges", analysis.metric_ranges, analysis_sql.METRIC_RANGES_SQL),
    ("model_envelope", analysis.model_envelope, analysis_sql.MODEL_ENVELOPE_SQL),
    ("format_force_labels", analysis.format_force_labels, analysis_sql.FORMAT_FORCE_LABELS_SQL),
    ("element_governing_cases", analysis.element_governing_cases, analysis_sql.ELEMENT_GOVERNING_CASES_SQL),
    ("governing_case_counts", analysis.governing_case_counts, analysis_sql.GOVERNING_CASE_COUNTS_SQL),
    ("story_numbers", selection.story_numbers, analysis_sql.STORY_NUMBERS_SQL),
    ("story_axis", selection.story_axis, selection_sql.STORY_AXIS_SQL),
    ("facet_domain", selection.facet_domain, selection_sql.FACET_DOMAIN_SQL),
    ("group_domain", selection.group_domain, selection_sql.GROUP_DOMAIN_SQL),
    ("search_facet", selection.search_facet, selection_sql.SEARCH_FACET_SQL),
    ("default_selection", selection.default_selection, selection_sql.DEFAULT_SELECTION_SQL),
    ("numeric_profile", selection.numeric_profile, selection_sql.NUMERIC_PROFILE_SQL),
    ("value_profile", selection.value_profile, selection_sql.VALUE_PROFILE_SQL),
    ("filter_forces", selection.filter_forces, selection_sql.FILTER_FORCES_SQL),
    ("filter_range", selection.filter_range, selection_sql.FILTER_RANGE_SQL),
    ("filter_values", selection.filter_values, selection_sql.FILTER_VALUES_SQL),
    ("selection_counts", selection.selection_counts, selection_sql.SELECTION_COUNTS_SQL),
    ("searched_rows", selection.searched_rows, selection_sql.SEARCHED_ROWS_SQL),
    ("section_dimensions", design.section_dimensions, design_sql.SECTION_DIMENSIONS_SQL),
    ("export_elements", design.export_elements, design_sql.EXPORT_ELEMENTS_SQL),
    ("design_parameters", design.design_parameters, design_sql.DESIGN_PARAMETERS_SQL),
    ("sectional_loads", design.sectional_loads, design_sql.SECTIONAL_LOADS_SQL),
    ("export_paths", design.export_paths, design_sql.EXPORT_PATHS_SQL),
    ("export_path_audit", design.export_path_audit, design_sql.EXPORT_PATH_AUDIT_SQL),
    ("validate_workbooks", operations.validate_workbooks, operations_sql.VALIDATE_WORKBOOKS_SQL),
    ("force_data_quality", operations.force_data_quality, operations_sql.FORCE_DATA_QUALITY_SQL),
    ("load_takedown", operations.load_takedown, operations_sql.LOAD_TAKEDOWN_SQL),
    ("process_export_requests", operations.process_export_requests, operations_sql.PROCESS_EXPORT_REQUESTS_SQL),
    ("latest_design_files", documents.latest_design_files, operations_sql.LATEST_DESIGN_FILES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    root = f"{data_root}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    return root, duck_connection(root)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql):
    root, con = dataset
    assert_same(job(spark, root), con, sql) >= 0


def test_requests_joined_by_shuffle_match(spark, data_root):
    root = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(operations.process_export_requests(spark, root), duck_connection(root),
                    operations_sql.PROCESS_EXPORT_REQUESTS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cell_picks_are_the_governing_rows(spark, dataset):
    root, _ = dataset
    picks = selection.select_cells(spark, root).collect()
    governing = {(r.model_id, r.metric_order): r for r in analysis.governing_rows(spark, root).collect()}
    assert len(picks) == len(governing)
    for r in picks:
        g = governing[(r.model_id, r.pick_order)]
        assert (r.row_id, r.story, r.unique_name, r.output_case, r.p, r.m3) == (
            g.row_id, g.story, g.unique_name, g.output_case, g.p, g.m3)
