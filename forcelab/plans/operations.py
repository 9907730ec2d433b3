"""Jobs for data quality, approximate statistics, column stacks and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelab.functions.numbers import parse_force
from forcelab.operators import approx, combinations, corners, quality, requests, stacks
from forcelab.operators import design as dsg
from forcelab.operators import generate as gen
from forcelab.operators import envelopes as env
from forcelab.operators import master as mst
from forcelab.plans.analysis import element_envelope
from forcelab.plans.documents import templates
from forcelab.schema import FORCES
from forcelab.session import scratch_path, stored
from forcelab.sources import workbooks as wb
from forcelab.sources.tables import FILE_MASTER_SCHEMA, read_sheets, read_table, read_written


def validate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each received workbook by its five required sheets."""
    return quality.validate_workbooks(read_table(spark, root, "workbooks"))


def rejected_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list: rejected workbooks with the missing sheets as reason."""
    workbooks = read_table(spark, root, "workbooks")
    return quality.quarantine(quality.validate_workbooks(workbooks), workbooks)


def strip_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every complete workbook file, with their sheet's header and without title and units."""
    return wb.parse_files(read_table(spark, root, "workbook_files")).rows


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all five sheets of every complete workbook file."""
    return wb.typed_rows(strip_report_rows(spark, root))


def unread_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Workbook files that are damaged or lack a sheet or column, with the reason."""
    return wb.parse_files(read_table(spark, root, "workbook_files")).unusable


def force_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per model, counts of the defects that silently change results."""
    return quality.force_data_quality(*read_sheets(spark, root))


def approx_force_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles per model, story and force (mergeable sketch)."""
    return approx.approx_force_quantiles(mst.coerce_forces(read_table(spark, root, "column_forces")))


def approx_group_elements(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct elements per model and single group name."""
    groups = mst.group_lists(read_table(spark, root, "group_assignments"))
    return approx.approx_group_elements(approx.element_groups(read_table(spark, root, "column_forces"), groups))


def column_stacks(spark: SparkSession, root: str) -> DataFrame:
    """Each element's column stack (elements linked end to end) and its size."""
    return stacks.column_stacks(read_table(spark, root, "column_connectivity"))


def stack_envelope(spark: SparkSession, root: str) -> DataFrame:
    """The seven force extremes per column stack, merged from element envelopes."""
    elements = element_envelope(spark, root)
    return stacks.stack_envelope(elements, column_stacks(spark, root))


def column_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Column schedule: each column line from bottom to top, as runs of elements with one section."""
    by = ["model_id", "unique_name"]
    records = env.selected_records(read_table(spark, root, "column_forces")).filter("unique_name is not null")
    stories = records.groupBy(*by).agg(F.min_by(F.struct("story"), "row_id").alias("first")).select(*by, "first.story")
    sections = read_table(spark, root, "frame_sections").filter("unique_name is not null").groupBy(*by).agg(
        F.min_by(F.struct("analysis_section"), "row_id").alias("first")).select(*by, "first.analysis_section")
    elements = element_envelope(spark, root).join(stories, by).join(sections, by, "left")
    return stacks.column_schedule(elements, column_stacks(spark, root))


#: Factored combinations of common load cases.
COMBINATIONS = {"C1": {"Dead": 1.2, "Live": 1.6}, "C2": {"Dead": 0.9, "Wind X+": -1.0}, "C3": {"Dead": 1.2, "RSX": 1.0}}


def combine_load_cases(spark: SparkSession, root: str, factors=COMBINATIONS) -> DataFrame:
    """Forces of new load combinations at every station of every column, from the analysed cases."""
    forces = read_table(spark, root, "column_forces")
    return combinations.combine_load_cases(forces.withColumns({f: parse_force(F.col(f)) for f in FORCES}), factors)


def load_workbook_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the master rows of all usable workbook files below ``out`` and return them.

    Files never mix, even those of one model, and loading a file again replaces
    its rows. ``<out>/unusable`` lists the other files with the reason.
    """
    out = out or scratch_path(spark, "workbook_files")
    files = read_table(spark, root, "workbook_files")
    parsed = wb.parse_files(files)
    parsed.unusable.write.mode("overwrite").parquet(f"{out}/unusable")
    master = mst.build_master(wb.file_sheets(parsed.rows, F.col("file_id").cast("string"))).withColumn("file_id", F.col("model_id").cast("bigint"))
    rows = master.drop("model_id").join(files.select("file_id", "model_id"), "file_id")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(f"{out}/master")
    return read_written(spark, f"{out}/master", FILE_MASTER_SCHEMA)


def load_takedown(spark: SparkSession, root: str) -> DataFrame:
    """Axial force that each element takes over from the columns above, per load case, and what its own floor adds."""
    return stacks.load_takedown(mst.coerce_forces(read_table(spark, root, "column_forces")), read_table(spark, root, "column_connectivity"))


def critical_design_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per element, the few load records at the outer corners of its axial force and moment range."""
    return corners.critical_design_loads(mst.coerce_columns(read_table(spark, root, "column_forces")))


def _status(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_status(read_table(spark, root, "export_requests"), read_table(spark, root, "column_forces"),
                                   read_table(spark, root, "design_templates"))


def _served(spark: SparkSession, root: str) -> DataFrame:
    return requests.with_known_template(read_table(spark, root, "export_requests"), read_table(spark, root, "design_templates"))


def process_export_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per served export request and element: file path, load count and sizes."""
    served = _served(spark, root)
    return requests.request_files(served, dsg.element_loads(read_sheets(spark, root).for_models(served)))


def selection_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Force extremes of every saved selection: overall, per story and per element, with their governing records."""
    wanted = requests.distinct_requests(read_table(spark, root, "export_requests"))
    elements = env.element_extremes(read_sheets(spark, root).for_models(wanted))
    return env.selection_envelopes(wanted, stored(elements, "element_extremes"))


def request_design_files(spark: SparkSession, root: str) -> DataFrame:
    """Design-file text for every served request and element, from the request's template."""
    served = _served(spark, root)
    rows = mst.selected_rows(mst.build_master(read_sheets(spark, root).for_models(served)))
    loads = dsg.sectional_loads(rows, keep=("story", "analysis_section", "length"))
    return gen.requested_design_files(served, loads, templates(spark, root))


def unserved_requests(spark: SparkSession, root: str) -> DataFrame:
    """Export requests that cannot be served, with the reason."""
    return _status(spark, root).filter(~F.col("served"))


def requests_selecting_nothing(spark: SparkSession, root: str) -> DataFrame:
    """Served export requests whose selection holds no element row."""
    served = _served(spark, root)
    values = requests.selectable_values(dsg.element_loads(read_sheets(spark, root).for_models(served)))
    return requests.empty_requests(_status(spark, root), requests.request_rows(served, values, by="story"))
