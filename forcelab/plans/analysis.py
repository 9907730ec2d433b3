"""Jobs over the force records of every model: master table and envelopes.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
stored sheet tables, and returns a DataFrame covering every model at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelab.operators import envelopes as env
from forcelab.operators import filters as flt
from forcelab.operators import master as mst
from forcelab.operators import units
from forcelab.schema import LOOKUP_IDS
from forcelab.session import scratch_path
from forcelab.sources.tables import MASTER_SCHEMA, read_sheets, read_table, read_written, write_by_model


def master_rows(spark: SparkSession, root: str) -> DataFrame:
    """The master table built from the sheet tables under ``root``."""
    return mst.build_master(read_sheets(spark, root))


def build_master_table(spark: SparkSession, root: str, out: str | None = None, models=None) -> DataFrame:
    """Write the master table partitioned by ``model_id`` and return it.

    Only the partitions of the models written are replaced, so rerunning for
    some models (``models``: a list of ids) replaces just their rows.
    """
    out = out or scratch_path(spark, "master_table")
    sheets = read_sheets(spark, root)
    if models is not None:
        sheets = sheets.for_models(spark.createDataFrame([(m,) for m in models], "model_id string"))
    write_by_model(mst.build_master(sheets), out)
    return read_written(spark, out, MASTER_SCHEMA)


def selected_master(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with every story and case selected (both non-NULL)."""
    return mst.selected_rows(master_rows(spark, root))


def coerce_forces(spark: SparkSession, root: str) -> DataFrame:
    """Distinct force records with the six forces parsed to numbers and a count of bad cells."""
    return mst.coerce_forces(read_table(spark, root, "column_forces"))


def group_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each element's group names joined in sheet order, one row per model and element."""
    return mst.group_lists(read_table(spark, root, "group_assignments"))


def with_connectivity(spark: SparkSession, root: str) -> DataFrame:
    """Force records with their element's length and end point ids (left join, fan-out kept)."""
    return mst.with_connectivity(read_table(spark, root, "column_forces"), read_table(spark, root, "column_connectivity"))


def with_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Connectivity rows with both end points' coordinates (left joins, fan-out kept)."""
    out = mst.with_endpoints(read_table(spark, root, "column_connectivity"), read_table(spark, root, "point_coords"))
    return out.select("model_id", "row_id", "point_i_row_id", "point_j_row_id", "unique_name",
                      "xi", "yi", "zi", "xj", "yj", "zj")


def with_section(spark: SparkSession, root: str) -> DataFrame:
    """Force records with their element's analysis section (left join, fan-out kept)."""
    return mst.with_section(read_table(spark, root, "column_forces"), read_table(spark, root, "frame_sections"))


def chosen_forces(spark: SparkSession, root: str, groups=flt.ALL, stories=flt.ALL, cases=flt.ALL) -> DataFrame:
    """Force rows in the chosen groups, stories and load cases; by default all with a story and a case."""
    return flt.chosen_records(read_table(spark, root, "column_forces"), group_lists(spark, root), groups, stories, cases)


def story_envelope(spark: SparkSession, root: str, groups=flt.ALL, stories=flt.ALL, cases=flt.ALL) -> DataFrame:
    """Equal to the envelope of the selected master rows, without building them."""
    return env.story_envelope_from_forces(chosen_forces(spark, root, groups, stories, cases))


def element_envelope(spark: SparkSession, root: str, groups=flt.ALL, stories=flt.ALL, cases=flt.ALL) -> DataFrame:
    """Equal to the element envelope of the selected master rows, without building it."""
    return env.element_envelope_lean(chosen_forces(spark, root, groups, stories, cases),
                                     read_table(spark, root, "column_connectivity"),
                                     read_table(spark, root, "point_coords"))


def governing_records(spark: SparkSession, root: str, groups=flt.ALL, stories=flt.ALL, cases=flt.ALL) -> DataFrame:
    """``governing_rows`` with the row ids that identify each master row."""
    return env.governing_rows_lean(chosen_forces(spark, root, groups, stories, cases),
                                   read_table(spark, root, "column_connectivity"),
                                   read_table(spark, root, "point_coords"),
                                   read_table(spark, root, "frame_sections"), group_lists(spark, root))


def governing_rows(spark: SparkSession, root: str, groups=flt.ALL, stories=flt.ALL, cases=flt.ALL) -> DataFrame:
    """Equal to the governing rows of the selected master rows, without building it."""
    return governing_records(spark, root, groups, stories, cases).drop(*LOOKUP_IDS)


def wireframe(spark: SparkSession, root: str) -> DataFrame:
    """End points of every element whose first record is located, whatever its forces."""
    return env.wireframe_lean(read_table(spark, root, "column_forces"),
                              read_table(spark, root, "column_connectivity"),
                              read_table(spark, root, "point_coords"))


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Story envelope unpivoted to one non-NULL value per model, story and metric."""
    return env.metric_series(story_envelope(spark, root))


def force_segments(spark: SparkSession, root: str) -> DataFrame:
    """One coloured 3-D segment per element and metric, from the element envelope."""
    return env.force_segments(element_envelope(spark, root))


def metric_ranges(spark: SparkSession, root: str, groups=flt.ALL, stories=flt.ALL, cases=flt.ALL) -> DataFrame:
    """Colour-scale bounds per model and metric, taken over the story envelope."""
    return env.metric_ranges(story_envelope(spark, root, groups, stories, cases))


def metric_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of each metric over a model's stories."""
    return env.metric_distribution(metric_series(spark, root))


def model_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Equal to the envelope of the selected master rows, without building them."""
    return env.model_envelope_lean(read_table(spark, root, "column_forces"),
                                   read_table(spark, root, "column_connectivity"),
                                   read_table(spark, root, "point_coords"), read_table(spark, root, "frame_sections"))


def format_force_labels(spark: SparkSession, root: str) -> DataFrame:
    """Story envelope values as display text (two decimals, thousands separators)."""
    return env.format_force_labels(metric_series(spark, root))


def element_governing_cases(spark: SparkSession, root: str) -> DataFrame:
    """Equal to the element governing cases of the selected master rows; reads only force rows."""
    return env.element_governing_cases_lean(read_table(spark, root, "column_forces"))


def governing_case_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per model and load case, how many elements that case governs per metric."""
    return env.governing_case_counts(element_governing_cases(spark, root))


def model_envelope_si(spark: SparkSession, root: str) -> DataFrame:
    """``model_envelope`` with forces in kN and moments in kN·m, to compare models."""
    factors = units.unit_factors(read_table(spark, root, "workbooks"))
    return units.envelope_in_si(model_envelope(spark, root), factors, ["model_id", "n_rows", "elements"])
