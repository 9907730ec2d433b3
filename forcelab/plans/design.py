"""Jobs that prepare and generate the per-element design files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelab.operators import design as dsg
from forcelab.operators import units
from forcelab.operators import master as mst
from forcelab.plans.analysis import selected_master
from forcelab.sources.tables import read_table


def export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Master rows an export with everything selected would write."""
    return selected_master(spark, root)


def section_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Width, depth and digit-run count per distinct column section name."""
    return dsg.section_dimensions(read_table(spark, root, "frame_sections"))


def export_elements(spark: SparkSession, root: str) -> DataFrame:
    """Equal to the export elements of the selected master rows, without building them."""
    return dsg.export_elements_lean(
        read_table(spark, root, "column_forces"), read_table(spark, root, "column_connectivity"),
        read_table(spark, root, "point_coords"), read_table(spark, root, "frame_sections"),
        mst.group_lists(read_table(spark, root, "group_assignments")))


def export_elements_in_model_units(spark: SparkSession, root: str) -> DataFrame:
    """Design lengths in mm of every exported element, from its workbook's declared length unit."""
    return units.lengths_in_mm(export_elements(spark, root), read_table(spark, root, "workbooks"))


def design_parameters(spark: SparkSession, root: str) -> DataFrame:
    """The six template parameters of every exported element, as key and value."""
    return dsg.design_parameters(export_elements(spark, root))


def sectional_loads(spark: SparkSession, root: str) -> DataFrame:
    """One numbered design load line per exported force row."""
    return dsg.sectional_loads(export_rows(spark, root))


def export_paths(spark: SparkSession, root: str) -> DataFrame:
    """Folder, file name and path of every exported element's design file."""
    return dsg.export_paths(export_elements(spark, root))


def export_path_audit(spark: SparkSession, root: str) -> DataFrame:
    """Design-file paths that collide, escape their folder or are not Latin-1."""
    return dsg.export_path_audit(export_paths(spark, root))
