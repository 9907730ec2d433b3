"""Jobs behind the selection panel: facets, filters, profiles and counts.

Selections are arguments; the defaults are the example selection used in the
documentation (core group plus ungrouped elements, dead loads and ULS01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelab.operators import facets as fac
from forcelab.operators import filters as flt
from forcelab.operators import envelopes as env
from forcelab.operators import master as mst
from forcelab.plans.analysis import governing_records, master_rows
from forcelab.schema import LOOKUP_IDS, MASTER_KEY
from forcelab.sources.tables import read_table

FILTER_COLUMNS = (*MASTER_KEY, "group_name", "story", "unique_name", "output_case", "p", "t", "v2", "v3", "m2", "m3")


def story_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Rank number and display label per distinct model story."""
    return fac.story_numbers(read_table(spark, root, "column_forces"))


def story_axis(spark: SparkSession, root: str) -> DataFrame:
    """Each model's stories from bottom to top, with labels and positions."""
    return fac.story_axis(read_table(spark, root, "column_forces"))


def facet_domain(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stories and load cases per model, in text order."""
    return fac.facet_domain(read_table(spark, root, "column_forces"))


def group_domain(spark: SparkSession, root: str) -> DataFrame:
    """Distinct single group names per model, including the default group."""
    return fac.group_domain_from_elements(read_table(spark, root, "column_forces"),
                                          mst.group_lists(read_table(spark, root, "group_assignments")))


def search_facet(spark: SparkSession, root: str, story: str = "f", case: str = "uls",
                 group: str = "CORE") -> DataFrame:
    """Facet values containing a search text (ignoring case); they become the selection."""
    facets = _all_facets(spark, root)
    return fac.search_facet(facets, {"story": story, "output_case": case, "group": group})


def searched_rows(spark: SparkSession, root: str, story: str = "f", case: str = "uls",
                  group: str = "CORE") -> DataFrame:
    """Master rows selected by a facet search: the matching values become the selection."""
    matches = search_facet(spark, root, story, case, group)
    return flt.apply_facet_selection(master_rows(spark, root), matches).select(*FILTER_COLUMNS)


def default_selection(spark: SparkSession, root: str) -> DataFrame:
    """Values chosen when 'select all' is off: first group, story and five cases."""
    return fac.default_selection(_all_facets(spark, root))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Equal to the profile of the selected master rows, without building them."""
    records = env.selected_records(read_table(spark, root, "column_forces"))
    ends = mst.with_endpoints(read_table(spark, root, "column_connectivity"), read_table(spark, root, "point_coords"))
    return fac.numeric_profile_lean(records, ends.filter(F.col("unique_name").isNotNull()))


def value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Equal to the profile of the selected master rows, without building them."""
    records = env.selected_records(read_table(spark, root, "column_forces"))
    return fac.value_profile_lean(records, read_table(spark, root, "column_connectivity"),
                                  read_table(spark, root, "frame_sections"),
                                  mst.group_lists(read_table(spark, root, "group_assignments")))


def filter_forces(spark: SparkSession, root: str, groups=("Core", "None"), stories=flt.ALL,
                  cases=("Dead", "DEAD", "ULS01")) -> DataFrame:
    """Master rows in a chosen group, story and load case."""
    rows = flt.filter_forces(master_rows(spark, root), groups, stories, cases)
    return rows.select(*FILTER_COLUMNS)


def all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with every group, story and case selected."""
    return flt.filter_forces(master_rows(spark, root))


def filter_range(spark: SparkSession, root: str, column: str = "p", lo: float | None = -5000.0,
                 hi: float | None = 0.0) -> DataFrame:
    """Master rows whose numeric column lies in an inclusive range."""
    return flt.filter_range(all_rows(spark, root), column, lo, hi).select(*MASTER_KEY, column)


def filter_values(spark: SparkSession, root: str, column: str = "analysis_section",
                  values=("D750", "C600x600", "COL")) -> DataFrame:
    """Master rows whose text column equals one of the chosen values."""
    return flt.filter_values(all_rows(spark, root), column, values).select(*MASTER_KEY, column)


def apply_column_filters(spark: SparkSession, root: str,
                         specs=(("p", (-5000.0, 0.0)), ("analysis_section",), ("length",))) -> DataFrame:
    """Report rows after a chain of column filters (range, then defaults)."""
    report = flt.report_table(all_rows(spark, root))
    return flt.apply_column_filters(report, specs)


def select_cells(spark: SparkSession, root: str,
                 columns=("story", "unique_name", "output_case", "p", "m3")) -> DataFrame:
    """Governing rows picked in metric order, reduced to chosen report columns."""
    picks = governing_records(spark, root).withColumnRenamed("metric_order", "pick_order")
    return picks.select("model_id", "row_id", *LOOKUP_IDS, "pick_order", *columns)


def selection_counts(spark: SparkSession, root: str, groups=("Core",)) -> DataFrame:
    """Equal to the counts over the master rows, without building them."""
    fanout = env.element_fanout(read_table(spark, root, "column_connectivity"), read_table(spark, root, "point_coords"),
                                read_table(spark, root, "frame_sections"))
    return flt.selection_counts_lean(read_table(spark, root, "column_forces"), fanout,
                                     mst.group_lists(read_table(spark, root, "group_assignments")), groups)


def _all_facets(spark: SparkSession, root: str) -> DataFrame:
    groups = group_domain(spark, root).select(
        "model_id", F.lit("group").alias("facet"), F.col("group_value").alias("facet_value"), "position")
    return groups.unionByName(facet_domain(spark, root))
