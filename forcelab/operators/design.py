"""Inputs of the design-file export: elements, parameters, load lines, paths.

The export writes one design file per (model, group string, element): the
whole joined group string is one value, so an element in two groups gets one
file, under the folder of its joined group string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forcelab.functions.paths import beyond_latin1, export_file_name, export_path, safe_name
from forcelab.functions.sections import length_mm, section_dims
from forcelab.operators.envelopes import element_fanout, row_order, selected_records
from forcelab.operators.master import FORCE_RECORD, distinct_records, group_lists
from forcelab.schema import DEFAULT_GROUP, LOOKUP_IDS
from forcelab.sources.tables import Sheets

EXPORT_KEY = ["model_id", "group_name", "unique_name"]


def section_dimensions(sections: DataFrame) -> DataFrame:
    """Width, depth and digit-run count per distinct column section name."""
    names = sections.filter(F.col("design_type") == "Column").select("model_id", "analysis_section").distinct()
    dims = section_dims(F.col("analysis_section"))
    return names.select("model_id", "analysis_section", dims["b"].alias("b"), dims["h"].alias("h"),
                        dims["digit_runs"].alias("digit_runs"))


def export_elements(rows: DataFrame) -> DataFrame:
    """One row per exported element with its section, sizes and longest length.

    The section is that of the element's first row (even if NULL); the length
    is the largest non-NULL length; ``n_loads`` counts the element's rows.
    """
    named = rows.filter(F.col("unique_name").isNotNull())
    agg = named.groupBy(*EXPORT_KEY).agg(
        F.min_by(F.struct("analysis_section"), row_order()).alias("first"),
        F.max("length").alias("length"),
        F.count(F.lit(1)).alias("n_loads"),
    )
    section = F.col("first.analysis_section")
    dims = section_dims(section)
    return agg.select(
        *EXPORT_KEY, section.alias("analysis_section"), dims["b"].alias("b"), dims["h"].alias("h"),
        "length", length_mm(F.col("length")).alias("lu_mm"), "n_loads",
    )


def export_elements_lean(forces: DataFrame, connectivity: DataFrame, points: DataFrame, sections: DataFrame,
                         group_lists: DataFrame) -> DataFrame:
    """``export_elements`` without building the master table.

    Per element: its first section (smallest section row), its longest
    connectivity length, and as many loads as master rows: distinct selected
    records times the element's lookup fan-out.
    """
    keys = ["model_id", "unique_name"]
    records = selected_records(forces).filter(F.col("unique_name").isNotNull())
    counts = records.select(*keys, "row_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
    joined = with_element_sizes(counts, connectivity, points, sections, group_lists)
    return joined.select(*EXPORT_KEY, "analysis_section", "b", "h", "length", "lu_mm",
                         (F.col("n_records") * F.col("fanout")).cast("bigint").alias("n_loads"))


def with_element_sizes(elements: DataFrame, connectivity: DataFrame, points: DataFrame, sections: DataFrame,
                       group_lists: DataFrame) -> DataFrame:
    """``elements`` with their group list, first section, longest length, sizes and lookup ``fanout``."""
    keys = ["model_id", "unique_name"]
    named_sections = sections.filter(F.col("unique_name").isNotNull())
    first_section = named_sections.groupBy(*keys).agg(
        F.min_by(F.struct("analysis_section"), "row_id").alias("first"))
    lengths = connectivity.filter(F.col("unique_name").isNotNull()).groupBy(*keys).agg(F.max("length").alias("length"))
    joined = (elements.join(element_fanout(connectivity, points, sections), keys, "left")
              .join(first_section, keys, "left").join(lengths, keys, "left")
              .join(group_lists.select(*keys, "group_name"), keys, "left"))
    section = F.col("first.analysis_section")
    dims = section_dims(section)
    return joined.select(
        *elements.columns, F.coalesce("group_name", F.lit(DEFAULT_GROUP)).alias("group_name"),
        section.alias("analysis_section"), dims["b"].alias("b"), dims["h"].alias("h"), "length",
        length_mm(F.col("length")).alias("lu_mm"), F.coalesce("fanout", F.lit(1)).alias("fanout"),
    )


def element_loads(sheets: Sheets) -> DataFrame:
    """One row per element: the path and sizes of its design file, and its load lines counted by story and load case.

    All master rows of an element share its lookups, so any selection of them
    gives the same section and length; only the number of loads differs.
    """
    keys = ["model_id", "unique_name"]
    records, _ = distinct_records(sheets.forces.select(*FORCE_RECORD).filter("story is not null and output_case is not null"))
    counts = records.groupBy(*keys, "story", "output_case").agg(F.count(F.lit(1)).alias("n"))
    loads = counts.groupBy(*keys).agg(F.collect_list(F.struct("story", "output_case", "n")).alias("loads"))
    sized = with_element_sizes(loads, sheets.connectivity, sheets.points, sheets.sections, group_lists(sheets.groups))
    return sized.select(*EXPORT_KEY, export_path(F.col("group_name"), F.col("unique_name")).alias("path"), "b", "h", "lu_mm", "loads", "fanout")


def export_elements_from_loads(loads: DataFrame, by=EXPORT_KEY, lines=()) -> DataFrame:
    """``export_elements`` from load lines that carry ``analysis_section`` and ``length``.

    Load lines are already partitioned by element and numbered in source
    order, so this aggregate needs no further shuffle. With the columns
    ``lines``, each element also gets these of all its load lines, as ``loads``.
    """
    kept = [F.array_sort(F.collect_list(F.struct("lc", *lines))).alias("loads")] if lines else []
    agg = loads.groupBy(*by).agg(
        F.min_by(F.struct("analysis_section"), "lc").alias("first"),
        F.max("length").alias("length"),
        F.count(F.lit(1)).alias("n_loads"), *kept,
    )
    section = F.col("first.analysis_section")
    dims = section_dims(section)
    return agg.select(
        *by, section.alias("analysis_section"), dims["b"].alias("b"), dims["h"].alias("h"),
        "length", length_mm(F.col("length")).alias("lu_mm"), "n_loads", *(["loads"] if lines else []),
    )


def design_parameters(elements: DataFrame) -> DataFrame:
    """The six template parameters of each exported element, as key and value."""
    def param(order: int, key: str, num, text):
        return F.struct(F.lit(order).alias("key_order"), F.lit(key).alias("param_key"),
                        num.cast("double").alias("num_value"), text.cast("string").alias("text_value"))

    none = F.lit(None)
    params = F.array(
        param(1, "Cm bcol", F.col("b"), none),
        param(2, "Cm hcol", F.col("h"), none),
        param(3, "Cm D", F.col("b"), none),
        param(4, "LuYY", F.col("lu_mm"), none),
        param(5, "LuZZ", F.col("lu_mm"), none),
        param(6, "Member Name", none, F.col("unique_name")),
    )
    return elements.select(*EXPORT_KEY, F.inline(params))


def sectional_loads(rows: DataFrame, keep=(), by=EXPORT_KEY) -> DataFrame:
    """One numbered design load line per exported force row.

    Lines are numbered 1..n per element in source order; repeated cases are
    kept. Signs and units pass through unchanged. ``keep`` names extra row
    columns to carry along; ``by`` is the file key (element, or request and
    element).
    """
    named = rows.filter(F.col("unique_name").isNotNull())
    order = Window.partitionBy(*by).orderBy("row_id", *LOOKUP_IDS)
    one, zero = F.lit(1), F.lit(0)
    return named.select(
        *by, F.row_number().over(order).cast("int").alias("lc"), "row_id", *keep,
        F.col("p").alias("nf"), F.col("t").alias("tf"), F.col("v2").alias("vfz"), F.col("m3").alias("mfy"),
        one.alias("cmy"), F.col("v3").alias("vfy"), F.col("m2").alias("mfz"), one.alias("cmz"),
        zero.alias("pdistr"), one.alias("check_lc"), one.alias("load_type"), F.col("output_case").alias("comment"),
        zero.alias("auto_gen"), one.alias("sust_factor"), one.alias("serv_ld_factor"),
    )


def export_paths(elements: DataFrame) -> DataFrame:
    """Folder, file name and path of each exported element's design file."""
    group_dir = safe_name(F.col("group_name"))
    file_name = export_file_name(F.col("unique_name"))
    return elements.select(
        *EXPORT_KEY, group_dir.alias("group_dir"), file_name.alias("file_name"),
        F.concat(group_dir, F.lit("/"), file_name).alias("path"),
    )


def export_path_audit(paths: DataFrame) -> DataFrame:
    """Paths that collide, escape their folder, or cannot be written in Latin-1."""
    unsafe = (F.col("group_dir") == "") | F.col("group_dir").rlike(r"^\.+$") | (F.col("file_name") == ".SCO")
    latin = beyond_latin1(F.col("path")) | beyond_latin1(F.col("group_name")) | beyond_latin1(F.col("unique_name"))
    audited = paths.groupBy("model_id", "path").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.max(unsafe.cast("int")).alias("unsafe"),
        F.max(latin.cast("int")).alias("not_latin1"),
    )
    out = audited.select(
        "model_id", "path", "n_elements", (F.col("n_elements") > 1).alias("collision"),
        (F.col("unsafe") == 1).alias("unsafe"), (F.col("not_latin1") == 1).alias("not_latin1"),
    )
    return out.filter(F.col("collision") | F.col("unsafe") | F.col("not_latin1"))
