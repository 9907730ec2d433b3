"""Fixed names shared by the jobs: sheet names, metrics and report columns."""

from __future__ import annotations

from dataclasses import dataclass

# The five sheets every analysis workbook must hold, in their canonical order.
REQUIRED_SHEETS = (
    "Element Forces - Columns",
    "Column Object Connectivity",
    "Point Object Connectivity",
    "Frame Assigns - Summary",
    "Group Assignments",
)

# The six force columns of a force record.
FORCES = ("p", "t", "v2", "v3", "m2", "m3")

# Group text given to elements without any group assignment.
DEFAULT_GROUP = "None"

# Separator between group names in a joined group list.
GROUP_SEPARATOR = ", "

# Lookup row ids that, with (model_id, row_id), identify a master row.
LOOKUP_IDS = ("connectivity_row_id", "point_i_row_id", "point_j_row_id", "section_row_id")
MASTER_KEY = ("model_id", "row_id") + LOOKUP_IDS


@dataclass(frozen=True)
class Metric:
    """One force extreme: which force, how it is chosen and how it is labelled.

    ``kind`` is ``max_pos`` (largest positive value), ``min_neg`` (smallest
    negative value) or ``abs_max`` (largest magnitude, reported unsigned in
    envelopes and signed in governing rows).
    """

    order: int
    name: str
    label: str
    force: str
    kind: str


# The seven force extremes, in report order.
METRICS = (
    Metric(1, "p_tension", "P(T) [Max Axial Tension]", "p", "max_pos"),
    Metric(2, "p_compression", "P(C) [Max Axial Compression]", "p", "min_neg"),
    Metric(3, "t_abs", "T [Absolute Max]", "t", "abs_max"),
    Metric(4, "v2_abs", "V2 [Absolute Max]", "v2", "abs_max"),
    Metric(5, "v3_abs", "V3 [Absolute Max]", "v3", "abs_max"),
    Metric(6, "m2_abs", "M2 [Absolute Max]", "m2", "abs_max"),
    Metric(7, "m3_abs", "M3 [Absolute Max]", "m3", "abs_max"),
)
METRIC_NAMES = tuple(m.name for m in METRICS)

# Master columns in the order of the exported reports, with their header text.
REPORT_COLUMNS = (
    ("story", "Story"),
    ("unique_name", "Unique Name"),
    ("group_name", "Group Name"),
    ("output_case", "Output Case"),
    ("p", "P"),
    ("t", "T"),
    ("v2", "V2"),
    ("m3", "M3"),
    ("v3", "V3"),
    ("m2", "M2"),
    ("length", "Length"),
    ("pt_i", "UniquePtI"),
    ("pt_j", "UniquePtJ"),
    ("xi", "Xi"),
    ("yi", "Yi"),
    ("zi", "Zi"),
    ("xj", "Xj"),
    ("yj", "Yj"),
    ("zj", "Zj"),
    ("analysis_section", "Analysis Section"),
)
NUMERIC_REPORT_COLUMNS = ("p", "t", "v2", "m3", "v3", "m2", "length", "xi", "yi", "zi", "xj", "yj", "zj")
TEXT_REPORT_COLUMNS = ("story", "unique_name", "group_name", "output_case", "pt_i", "pt_j", "analysis_section")

# Design-file objects whose tables are header-plus-rows rather than key/value pairs.
TABULAR_OBJECTS = (
    "S-CONCRETE Customized Bar Information",
    "S-CONCRETE Panel Information",
    "S-CONCRETE Zone Information",
    "S-CONCRETE Sectional Loads",
    "S-CONCRETE Panel Loads",
)

# Text searched (ignoring case) to find the loads table of a design file.
LOADS_OBJECT = "sectional loads"

# Design-file keys set for every exported element, in order.
EXPORT_KEYS = ("Cm bcol", "Cm hcol", "Cm D", "LuYY", "LuZZ", "Member Name")

# Fields of one design load line, in order.
LOAD_FIELDS = (
    ("LC", "lc"),
    ("Nf", "nf"),
    ("Tf", "tf"),
    ("Vfz", "vfz"),
    ("Mfy", "mfy"),
    ("Cmy", "cmy"),
    ("Vfy", "vfy"),
    ("Mfz", "mfz"),
    ("Cmz", "cmz"),
    ("Pdistr", "pdistr"),
    ("CheckLC", "check_lc"),
    ("Load Type", "load_type"),
    ("Comment", "comment"),
    ("AutoGen", "auto_gen"),
    ("SustFactor", "sust_factor"),
    ("ServLdFactor", "serv_ld_factor"),
)
