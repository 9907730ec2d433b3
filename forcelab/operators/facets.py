"""Selectable values (facets) of the force records and report-column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forcelab.functions.stories import story_label, story_num
from forcelab.schema import DEFAULT_GROUP, GROUP_SEPARATOR, NUMERIC_REPORT_COLUMNS, TEXT_REPORT_COLUMNS


def _binary(c: str):
    """Sort key for text in code point order: Spark compares UTF-8 bytes."""
    return F.col(c)


def story_numbers(forces: DataFrame) -> DataFrame:
    """Rank number and display label per distinct ``(model_id, story)``."""
    stories = forces.filter(F.col("story").isNotNull()).select("model_id", "story").distinct()
    return stories.select("model_id", "story", story_num(F.col("story")).alias("story_num"),
                          story_label(F.col("story")).alias("story_label"))


def story_axis(forces: DataFrame) -> DataFrame:
    """Stories of each model bottom to top: by story number, then name."""
    rows = forces.filter(F.col("story").isNotNull() & F.col("output_case").isNotNull())
    numbered = story_numbers(rows)
    order = Window.partitionBy("model_id").orderBy("story_num", _binary("story"))
    return numbered.withColumn("position", F.row_number().over(order).cast("int"))


def _ranked(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(_binary(value))
    return values.withColumn("position", F.row_number().over(order).cast("int"))


def facet_domain(forces: DataFrame) -> DataFrame:
    """Distinct non-NULL stories and load cases per model, in text order."""
    pieces = F.array(
        F.struct(F.lit("story").alias("facet"), F.col("story").alias("facet_value")),
        F.struct(F.lit("output_case").alias("facet"), F.col("output_case").alias("facet_value")),
    )
    values = (
        forces.select("model_id", F.inline(pieces))
        .filter(F.col("facet_value").isNotNull())
        .distinct()
    )
    return _ranked(values, ["model_id", "facet"], "facet_value")


def group_domain(master: DataFrame) -> DataFrame:
    """Distinct single group names per model (split at ``", "``), in text order.

    Elements are distinct per group string long before rows are, so the
    distinct runs on ``(model_id, group_name)`` first, with partial
    aggregation, and the split runs on that small result.
    """
    strings = master.select("model_id", "group_name").filter(F.col("group_name").isNotNull()).distinct()
    pieces = strings.select("model_id", F.explode(F.split("group_name", GROUP_SEPARATOR, -1)).alias("group_value"))
    return _ranked(pieces.distinct(), ["model_id"], "group_value")


def group_domain_from_elements(forces: DataFrame, group_lists: DataFrame) -> DataFrame:
    """``group_domain`` from element-level data only.

    The master table's group strings are the group lists of the elements that
    have force records, plus the default group for records whose element has
    none (or no name). Distinct elements are found with partial aggregation,
    so the force rows themselves are never shuffled.
    """
    elements = forces.select("model_id", "unique_name").distinct()
    strings = elements.join(group_lists.select("model_id", "unique_name", "group_name"),
                            ["model_id", "unique_name"], "left").select(
        "model_id", F.coalesce("group_name", F.lit(DEFAULT_GROUP)).alias("group_name"))
    return group_domain(strings)


def search_facet(domain: DataFrame, searches: dict[str, str]) -> DataFrame:
    """Facet values containing the facet's search text, ignoring case.

    ``domain`` has ``(model_id, facet, facet_value, position)``; a facet with no
    or empty search text keeps all its values. Positions are kept.
    """
    keep = F.lit(True)
    for facet, text in searches.items():
        if text:
            match = F.lower(F.col("facet_value")).contains(F.lower(F.lit(text)))
            keep = keep & ((F.col("facet") != facet) | match)
    return domain.filter(keep)


def all_facets(master: DataFrame, forces: DataFrame) -> DataFrame:
    """Group, story and case facets of every model in one table."""
    groups = group_domain(master).select(
        "model_id", F.lit("group").alias("facet"), F.col("group_value").alias("facet_value"), "position",
    )
    return groups.unionByName(facet_domain(forces))


def default_selection(facets: DataFrame, first_groups: int = 1, first_stories: int = 1,
                      first_cases: int = 5) -> DataFrame:
    """Values chosen when 'select all' is off: the first few of each facet."""
    limit = (
        F.when(F.col("facet") == "group", first_groups)
        .when(F.col("facet") == "story", first_stories)
        .otherwise(first_cases)
    )
    return facets.filter(F.col("position") <= limit)


def numeric_profile(rows: DataFrame, columns=NUMERIC_REPORT_COLUMNS) -> DataFrame:
    """Per model and numeric column: min, max and slider step.

    One aggregation pass computes every column's bounds.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    bounds = rows.groupBy("model_id").agg(*aggs)
    stacked = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__lo").alias("lo"), F.col(f"{c}__hi").alias("hi"))
        for c in columns
    ))
    out = bounds.select("model_id", F.inline(stacked))
    step = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / 100.0).otherwise(F.lit(1.0))
    return out.withColumn("step", step)


#: Sheet rows whose values one task numbers.
RANGE_ROWS = 1 << 16


def _numbered(values: DataFrame) -> DataFrame:
    """``position`` of each value among those of its model and column, by ``first_row_id``, then text.

    Values are numbered within ranges of sheet rows, and the counts of the
    earlier ranges are added, so no task sees all names of a large model.
    """
    column = ["model_id", "column_name"]
    ranged = values.withColumn("rows", F.floor(F.col("first_row_id") / RANGE_ROWS))
    own = Window.partitionBy(*column, "rows").orderBy("first_row_id", _binary("column_value"))
    earlier = Window.partitionBy(*column).orderBy("rows").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*column, "rows").count()
    before = counts.select(*column, "rows", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = ranged.withColumn("own", F.row_number().over(own)).join(before, [*column, "rows"])
    return numbered.select(*values.columns, (F.col("own") + F.col("before")).cast("int").alias("position"))


def value_profile(rows: DataFrame, columns=TEXT_REPORT_COLUMNS) -> DataFrame:
    """Per model and text column: distinct values in order of first appearance."""
    stacked = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("column_value")) for c in columns
    ))
    values = (
        rows.select("model_id", "row_id", F.inline(stacked))
        .filter(F.col("column_value").isNotNull())
        .groupBy("model_id", "column_name", "column_value")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return _numbered(values)


def numeric_profile_lean(records: DataFrame, ends: DataFrame, columns=NUMERIC_REPORT_COLUMNS) -> DataFrame:
    """``numeric_profile`` without building the master table.

    ``records``: selected force records (forces parsed, copies allowed);
    ``ends``: connectivity rows with end-point coordinates. Force bounds come
    from the records; length and coordinate bounds from every lookup
    combination of the elements that have records, which is exactly what
    the master rows hold.
    """
    forces = [c for c in columns if c in ("p", "t", "v2", "v3", "m2", "m3")]
    geometry = [c for c in columns if c not in forces]
    by_record = records.groupBy("model_id").agg(
        *(x for c in forces for x in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))))
    elements = records.filter(F.col("unique_name").isNotNull()).select("model_id", "unique_name").distinct()
    by_element = elements.join(ends, ["model_id", "unique_name"]).groupBy("model_id").agg(
        *(x for c in geometry for x in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))))
    bounds = by_record.join(by_element, "model_id", "left")
    stacked = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__lo").alias("lo"), F.col(f"{c}__hi").alias("hi"))
        for c in columns
    ))
    out = bounds.select("model_id", F.inline(stacked))
    step = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / 100.0).otherwise(F.lit(1.0))
    return out.withColumn("step", step)


def value_profile_lean(records: DataFrame, connectivity: DataFrame, sections: DataFrame,
                       group_lists: DataFrame) -> DataFrame:
    """``value_profile`` without building the master table.

    A lookup value first appears on the first record of any element that
    holds it, so element-level first row ids carry every lookup column.
    """
    keys = ["model_id", "unique_name"]
    own = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("column_value"))
                    for c in ("story", "unique_name", "output_case")))
    record_values = records.select("model_id", "row_id", F.inline(own))
    first = records.groupBy(*keys).agg(F.min("row_id").alias("row_id"))
    groups = first.join(group_lists.select(*keys, "group_name"), keys, "left").select(
        "model_id", "row_id", F.lit("group_name").alias("column_name"),
        F.coalesce("group_name", F.lit(DEFAULT_GROUP)).alias("column_value"))
    named = first.filter(F.col("unique_name").isNotNull())
    ends = connectivity.filter(F.col("unique_name").isNotNull()).select(*keys, "pt_i", "pt_j")
    points = named.join(ends, keys).select("model_id", "row_id", F.inline(F.array(
        F.struct(F.lit("pt_i").alias("column_name"), F.col("pt_i").alias("column_value")),
        F.struct(F.lit("pt_j").alias("column_name"), F.col("pt_j").alias("column_value")))))
    named_sections = sections.filter(F.col("unique_name").isNotNull()).select(*keys, "analysis_section")
    section_values = named.join(named_sections, keys).select(
        "model_id", "row_id", F.lit("analysis_section").alias("column_name"),
        F.col("analysis_section").alias("column_value"))
    values = (record_values.unionByName(groups).unionByName(points).unionByName(section_values)
              .filter(F.col("column_value").isNotNull())
              .groupBy("model_id", "column_name", "column_value").agg(F.min("row_id").alias("first_row_id")))
    return _numbered(values)
