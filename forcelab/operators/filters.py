"""Selections of master rows: facet filters, column filters and row picks.

A selection argument is either a list of values or ``ALL``. ``ALL`` for stories
or cases still drops rows where that field is NULL; an empty list selects
nothing. Matching is exact (case, spaces and Unicode count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forcelab.schema import DEFAULT_GROUP, GROUP_SEPARATOR, LOOKUP_IDS, REPORT_COLUMNS

ALL = None


def in_any_group(groups: Sequence[str] | None) -> Column:
    """True when any piece of the row's group list is one of ``groups``."""
    if groups is ALL:
        return F.lit(True)
    if not groups:
        return F.lit(False)
    wanted = F.array(*(F.lit(g) for g in groups))
    return F.coalesce(F.arrays_overlap(F.split("group_name", GROUP_SEPARATOR, -1), wanted), F.lit(False))


def in_values(column: str, values: Sequence[str] | None) -> Column:
    """``ALL`` keeps non-NULL values; a list keeps exact members."""
    if values is ALL:
        return F.col(column).isNotNull()
    if not values:
        return F.lit(False)
    # NULL when the value is NULL: filters drop the row and the scan can use the list.
    return F.col(column).isin(list(values))


def filter_forces(master: DataFrame, groups=ALL, stories=ALL, cases=ALL) -> DataFrame:
    """Rows in any chosen group, a chosen story and a chosen load case."""
    return master.filter(in_any_group(groups) & in_values("story", stories) & in_values("output_case", cases))


def chosen_records(forces: DataFrame, group_lists: DataFrame, groups=ALL, stories=ALL, cases=ALL) -> DataFrame:
    """``filter_forces`` on force rows, without building the master table.

    Its group list decides whether an element is chosen; records without one
    belong to the default group.
    """
    chosen = forces.filter(in_values("story", stories) & in_values("output_case", cases))
    if groups is ALL:
        return chosen
    keys = ["model_id", "unique_name"]
    if DEFAULT_GROUP not in groups:
        return chosen.join(group_lists.filter(in_any_group(groups)), keys, "left_semi")
    elsewhere = group_lists.filter(~in_any_group(groups))
    named = chosen.filter(F.col("unique_name").isNotNull()).join(elsewhere, keys, "left_anti")
    return named.unionByName(chosen.filter(F.col("unique_name").isNull()))


def pick_cells(governing: DataFrame, positions: Sequence[int] | None, columns: Sequence[str] | None) -> DataFrame:
    """Picked rows and columns of each model's governing rows, numbered by ``line_no`` in pick order.

    ``positions`` count a model's rows from 0 in metric order. Without
    positions all rows count as picked, without columns all columns; with
    neither, nothing is.
    """
    model = Window.partitionBy("model_id")
    table = governing.withColumn("position", F.row_number().over(model.orderBy("metric_order")) - 1)
    if positions:
        table = table.select("*", F.posexplode(F.array(*map(F.lit, positions))).alias("line", "picked")).filter("position = picked")
    else:
        table = table.withColumn("line", F.col("position")).filter(F.lit(bool(columns)))
    names = columns or ["maximum_type", *(name for name, _ in REPORT_COLUMNS)]
    return table.select("model_id", F.row_number().over(model.orderBy("line")).alias("line_no"), *names)


def apply_facet_selection(master: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows matching a selection table ``(model_id, facet, facet_value)``.

    ``facet`` is ``group``, ``story`` or ``output_case`` (as produced by the
    facet search and default-selection jobs). A row is kept when some piece of
    its group list, its story and its case are all chosen for its model.
    Semi joins keep every row at most once; the selection is never collected.
    """
    def values(facet: str, column: str):
        return chosen.filter(F.col("facet") == facet).select("model_id", F.col("facet_value").alias(column))

    # Group membership depends only on the group string, so the chosen strings
    # are found among the (few) distinct strings of each model, then semi-joined.
    strings = master.select("model_id", "group_name").distinct()
    pieces = strings.select("model_id", "group_name",
                            F.explode(F.split("group_name", GROUP_SEPARATOR, -1)).alias("__g"))
    in_group = pieces.join(values("group", "__g"), ["model_id", "__g"], "left_semi").select(
        "model_id", "group_name").distinct()
    return (master.join(values("story", "story"), ["model_id", "story"], "left_semi")
            .join(values("output_case", "output_case"), ["model_id", "output_case"], "left_semi")
            .join(in_group, ["model_id", "group_name"], "left_semi"))


def filter_range(rows: DataFrame, column: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows whose ``column`` is non-NULL and within ``[lo, hi]``.

    A missing bound defaults to the model's own minimum (or maximum) of the
    column over these rows, which every non-NULL value satisfies, so a
    missing bound simply leaves that side open: no aggregate is needed.
    """
    value = F.col(column)
    keep = value.isNotNull()
    if lo is not None:
        keep = keep & (value >= F.lit(lo))
    if hi is not None:
        keep = keep & (value <= F.lit(hi))
    return rows.filter(keep)


def filter_values(rows: DataFrame, column: str, values: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` equals a listed value; no list keeps every non-NULL value."""
    return rows.filter(in_values(column, values))


def apply_column_filters(rows: DataFrame, specs: Sequence[tuple]) -> DataFrame:
    """Chain range and value filters in order.

    Each spec is ``(column,)`` or ``(column, bounds_or_values)``. Numeric
    columns get a range filter and others a value filter, dispatched on the
    schema. A spec without its second part defaults to the bounds (or values)
    left by the previous filters, so it keeps every non-NULL value.
    """
    numeric = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType)}
    out = rows
    for spec in specs:
        column, arg = spec[0], (spec[1] if len(spec) > 1 else None)
        if column in numeric:
            lo, hi = arg if arg is not None else (None, None)
            out = filter_range(out, column, lo, hi)
        else:
            out = filter_values(out, column, arg)
    return out


def report_table(rows: DataFrame) -> DataFrame:
    """Master rows in report column order, keyed by their master key."""
    return rows.select("model_id", "row_id", *LOOKUP_IDS, *(c for c, _ in REPORT_COLUMNS))


def select_cells(report: DataFrame, picks: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Subset a report by picked rows, columns or both, in pick order.

    ``picks`` holds ``(model_id, row_id, pick_order)`` (and may add lookup ids
    to pick single fan-out rows); it is joined, not collected, so any number
    of picks works. ``columns`` keeps only those report columns, in that order.
    """
    out = report
    if picks is not None:
        keys = [c for c in ("model_id", "row_id", *LOOKUP_IDS) if c in picks.columns]
        # Lookup ids are NULL where nothing matched, so they compare NULL-safely.
        p = picks.select(*(F.col(k).alias(f"__{k}") for k in keys), "pick_order")
        cond = [report[k].eqNullSafe(p[f"__{k}"]) for k in keys]
        out = report.join(p, cond, "inner").drop(*(f"__{k}" for k in keys))
    cols = list(columns) if columns else [c for c in report.columns if c not in ("model_id", "row_id", *LOOKUP_IDS)]
    extra = ["pick_order"] if picks is not None else []
    return out.select("model_id", "row_id", *LOOKUP_IDS, *extra, *cols)


def selection_counts(master: DataFrame, groups=ALL, stories=ALL, cases=ALL) -> DataFrame:
    """Per model: total rows, selected rows and distinct elements selected.

    One pass over the master rows with conditional aggregates.
    """
    chosen = in_any_group(groups) & in_values("story", stories) & in_values("output_case", cases)
    counts = master.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(chosen).cast("bigint").alias("selected_rows"),
        F.count_distinct(F.when(chosen, F.col("unique_name"))).cast("bigint").alias("selected_elements"),
    )
    return counts.withColumn("empty", F.col("selected_rows") == 0)


def selection_counts_lean(forces: DataFrame, fanout: DataFrame, group_lists: DataFrame,
                          groups=ALL, stories=ALL, cases=ALL) -> DataFrame:
    """``selection_counts`` without building the master table.

    Master rows per record are the element's fan-out; the group test depends
    only on the element's group list, and the story and case tests on the
    record, so distinct records are counted per element (partial aggregation)
    and combined with element-level facts.
    """
    keys = ["model_id", "unique_name"]
    records = forces.select(*keys, "row_id", "story", "output_case").distinct()
    chosen = in_values("story", stories) & in_values("output_case", cases)
    per_element = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(chosen).alias("n_chosen"))
    joined = per_element.join(fanout, keys, "left").join(group_lists.select(*keys, "group_name"), keys, "left")
    joined = joined.withColumn("group_name", F.coalesce("group_name", F.lit(DEFAULT_GROUP)))
    rows = F.coalesce("fanout", F.lit(1))
    hit = F.coalesce(in_any_group(groups), F.lit(False))
    counts = joined.groupBy("model_id").agg(
        F.sum(F.col("n_all") * rows).cast("bigint").alias("total_rows"),
        F.sum(F.when(hit, F.col("n_chosen") * rows).otherwise(0)).cast("bigint").alias("selected_rows"),
        F.count(F.when(hit & (F.col("n_chosen") > 0), F.col("unique_name"))).cast("bigint").alias("selected_elements"),
    )
    return counts.withColumn("empty", F.col("selected_rows") == 0)
