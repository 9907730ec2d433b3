"""Force envelopes, governing rows and the tables behind the force charts.

Every aggregation is one ``groupBy(...).agg(...)`` with all seven metrics, so
Spark computes partial aggregates before the shuffle: a model or story holding
a large share of the rows still reduces to one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forcelab.functions.formatting import format_force
from forcelab.functions.numbers import parse_force
from forcelab.functions.stories import story_label, story_num
from forcelab.operators.master import group_lists, with_endpoints
from forcelab.operators.requests import beside_cells, element_bits, story_bits
from forcelab.schema import DEFAULT_GROUP, GROUP_SEPARATOR, LOOKUP_IDS, METRICS, Metric
from forcelab.session import stored
from forcelab.sources.tables import Sheets

#: Sheet rows whose extremes are kept apart to find governing records.
RANGE_ROWS = 1 << 10
COORDS = ("xi", "yi", "zi", "xj", "yj", "zj")
GOVERNING_COLUMNS = (
    "row_id", "story", "unique_name", "group_name", "output_case", "p", "t", "v2", "m3", "v3", "m2",
    "length", "pt_i", "pt_j", "xi", "yi", "zi", "xj", "yj", "zj", "analysis_section",
)


def metric_agg(metric: Metric) -> Column:
    """Aggregate for one metric; NULL when no value qualifies."""
    value = F.col(metric.force)
    if metric.kind == "max_pos":
        return F.max(F.when(value > 0, value))
    if metric.kind == "min_neg":
        return F.min(F.when(value < 0, value))
    return F.max(F.abs(value))


def metric_aggs(metrics=METRICS) -> list[Column]:
    return [metric_agg(m).alias(m.name) for m in metrics]


def combine_aggs(metrics=METRICS) -> list[Column]:
    """Aggregates that merge already computed envelopes (max of maxima, ...)."""
    out = []
    for m in metrics:
        value = F.col(m.name)
        out.append((F.min(value) if m.kind == "min_neg" else F.max(value)).alias(m.name))
    return out


def row_order() -> Column:
    """Source order of master rows: row_id, then lookup row ids, NULLs first."""
    return F.struct(F.col("row_id"), *(F.col(c) for c in LOOKUP_IDS))


def story_envelope(rows: DataFrame, metrics=METRICS) -> DataFrame:
    """The seven metrics per ``(model_id, story)`` with story number and label."""
    env = rows.filter(F.col("story").isNotNull()).groupBy("model_id", "story").agg(*metric_aggs(metrics))
    return env.select(
        "model_id", "story", story_num(F.col("story")).alias("story_num"),
        story_label(F.col("story")).alias("story_label"), *(m.name for m in metrics),
    )


def story_envelope_from_forces(forces: DataFrame, metrics=METRICS) -> DataFrame:
    """The story envelope straight from raw force rows.

    Extremes are unchanged by repeated rows and by lookup fan-out (both only
    repeat values), so this equals ``story_envelope`` of the selected master
    rows while reading only the force columns: no de-duplication shuffle and
    no joins, just a scan and one partially aggregated ``groupBy``.
    """
    selected = forces.filter(F.col("story").isNotNull() & F.col("output_case").isNotNull())
    parsed = selected.select("model_id", "story", *(parse_force(F.col(f)).alias(f) for f in {m.force for m in metrics}))
    return story_envelope(parsed, metrics)


def first_coordinates(rows: DataFrame) -> Column:
    return F.min_by(F.struct(*(F.col(c) for c in COORDS)), row_order()).alias("first")


def element_envelope(rows: DataFrame, metrics=METRICS) -> DataFrame:
    """Per element: first-record end coordinates and the seven metrics.

    Elements whose first record has no ``xi`` are left out.
    """
    env = (
        rows.filter(F.col("unique_name").isNotNull())
        .groupBy("model_id", "unique_name")
        .agg(first_coordinates(rows), *metric_aggs(metrics))
    )
    return env.filter(F.col("first.xi").isNotNull()).select(
        "model_id", "unique_name", *(F.col("first")[c].alias(c) for c in COORDS), *(m.name for m in metrics),
    )


def wireframe(rows: DataFrame) -> DataFrame:
    """First-record end points of every element with a located first record."""
    first = (
        rows.filter(F.col("unique_name").isNotNull())
        .groupBy("model_id", "unique_name")
        .agg(first_coordinates(rows))
    )
    return first.filter(F.col("first.xi").isNotNull()).select(
        "model_id", "unique_name", *(F.col("first")[c].alias(c) for c in COORDS),
    )


def model_envelope(rows: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per model: row count, distinct elements and the seven metrics."""
    return rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("unique_name").alias("elements"),
        *metric_aggs(metrics),
    )


def governing_score(metric: Metric) -> tuple[Column, Column]:
    """(eligible, score to maximise) for the row that attains a metric."""
    value = F.col(metric.force)
    if metric.kind == "max_pos":
        return value > 0, value
    if metric.kind == "min_neg":
        return value < 0, -value
    return value.isNotNull(), F.abs(value)


def governing_pick(metric: Metric, payload: Column) -> Column:
    """``payload`` of the row attaining ``metric``; ties go to the first row.

    ``min_by`` with key (-score, row_id, lookup ids) picks the highest score
    and then the smallest source order, NULL ids first. Ineligible rows have a
    NULL key and are skipped, so no candidate gives NULL.
    """
    eligible, score = governing_score(metric)
    key = F.struct(-score, F.col("row_id"), *(F.col(c) for c in LOOKUP_IDS))
    return F.min_by(payload, F.when(eligible, key))


def _winners(rows: DataFrame, keys: list[str], payload: Column, metrics=METRICS) -> DataFrame:
    picks = rows.groupBy(*keys).agg(
        *(governing_pick(m, payload).alias(f"w{m.order}") for m in metrics)
    )
    stacked = F.array(*(
        F.struct(F.lit(m.order).alias("metric_order"), F.lit(m.label).alias("maximum_type"),
                 F.lit(m.force).alias("force"), F.col(f"w{m.order}").alias("row"))
        for m in metrics
    ))
    return picks.select(*keys, F.inline(stacked)).filter(F.col("row").isNotNull())


def governing_rows(rows: DataFrame, metrics=METRICS) -> DataFrame:
    """Per model, the full master row attaining each metric, forces signed."""
    payload = F.struct(*(F.col(c) for c in GOVERNING_COLUMNS))
    won = _winners(rows, ["model_id"], payload, metrics)
    return won.select(
        "model_id", "metric_order", "maximum_type", *(F.col("row")[c].alias(c) for c in GOVERNING_COLUMNS),
    )


def element_governing_cases(rows: DataFrame, metrics=METRICS) -> DataFrame:
    """Per element and metric, the case, story, row and signed force that govern."""
    payload = F.struct("output_case", "story", "row_id", *(F.col(f) for f in ("p", "t", "v2", "v3", "m2", "m3")))
    won = _winners(rows.filter(F.col("unique_name").isNotNull()), ["model_id", "unique_name"], payload, metrics)
    value = F.col("row").getField
    force_value = F.coalesce(*(F.when(F.col("force") == f, value(f)) for f in ("p", "t", "v2", "v3", "m2", "m3")))
    return won.select(
        "model_id", "unique_name", F.col("metric_order").cast("int").alias("metric_order"),
        value("output_case").alias("output_case"), value("story").alias("story"),
        value("row_id").alias("row_id"), force_value.alias("value"),
    )


def governing_case_counts(cases: DataFrame) -> DataFrame:
    """Per model, case and metric: how many elements that case governs."""
    return cases.groupBy("model_id", "output_case", "metric_order").agg(F.count(F.lit(1)).alias("elements"))


def unpivot_metrics(envelope: DataFrame, ids: list[str], metrics=METRICS) -> DataFrame:
    """One row per id and metric with a non-NULL value."""
    stacked = F.array(*(
        F.struct(F.lit(m.name).alias("metric"), F.lit(m.order).alias("metric_order"), F.col(m.name).alias("value"))
        for m in metrics
    ))
    return envelope.select(*ids, F.inline(stacked)).filter(F.col("value").isNotNull())


def metric_series(story_env: DataFrame, metrics=METRICS) -> DataFrame:
    return unpivot_metrics(story_env, ["model_id", "story", "story_num", "story_label"], metrics)


def force_segments(element_env: DataFrame, metrics=METRICS) -> DataFrame:
    """One coloured 3-D segment per element and metric (needs xi and xj)."""
    located = element_env.filter(F.col("xi").isNotNull() & F.col("xj").isNotNull())
    series = unpivot_metrics(located, ["model_id", "unique_name", *COORDS], metrics)
    return series.select("model_id", "unique_name", "metric", "metric_order", "value", *COORDS)


def metric_ranges(story_env: DataFrame, metrics=METRICS, overrides: dict | None = None) -> DataFrame:
    """Per model and metric, colour-scale bounds over the story envelope.

    Always seven rows per model; bounds are 0 and 0 when the metric has no
    value. ``overrides`` maps a metric name to custom ``(lo, hi)`` bounds,
    which replace the computed ones (they never filter rows).
    """
    per_metric = F.array(*(
        F.struct(F.lit(m.name).alias("metric"), F.lit(m.order).alias("metric_order"),
                 F.min(m.name).alias("lo"), F.max(m.name).alias("hi"))
        for m in metrics
    ))
    ranges = story_env.groupBy("model_id").agg(per_metric.alias("r")).select("model_id", F.inline("r"))
    has = F.col("hi").isNotNull()
    lo, hi = F.coalesce("lo", F.lit(0.0)), F.coalesce("hi", F.lit(0.0))
    for name, (custom_lo, custom_hi) in (overrides or {}).items():
        lo = F.when(F.col("metric") == name, F.lit(float(custom_lo))).otherwise(lo)
        hi = F.when(F.col("metric") == name, F.lit(float(custom_hi))).otherwise(hi)
    return ranges.select(
        "model_id", "metric", "metric_order", lo.alias("lo"), hi.alias("hi"),
        has.alias("has_values"), F.when(has, format_force(F.col("hi"))).otherwise(F.lit("N/A")).alias("label"),
    )


def format_force_labels(series: DataFrame) -> DataFrame:
    return series.select("model_id", "story", "metric", "value", format_force(F.col("value")).alias("text"))


def metric_distribution(series: DataFrame) -> DataFrame:
    """Box-plot statistics of each metric over a model's stories.

    Quartiles interpolate at position ``q*n - 0.5``; whiskers are the extreme
    values within 1.5 IQR of the quartiles; outliers are counted. Values are
    ranked with a window (sort-based, spills), not gathered into arrays.
    """
    group = ["model_id", "metric"]
    ranked = series.select(*group, "value").withColumn(
        "k", F.row_number().over(Window.partitionBy(*group).orderBy("value")) - 1
    ).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    parts = []
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        x = F.greatest(F.lit(0.0), F.least(F.col("n") - 1, F.col("n") * q - 0.5))
        ranked = ranked.withColumn(f"{name}_x", x)
        parts.append(name)
    aggs = [F.first("n").alias("n")]
    for name in parts:
        x = F.col(f"{name}_x")
        aggs.append(F.max(F.when(F.col("k") == F.floor(x), F.col("value"))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when(F.col("k") == F.ceil(x), F.col("value"))).alias(f"{name}_hi"))
        aggs.append(F.first(x - F.floor(x)).alias(f"{name}_f"))
    stats = ranked.groupBy(*group).agg(*aggs).select(
        *group, "n",
        *((F.col(f"{p}_lo") + (F.col(f"{p}_hi") - F.col(f"{p}_lo")) * F.col(f"{p}_f")).alias(p) for p in parts),
    )
    iqr = F.col("q3") - F.col("q1")
    bounds = stats.select(*group, "n", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence"))
    joined = series.select(*group, "value").join(bounds, group)
    inside = (F.col("value") >= F.col("lo_fence")) & (F.col("value") <= F.col("hi_fence"))
    return joined.groupBy(*group, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("upper_whisker"),
        F.sum(F.when(~inside, 1).otherwise(0)).cast("bigint").alias("outliers"),
    ).select(*group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
             "lower_whisker", "upper_whisker", "outliers")


def _extremes(records: DataFrame, keys: list[str], metrics=METRICS) -> DataFrame:
    """Per key, each metric's extreme with the first force record that attains it."""
    scores = {m.name: governing_score(m) for m in metrics}
    return records.groupBy(*keys).agg(*(
        F.min(F.when(eligible, F.struct((-score).alias("rank"), "row_id"))).alias(name) for name, (eligible, score) in scores.items()))


def element_extremes(sheets: Sheets, metrics=METRICS) -> DataFrame:
    """Per element, its extremes for each story and load case (``cells``), its groups and whether it is ``located``.

    Force records without an element count as one that has no name.
    """
    keys = ["model_id", "unique_name"]
    records = selected_records(sheets.forces.repartition(*keys))
    cells = _extremes(records, [*keys, "story", "output_case"], metrics).groupBy(*keys).agg(
        F.collect_list(F.struct("story", "output_case", *(m.name for m in metrics))).alias("cells"))
    ends = with_endpoints(sheets.connectivity, sheets.points).filter(F.col("unique_name").isNotNull())
    first = ends.groupBy(*keys).agg(F.min_by(F.struct("xi"), F.struct("row_id", "point_i_row_id", "point_j_row_id")).alias("first"))
    joined = cells.join(first, keys, "left").join(group_lists(sheets.groups).select(*keys, "group_name"), keys, "left")
    return joined.select(*keys, F.coalesce("group_name", F.lit(DEFAULT_GROUP)).alias("group_name"),
                         F.col("first.xi").isNotNull().alias("located"), "cells")


def _story_extremes(elements: DataFrame, metrics=METRICS) -> DataFrame:
    """Per story, its extremes for each load case and single group name, and for each case over all groups (``cells``)."""
    names = [m.name for m in metrics]
    pieces = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.split("group_name", GROUP_SEPARATOR, -1)))
    cells = elements.select("model_id", F.explode(pieces).alias("piece"), "cells").select("model_id", "piece", F.inline("cells"))
    merged = cells.groupBy("model_id", "story", "piece", "output_case").agg(*(F.min(name).alias(name) for name in names))
    return merged.groupBy("model_id", "story").agg(F.collect_list(F.struct("piece", "output_case", *names)).alias("cells"))


def _ranked(items: DataFrame, metrics=METRICS) -> DataFrame:
    """``items`` with the places of their ``cells`` in the order of each metric, the extreme first."""
    orders = {m.name: F.array_sort(F.filter(F.transform("cells", lambda cell, place: F.struct(
        cell[m.name]["rank"].alias("rank"), cell[m.name]["row_id"].alias("row_id"), place.alias("place"))), lambda cell: cell["rank"].isNotNull())) for m in metrics}
    return items.withColumns(orders)


#: Goes through cells from the extreme on; each gives its value to the requests that select it and no earlier one.
_WINNERS = """aggregate({order}, struct(0L AS served, CAST(array() AS array<struct<bits: bigint, rank: double, row_id: bigint>>) AS winners),
    (found, cell) -> if((bits[cell.place] & ~found.served) = 0, found, struct(found.served | bits[cell.place] AS served,
        concat(found.winners, array(struct(bits[cell.place] & ~found.served AS bits, cell.rank AS rank, cell.row_id AS row_id))) AS winners)),
    found -> found.winners)"""


def _cell_extremes(met: DataFrame, item: str, metrics=METRICS) -> DataFrame:
    """One row per request, item and metric with a value over the cells that the request selects."""
    found = F.array(*(F.struct(F.lit(m.name).alias("metric"), F.lit(m.kind == "min_neg").alias("lowest"),
                               F.expr(_WINNERS.format(order=m.name)).alias("winners")) for m in metrics))
    winners = met.select("model_id", F.col(item).alias("item"), "requests", F.inline(found)).select(
        "model_id", "item", "requests", "metric", "lowest", F.inline("winners"))
    rows = winners.select("*", F.posexplode("requests").alias("bit", "request")).filter("getbit(bits, bit) = 1")
    value = F.when(F.col("lowest"), F.col("rank")).otherwise(-F.col("rank"))
    return rows.select("request.request_id", "model_id", "item", "metric", "lowest", value.alias("value"), "row_id")


def selection_envelopes(requests: DataFrame, elements: DataFrame, metrics=METRICS) -> DataFrame:
    """Extremes of each request's rows, with the force record that attains them.

    Scope ``model`` covers all rows of a request, ``story`` and ``element``
    each of theirs (``item``); ``low`` and ``high`` repeat the stories with a
    metric's smallest and largest value, the bounds of its colour scale.
    Elements whose first record has no ``xi`` are left out; ties go to the
    smallest ``row_id``. ``elements`` come from ``element_extremes``.

    Extremes of a selection are those of its cells, which lie together in one
    row for each element and story: no row of a request is shuffled but those of
    its stories.
    """
    columns = ["request_id", "model_id", "scope", "item", "metric", "value", "row_id"]
    named = elements.filter("unique_name is not null and located")
    stories = _story_extremes(elements, metrics)
    by_element = _cell_extremes(beside_cells(requests, _ranked(named, metrics), "unique_name", element_bits()), "unique_name", metrics)
    by_story = _cell_extremes(beside_cells(requests, _ranked(stories, metrics), "story", story_bits()), "story", metrics)
    metric = Window.partitionBy("request_id", "metric")
    ranked = by_story.withColumns({"low": F.row_number().over(metric.orderBy("value", "row_id")) == 1,
                                   "high": F.row_number().over(metric.orderBy(F.desc("value"), "row_id")) == 1})
    # The model's extreme is that of the story which has the largest one, or the smallest for compression.
    whole = F.when(F.col("lowest"), F.col("low")).otherwise(F.col("high"))
    scopes = F.array_compact(F.array(F.lit("story"), F.when(F.col("low"), "low"), F.when(F.col("high"), "high"), F.when(whole, "model")))
    scoped = ranked.withColumn("scope", F.explode(scopes)).withColumn("item", F.when(F.col("scope") != "model", F.col("item")))
    return by_element.withColumn("scope", F.lit("element")).select(*columns).unionByName(scoped.select(*columns))


# Lean plans: the same results straight from the sheet tables.
#
# Extremes and winning records are record-level facts (lookup fan-out only
# repeats a record, repeated sheet rows are copies), and a winning record's
# first master row takes its element's first lookup combination. So the
# force rows are only scanned and partially aggregated; the joins run on
# element-level lookups and on at most seven winners per model.

RECORD_COLUMNS = ("model_id", "row_id", "story", "unique_name", "output_case")


def selected_records(forces: DataFrame) -> DataFrame:
    """Force rows with story and case (the 'all' selection), forces parsed; copies kept."""
    rows = forces.filter(F.col("story").isNotNull() & F.col("output_case").isNotNull())
    return rows.select(*RECORD_COLUMNS, *(parse_force(F.col(f)).alias(f) for f in ("p", "t", "v2", "v3", "m2", "m3")))


def element_first_lookups(connectivity: DataFrame, points: DataFrame, sections: DataFrame,
                          group_lists: DataFrame) -> DataFrame:
    """Per element, the lookup values of its first master row combination.

    Connectivity with end points is ordered by (connectivity row, point i
    row, point j row), sections by their row; NULL ids sort first.
    """
    ends = with_endpoints(connectivity, points).filter(F.col("unique_name").isNotNull())
    first_end = ends.groupBy("model_id", "unique_name").agg(F.min_by(
        F.struct(F.col("row_id").alias("connectivity_row_id"), "point_i_row_id", "point_j_row_id", "length",
                 "pt_i", "pt_j", *COORDS),
        F.struct("row_id", "point_i_row_id", "point_j_row_id")).alias("c"))
    first_section = sections.filter(F.col("unique_name").isNotNull()).groupBy("model_id", "unique_name").agg(
        F.min_by(F.struct(F.col("row_id").alias("section_row_id"), "analysis_section"), "row_id").alias("s"))
    keys = ["model_id", "unique_name"]
    names = (first_end.select(*keys).unionByName(first_section.select(*keys))
             .unionByName(group_lists.select(*keys)).distinct())
    return names.join(first_end, keys, "left").join(first_section, keys, "left").join(
        group_lists.select(*keys, "group_name"), keys, "left")


def element_envelope_lean(forces: DataFrame, connectivity: DataFrame, points: DataFrame, metrics=METRICS) -> DataFrame:
    """``element_envelope`` without building the master table."""
    records = selected_records(forces).filter(F.col("unique_name").isNotNull())
    env_rows = records.groupBy("model_id", "unique_name").agg(*metric_aggs(metrics))
    ends = with_endpoints(connectivity, points).filter(F.col("unique_name").isNotNull())
    first = ends.groupBy("model_id", "unique_name").agg(
        F.min_by(F.struct(*COORDS), F.struct("row_id", "point_i_row_id", "point_j_row_id")).alias("first"))
    joined = env_rows.join(first, ["model_id", "unique_name"])
    return joined.filter(F.col("first.xi").isNotNull()).select(
        "model_id", "unique_name", *(F.col("first")[c].alias(c) for c in COORDS), *(m.name for m in metrics))


def wireframe_lean(forces: DataFrame, connectivity: DataFrame, points: DataFrame) -> DataFrame:
    """``wireframe`` without building the master table."""
    elements = selected_records(forces).filter(F.col("unique_name").isNotNull()).select(
        "model_id", "unique_name").distinct()
    ends = with_endpoints(connectivity, points).filter(F.col("unique_name").isNotNull())
    first = ends.groupBy("model_id", "unique_name").agg(
        F.min_by(F.struct(*COORDS), F.struct("row_id", "point_i_row_id", "point_j_row_id")).alias("first"))
    return elements.join(first, ["model_id", "unique_name"]).filter(F.col("first.xi").isNotNull()).select(
        "model_id", "unique_name", *(F.col("first")[c].alias(c) for c in COORDS))


def _record_pick(metric: Metric, payload: Column) -> Column:
    eligible, score = governing_score(metric)
    return F.min_by(payload, F.when(eligible, F.struct(-score, F.col("row_id"))))


def element_governing_cases_lean(forces: DataFrame, metrics=METRICS) -> DataFrame:
    """``element_governing_cases`` straight from the force rows (no joins)."""
    records = selected_records(forces).filter(F.col("unique_name").isNotNull())
    payload = F.struct("output_case", "story", "row_id", "p", "t", "v2", "v3", "m2", "m3")
    picks = records.groupBy("model_id", "unique_name").agg(
        *(_record_pick(m, payload).alias(f"w{m.order}") for m in metrics))
    stacked = F.array(*(F.struct(F.lit(m.order).alias("metric_order"), F.lit(m.force).alias("force"),
                                 F.col(f"w{m.order}").alias("row")) for m in metrics))
    won = picks.select("model_id", "unique_name", F.inline(stacked)).filter(F.col("row").isNotNull())
    value = F.coalesce(*(F.when(F.col("force") == f, F.col("row")[f]) for f in ("p", "t", "v2", "v3", "m2", "m3")))
    return won.select("model_id", "unique_name", F.col("metric_order").cast("int").alias("metric_order"),
                      F.col("row.output_case").alias("output_case"), F.col("row.story").alias("story"),
                      F.col("row.row_id").alias("row_id"), value.alias("value"))


def governing_rows_lean(forces: DataFrame, connectivity: DataFrame, points: DataFrame, sections: DataFrame,
                        group_lists: DataFrame, metrics=METRICS) -> DataFrame:
    """``governing_rows`` with lookup row ids, from winning records plus their element's first lookups.

    The extremes of each range of sheet rows come first, as plain numbers that
    Spark aggregates by hash. They tell which ranges hold a model's first
    record of each extreme; only these, at most seven per model, are read in
    full. Force rows are never sorted or shuffled.
    """
    rows = F.floor(F.col("row_id") / RANGE_ROWS)
    ranges = selected_records(forces).groupBy("model_id", rows.alias("rows")).agg(*metric_aggs(metrics))
    first = []
    for m in metrics:
        value = F.col(m.name)
        first.append(F.min_by("rows", F.when(value.isNotNull(), F.struct(value if m.kind == "min_neg" else -value, "rows"))))
    holding = stored(ranges.groupBy("model_id").agg(F.array_distinct(F.array_compact(F.array(*first))).alias("rows")).select("model_id", F.explode("rows").alias("rows")),
                     "governing_ranges")
    records = selected_records(forces.withColumn("rows", rows).join(holding, ["model_id", "rows"]))
    payload = F.struct(*RECORD_COLUMNS, "p", "t", "v2", "v3", "m2", "m3")
    picks = records.groupBy("model_id").agg(*(_record_pick(m, payload).alias(f"w{m.order}") for m in metrics))
    stacked = F.array(*(F.struct(F.lit(m.order).alias("metric_order"), F.lit(m.label).alias("maximum_type"),
                                 F.col(f"w{m.order}").alias("row")) for m in metrics))
    won = picks.select(F.inline(stacked)).filter(F.col("row").isNotNull()).select(
        "metric_order", "maximum_type", "row.*")
    lookups = element_first_lookups(connectivity, points, sections, group_lists)
    joined = won.join(lookups, ["model_id", "unique_name"], "left")
    c = F.col("c")
    return joined.select(
        "model_id", F.col("metric_order").cast("int").alias("metric_order"), "maximum_type", "row_id", "story",
        "unique_name", F.coalesce("group_name", F.lit(DEFAULT_GROUP)).alias("group_name"), "output_case",
        "p", "t", "v2", "m3", "v3", "m2", c["length"].alias("length"), c["pt_i"].alias("pt_i"),
        c["pt_j"].alias("pt_j"), *(c[x].alias(x) for x in COORDS),
        F.col("s.analysis_section").alias("analysis_section"),
        *(c[x].alias(x) for x in LOOKUP_IDS[:3]), F.col("s.section_row_id").alias("section_row_id"),
    )


def element_fanout(connectivity: DataFrame, points: DataFrame, sections: DataFrame) -> DataFrame:
    """Master rows per force record of each element: its lookup fan-out.

    Connectivity rows times their end-point matches (at least one), times
    section rows (at least one); group lists are one row per element.
    """
    keys = ["model_id", "unique_name"]
    ends = with_endpoints(connectivity, points).filter(F.col("unique_name").isNotNull())
    combos = ends.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_ends"))
    secs = sections.filter(F.col("unique_name").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_secs"))
    both = combos.join(secs, keys, "full")
    return both.select(*keys, (F.coalesce("n_ends", F.lit(1)) * F.coalesce("n_secs", F.lit(1))).alias("fanout"))


def model_envelope_lean(forces: DataFrame, connectivity: DataFrame, points: DataFrame, sections: DataFrame,
                        metrics=METRICS) -> DataFrame:
    """``model_envelope`` without building the master table.

    Row counts are distinct records times their element's fan-out.
    """
    keys = ["model_id", "unique_name"]
    records = selected_records(forces)
    extremes = records.groupBy("model_id").agg(*metric_aggs(metrics))
    distinct = records.select("model_id", "unique_name", "row_id").distinct()
    per_element = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
    counted = per_element.join(element_fanout(connectivity, points, sections), keys, "left")
    rows = counted.groupBy("model_id").agg(
        F.sum(F.col("n_records") * F.coalesce("fanout", F.lit(1))).cast("bigint").alias("n_rows"),
        F.count("unique_name").alias("elements"))
    return rows.join(extremes, "model_id").select("model_id", "n_rows", "elements", *(m.name for m in metrics))
