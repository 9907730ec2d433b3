"""Column stacks: elements linked end to end through shared points.

Element A supports element B when A's top point is B's bottom point. Stacks
are the connected components of that relation. Instead of emitting element
pairs (a point shared by many columns would give all pairs), the graph links
each element to its *junction* points -- points that are the top of some
element and the bottom of some element -- so edges grow with the rows.

Components come from hook-and-shortcut rounds: labels that touch a
smaller label across an edge are re-pointed to it, then pointer jumping
flattens the label trees. Element nodes sort before point nodes, so a
component's final label is its smallest element name. Every round is
checkpointed to the shared checkpoint folder to keep plans short. Its joins
merge sorted rows: the rounds would otherwise broadcast, and so send through the
driver, one table after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forcelab.operators.envelopes import combine_aggs
from forcelab.schema import METRIC_NAMES
from forcelab.session import shared_dir


def _node(kind: int, name) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), name.alias("name"))


def stack_graph(connectivity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the element-junction graph, per model."""
    rows = connectivity.filter(F.col("unique_name").isNotNull() & F.col("pt_i").isNotNull()
                               & F.col("pt_j").isNotNull()).select("model_id", "unique_name", "pt_i", "pt_j")
    tops = rows.select("model_id", F.col("pt_j").alias("point")).distinct()
    bottoms = rows.select("model_id", F.col("pt_i").alias("point")).distinct()
    junctions = tops.join(bottoms.hint("merge"), ["model_id", "point"])
    ends = rows.select("model_id", "unique_name", F.explode(F.array("pt_i", "pt_j")).alias("point"))
    links = ends.join(junctions.hint("merge"), ["model_id", "point"]).select(
        "model_id", _node(0, F.col("unique_name")).alias("a"), _node(1, F.col("point")).alias("b")).distinct()
    edges = links.unionByName(links.select("model_id", F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = rows.select("model_id", _node(0, F.col("unique_name")).alias("node")).unionByName(
        links.select("model_id", F.col("b").alias("node"))).distinct()
    return nodes, edges


def _jump(labels: DataFrame) -> DataFrame:
    """One pointer-jumping step: every node takes the label of its label."""
    up = labels.select("model_id", F.col("node").alias("label"), F.col("label").alias("up"))
    return labels.join(up.hint("merge"), ["model_id", "label"], "left").select(
        "model_id", "node", F.least(F.col("label"), F.coalesce("up", "label")).alias("label"))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(model_id, node, label)``: the smallest node of each node's component.

    Hook and shortcut: each round, every label that touches a smaller label
    across an edge is re-pointed to the smallest such label (so whole trees
    merge at once), then two pointer-jumping steps flatten the result. Labels
    only decrease and always name a node of the same component, so when no
    edge joins two labels, each component carries its smallest node. This always
    happens, as each round lowers at least one label; rounds grow with the logarithm of the component size, not its length.
    """
    shared_dir(nodes.sparkSession)
    links = edges.repartition("model_id", "a").checkpoint()
    labels = nodes.checkpoint().select("model_id", "node", F.col("node").alias("label"))
    while True:
        la = labels.select("model_id", F.col("node").alias("a"), F.col("label").alias("la"))
        lb = labels.select("model_id", F.col("node").alias("b"), F.col("label").alias("lb"))
        pairs = links.join(la.hint("merge"), ["model_id", "a"]).join(lb.hint("merge"), ["model_id", "b"]).filter(F.col("la") != F.col("lb"))
        hooks = pairs.groupBy("model_id", F.greatest("la", "lb").alias("label")).agg(
            F.min(F.least("la", "lb")).alias("to")).checkpoint()
        if hooks.isEmpty():
            return _flatten(labels)
        hooked = labels.join(hooks.hint("merge"), ["model_id", "label"], "left").select(
            "model_id", "node", F.coalesce("to", "label").alias("label"))
        labels = _jump(_jump(hooked)).repartition("model_id", "node").checkpoint()


def _flatten(labels: DataFrame) -> DataFrame:
    """Pointer-jump until every label is its own label."""
    while True:
        up = labels.select("model_id", F.col("node").alias("label"), F.col("label").alias("up"))
        pending = labels.join(up.hint("merge"), ["model_id", "label"]).filter(F.col("up") != F.col("label"))
        if pending.isEmpty():
            return labels
        labels = _jump(labels).repartition("model_id", "node").checkpoint()


def column_stacks(connectivity: DataFrame) -> DataFrame:
    """Per model and element: its stack (smallest element name) and stack size."""
    nodes, edges = stack_graph(connectivity)
    labels = connected_labels(nodes, edges)
    elements = labels.filter(F.col("node.kind") == 0).select(
        "model_id", F.col("node.name").alias("unique_name"), F.col("label.name").alias("stack_id"))
    sizes = elements.groupBy("model_id", "stack_id").agg(F.count(F.lit(1)).alias("stack_size"))
    return elements.join(sizes.hint("merge"), ["model_id", "stack_id"]).select("model_id", "unique_name", "stack_id", "stack_size")


def stack_envelope(element_env: DataFrame, stacks: DataFrame) -> DataFrame:
    """The seven extremes per stack, merged from its elements' envelopes."""
    joined = element_env.join(stacks.select("model_id", "unique_name", "stack_id").hint("merge"), ["model_id", "unique_name"])
    return joined.groupBy("model_id", "stack_id").agg(F.count(F.lit(1)).alias("elements"), *combine_aggs())


def column_schedule(elements: DataFrame, stacks: DataFrame) -> DataFrame:
    """Each stack from bottom to top as runs of elements with one section, with stories and force extremes.

    ``elements``: element envelopes with ``story`` and ``analysis_section``;
    those without height ``zi`` are left out. Elements at one height are
    ordered by name. A section that returns higher up starts a new run.
    """
    stack = ["model_id", "stack_id"]
    upwards = Window.partitionBy(*stack).orderBy("zi", "unique_name")
    placed = elements.filter("zi is not null").join(stacks.select("model_id", "unique_name", "stack_id").hint("merge"), ["model_id", "unique_name"])
    # A struct, as a missing section and no element below are both NULL.
    section = F.struct("analysis_section")
    starts = ~section.eqNullSafe(F.lag(section).over(upwards))
    runs = placed.withColumn("starts", starts.cast("int")).withColumn("run_no", F.sum("starts").over(upwards).cast("int"))
    place, end = F.struct("zi", "unique_name"), F.struct("unique_name", "story")
    found = runs.groupBy(*stack, "run_no", "analysis_section").agg(
        F.min_by(end, place).alias("lowest"), F.max_by(end, place).alias("highest"), F.count(F.lit(1)).alias("elements"), *combine_aggs())
    return found.select(*stack, "run_no", "analysis_section", F.col("lowest.unique_name").alias("from_element"), F.col("lowest.story").alias("from_story"),
                        F.col("highest.unique_name").alias("to_element"), F.col("highest.story").alias("to_story"), "elements", *METRIC_NAMES)


def load_takedown(forces: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Per element and load case: its lowest axial force, that of the elements it supports, and the difference.

    Forces are first summed per point, so a point shared by many columns costs
    its rows and not their pairs. That counts an element twice where two
    elements share several points, and lets one that begins and ends at the same
    point bear itself; only these rare pairs are listed, to take them out again.
    """
    lowest = forces.filter("unique_name is not null and output_case is not null and p is not null").groupBy(
        "model_id", "unique_name", "output_case").agg(F.min("p").alias("p"))
    rows = connectivity.filter("unique_name is not null and pt_i is not null and pt_j is not null")
    tops = rows.select("model_id", "unique_name", F.col("pt_j").alias("point")).distinct()
    bottoms = rows.select("model_id", "unique_name", F.col("pt_i").alias("point")).distinct()

    borne = lowest.join(bottoms, ["model_id", "unique_name"]).groupBy("model_id", "point", "output_case").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("above"))
    borne = tops.join(borne, ["model_id", "point"]).select("model_id", "unique_name", "output_case", "n", "above")

    def with_several(ends: DataFrame) -> DataFrame:
        return ends.join(ends.groupBy("model_id", "unique_name").count().filter("count > 1").drop("count"), ["model_id", "unique_name"])

    others = with_several(bottoms).withColumnRenamed("unique_name", "other")
    repeated = with_several(tops).join(others, ["model_id", "point"]).filter("unique_name != other").groupBy(
        "model_id", "unique_name", "other").agg((F.count(F.lit(1)) - 1).alias("times")).filter("times > 0")
    itself = tops.join(bottoms, ["model_id", "unique_name", "point"]).groupBy("model_id", "unique_name").agg(
        F.count(F.lit(1)).alias("times")).select("model_id", "unique_name", F.col("unique_name").alias("other"), "times")
    surplus = repeated.unionByName(itself).join(lowest.withColumnRenamed("unique_name", "other"), ["model_id", "other"]).select(
        "model_id", "unique_name", "output_case", (-F.col("times")).alias("n"), (-F.col("times") * F.col("p")).alias("above"))

    above = borne.unionByName(surplus).groupBy("model_id", "unique_name", "output_case").agg(
        F.sum("n").alias("n_above"), F.sum("above").alias("p_above")).filter("n_above > 0")
    return lowest.join(above, ["model_id", "unique_name", "output_case"], "left").fillna(0, ["n_above", "p_above"]).select(
        "model_id", "unique_name", "output_case", "p", "n_above", "p_above", (F.col("p") - F.col("p_above")).alias("added"))
