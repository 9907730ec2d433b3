"""Approximate statistics for very large models: mergeable sketches.

Both aggregates build partial sketches per task (quantile summaries, HLL++),
so only small sketches cross the shuffle, whatever the size of a model or story.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forcelab.schema import DEFAULT_GROUP, FORCES, GROUP_SEPARATOR

# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01


def approx_force_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles per model, story and force; ``n`` is exact."""
    # All six forces are summarised beside each other, so that a record stays one row.
    summaries = F.array(*(F.struct(F.lit(f).alias("force"), F.count(f).alias("n"), F.percentile_approx(f, [0.25, 0.5, 0.75], accuracy).alias("q"))
                          for f in FORCES))
    stories = records.filter(F.col("story").isNotNull()).groupBy("model_id", "story").agg(summaries.alias("forces"))
    return stories.select("model_id", "story", F.inline("forces")).filter("n > 0").select(
        "model_id", "story", "force", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_group_elements(master: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct element count per model and single group name.

    ``master`` needs ``model_id``, ``unique_name`` and ``group_name``; it may
    be element-level rows (see ``element_groups``), which is far smaller.
    """
    pieces = master.select("model_id", "unique_name",
                           F.explode(F.array_distinct(F.split("group_name", GROUP_SEPARATOR, -1))).alias("group_value"))
    return pieces.groupBy("model_id", "group_value").agg(
        F.approx_count_distinct("unique_name", rsd).alias("approx_elements"))


def element_groups(forces: DataFrame, group_lists: DataFrame) -> DataFrame:
    """Distinct elements with force records and their group list (or the default group).

    The distinct runs with partial aggregation, so only element-level rows
    are shuffled; it gives the same group pieces and element sets as the
    master table.
    """
    elements = forces.select("model_id", "unique_name").distinct()
    return elements.join(group_lists.select("model_id", "unique_name", "group_name"),
                         ["model_id", "unique_name"], "left").select(
        "model_id", "unique_name", F.coalesce("group_name", F.lit(DEFAULT_GROUP)).alias("group_name"))
