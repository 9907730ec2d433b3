"""Checks on received workbooks and on the defects of their sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forcelab.operators.master import FORCE_RECORD, coerce_columns, dealt_out, group_lists
from forcelab.schema import REQUIRED_SHEETS


def validate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Accept a workbook only when all five required sheets are present.

    Sheet names match exactly; NULL entries count as no sheet.
    """
    required = F.array(*(F.lit(s) for s in REQUIRED_SHEETS))
    sheets = F.coalesce(F.col("sheets"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda s: ~F.coalesce(F.exists(sheets, lambda x: x == s), F.lit(False)))
    extra = F.array_distinct(F.filter(sheets, lambda x: x.isNotNull() & ~F.array_contains(required, x)))
    return workbooks.select(
        "model_id", (F.size(missing) == 0).alias("accepted"), missing.alias("missing_sheets"),
        F.size(extra).cast("bigint").alias("extra_sheets"), "received_at",
    )


def quarantine(validation: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rejected workbooks with the reason they were rejected."""
    rejected = validation.filter(~F.col("accepted"))
    reason = F.concat(F.lit("missing sheets: "), F.array_join("missing_sheets", "; "))
    return rejected.join(workbooks.select("model_id", "file_name", "exported_at"), "model_id").select(
        "model_id", "file_name", "exported_at", "received_at", "missing_sheets", reason.alias("reason"))


def force_data_quality(forces: DataFrame, connectivity: DataFrame, points: DataFrame,
                       sections: DataFrame, groups: DataFrame) -> DataFrame:
    """Per model: defect counts that silently change results.

    Row-level counts come from one pass over the force rows; element-level
    counts from element-keyed aggregates joined on ``(model_id, unique_name)``.
    """
    element = ["model_id", "unique_name"]
    # A record's content is needed only to tell copies from others, so its hash is shuffled in its place.
    null_key = F.col("story").isNull() | F.col("unique_name").isNull() | F.col("output_case").isNull()
    rows = coerce_columns(forces.select(*FORCE_RECORD, F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in FORCE_RECORD)).alias("content")), "content")
    dealt = dealt_out(rows.select("model_id", "row_id", "content", "bad_cells", null_key.cast("int").alias("null_keys")), "model_id", "row_id")
    records = dealt.groupBy("model_id", "row_id", "content").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("bad_cells").alias("bad_cells"), F.max("null_keys").alias("null_keys"))
    per_row_id = records.groupBy("model_id", "row_id").agg(*(F.sum(c).alias(c) for c in ("n_rows", "bad_cells", "null_keys")))
    per_record = per_row_id.groupBy("model_id").agg(
        F.sum("n_rows").alias("n_rows"), F.count("row_id").alias("distinct_rows"), F.sum("bad_cells").alias("bad_cells"), F.sum("null_keys").alias("null_keys"))
    elements = forces.filter(F.col("unique_name").isNotNull()).select(*element).distinct()
    conn = connectivity.filter(F.col("unique_name").isNotNull())
    conn_counts = conn.groupBy(*element).agg(F.count(F.lit(1)).alias("n_conn"))
    point_ids = points.filter(F.col("point_id").isNotNull()).select("model_id", "point_id").distinct()
    ends = conn.select(*element, F.explode(F.array("pt_i", "pt_j")).alias("point_id")).filter(
        F.col("point_id").isNotNull())
    missing = ends.join(point_ids, ["model_id", "point_id"], "left_anti").select(*element).distinct() \
        .withColumn("missing_point", F.lit(1))
    has_section = sections.filter(F.col("unique_name").isNotNull()).select(*element).distinct() \
        .withColumn("has_section", F.lit(1))
    grouped = group_lists(groups).select(*element).withColumn("grouped", F.lit(1))
    flags = (elements.join(conn_counts, element, "left").join(missing, element, "left")
             .join(has_section, element, "left").join(grouped, element, "left"))
    per_element = flags.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum(F.when(F.col("n_conn").isNull(), 1).otherwise(0)).cast("bigint").alias("no_connectivity"),
        F.sum(F.when(F.col("n_conn") >= 2, 1).otherwise(0)).cast("bigint").alias("multi_connectivity"),
        F.sum(F.when(F.col("has_section").isNull(), 1).otherwise(0)).cast("bigint").alias("no_section"),
        F.sum(F.when(F.col("grouped").isNull(), 1).otherwise(0)).cast("bigint").alias("ungrouped"),
        F.sum(F.coalesce("missing_point", F.lit(0))).cast("bigint").alias("missing_point"),
    )
    out = per_record.join(per_element, "model_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "model_id", "n_rows", (F.col("n_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.coalesce("bad_cells", zero).alias("bad_cells"), F.coalesce("null_keys", zero).alias("null_keys"),
        *(F.coalesce(c, zero).alias(c) for c in ("elements", "no_connectivity", "multi_connectivity",
                                                 "no_section", "ungrouped", "missing_point")),
    )
