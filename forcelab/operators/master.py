"""The master table: force records enriched with geometry, section and groups.

All keys are per model: every join and grouping key starts with ``model_id``.
Lookups keep their fan-out (an element with two connectivity rows gives two
master rows per force record) and carry their own row ids, so that
``(model_id, row_id) + lookup row ids`` identifies a master row. NULL keys
never match.

Plan shape: the four lookups are reduced to element level first (connectivity
with both end points, sections, joined group lists), so the large force table
is shuffled and sorted once, by ``(model_id, unique_name)``, and that one order
serves the de-duplication and all three element joins. Lookups read straight
from a sheet are merged in that order: their files compress so well that Spark
would broadcast millions of elements to every task. AQE broadcasts the others
when they are small.
Records without an element name can match nothing; they skip the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forcelab.functions.numbers import is_bad_cell, parse_force
from forcelab.schema import DEFAULT_GROUP, FORCES, GROUP_SEPARATOR
from forcelab.sources.tables import Sheets

ELEMENT_KEY = ["model_id", "unique_name"]

FORCE_RECORD = ("model_id", "row_id", "story", "unique_name", "output_case") + FORCES

MASTER_COLUMNS = (
    "model_id", "row_id", "connectivity_row_id", "point_i_row_id", "point_j_row_id", "section_row_id",
    "group_name", "story", "unique_name", "output_case", "p", "t", "v2", "v3", "m2", "m3",
    "length", "pt_i", "pt_j", "xi", "yi", "zi", "xj", "yj", "zj", "analysis_section",
)


def coerce_columns(forces: DataFrame, *keep: str) -> DataFrame:
    """Parse the six raw force cells to DOUBLE and count the bad ones; columns named in ``keep`` stay."""
    parsed = {f: parse_force(F.col(f)) for f in FORCES}
    bad = sum(is_bad_cell(F.col(f), parsed[f]).cast("int") for f in FORCES)
    return forces.select(
        "model_id", "row_id", "story", "unique_name", "output_case",
        *(parsed[f].alias(f) for f in FORCES),
        bad.cast("int").alias("bad_cells"), *keep,
    )


def dealt_out(records: DataFrame, *keys: str) -> DataFrame:
    """Force records dealt by ``keys`` to ``spark.sql.shuffle.partitions`` tasks.

    Without a number, Spark merges parts by their compressed size. Force records
    compress so well that a task would then hold many millions of them in memory.
    """
    return records.repartition(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def coerce_forces(forces: DataFrame) -> DataFrame:
    """One typed row per distinct ``(model_id, row_id)`` force record.

    Repeated sheet rows are identical copies and count once (a whole-row
    distinct, which plans as a hash aggregate). A bad cell becomes NULL and
    its record stays.
    """
    # Dealt out first, records are compared in small parts; otherwise each task
    # would hold all the records of its piece of a file in memory. Neighbouring rows
    # stay together, as they share stories, so later summaries by story are few.
    blocks = forces.select(*FORCE_RECORD, F.expr("row_id div 10000").alias("block"))
    return coerce_columns(dealt_out(blocks, "model_id", "block").distinct())


def group_lists(groups: DataFrame) -> DataFrame:
    """Each element's group names joined with ``", "`` in sheet order.

    Rows of every object type count; rows without name or group are skipped;
    repeats are kept. Aggregates before any join, so it yields one row per
    ``(model_id, unique_name)``.
    """
    named = groups.filter(F.col("unique_name").isNotNull() & F.col("group_name").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("row_id", "group_name")))
    return named.groupBy(*ELEMENT_KEY).agg(
        F.array_join(F.transform(ordered, lambda g: g["group_name"]), GROUP_SEPARATOR).alias("group_name"),
        F.count(F.lit(1)).alias("n_groups"),
    )


def connectivity_lookup(connectivity: DataFrame) -> DataFrame:
    return connectivity.filter(F.col("unique_name").isNotNull()).select(
        "model_id", "unique_name", F.col("row_id").alias("connectivity_row_id"), "length", "pt_i", "pt_j",
    ).hint("merge")


def point_lookup(points: DataFrame, end: str) -> DataFrame:
    """Point coordinates renamed for the ``i`` (bottom) or ``j`` (top) end."""
    return points.filter(F.col("point_id").isNotNull()).select(
        "model_id",
        F.col("point_id").alias(f"pt_{end}"),
        F.col("row_id").alias(f"point_{end}_row_id"),
        F.col("x").alias(f"x{end}"),
        F.col("y").alias(f"y{end}"),
        F.col("z").alias(f"z{end}"),
    )


def section_lookup(sections: DataFrame) -> DataFrame:
    return sections.filter(F.col("unique_name").isNotNull()).select(
        "model_id", "unique_name", F.col("row_id").alias("section_row_id"), "analysis_section",
    ).hint("merge")


def with_endpoints(connectivity: DataFrame, points: DataFrame) -> DataFrame:
    """Each connectivity row with the coordinates of both end points.

    Left joins on ``pt_i`` and ``pt_j``; a point id occurring twice multiplies
    rows. Unmatched ends give NULL coordinates and row ids.
    """
    conn = connectivity.select("model_id", "row_id", "unique_name", "length", "pt_i", "pt_j")
    return (
        conn.join(point_lookup(points, "i"), ["model_id", "pt_i"], "left")
        .join(point_lookup(points, "j"), ["model_id", "pt_j"], "left")
    )


def distinct_records(forces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct force records split into (named, unnamed).

    Named records are hash-partitioned by element so the de-duplication and
    the element joins share one shuffle; unnamed records match no lookup.
    """
    # Repeated rows are identical copies, so the first of equal rows is kept. They are
    # found in the order that the joins need, which takes less memory than a distinct's
    # hash tables; with every column a key, filters on story or case still reach the scan.
    columns = ELEMENT_KEY + [c for c in forces.columns if c not in ELEMENT_KEY]
    copies = Window.partitionBy(*columns).orderBy("row_id")
    named = (
        dealt_out(forces.filter(F.col("unique_name").isNotNull()), *ELEMENT_KEY)
        .withColumn("copy", F.row_number().over(copies)).filter("copy = 1").drop("copy")
    )
    unnamed = forces.filter(F.col("unique_name").isNull()).distinct()
    return named, unnamed


def with_connectivity(forces: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Distinct force records with element length and end point ids (left join)."""
    named, unnamed = distinct_records(forces.select("model_id", "row_id", "unique_name"))
    conn = connectivity_lookup(connectivity)
    joined = named.join(conn, ELEMENT_KEY, "left")
    return joined.unionByName(unnamed, allowMissingColumns=True).select(
        "model_id", "row_id", "connectivity_row_id", "unique_name", "length", "pt_i", "pt_j",
    )


def with_section(forces: DataFrame, sections: DataFrame) -> DataFrame:
    """Distinct force records with the analysis section name (left join)."""
    named, unnamed = distinct_records(forces.select("model_id", "row_id", "unique_name"))
    joined = named.join(section_lookup(sections), ELEMENT_KEY, "left")
    return joined.unionByName(unnamed, allowMissingColumns=True).select(
        "model_id", "row_id", "section_row_id", "analysis_section",
    )


def build_master(sheets: Sheets) -> DataFrame:
    """Enrich every distinct force record into the 26-column master table."""
    named, unnamed = distinct_records(sheets.forces.select(*FORCE_RECORD))
    elements = (
        with_endpoints(sheets.connectivity, sheets.points)
        .filter(F.col("unique_name").isNotNull())
        .withColumnRenamed("row_id", "connectivity_row_id")
    )
    groups = group_lists(sheets.groups).drop("n_groups")
    joined = (
        named.join(elements, ELEMENT_KEY, "left")
        .join(section_lookup(sheets.sections), ELEMENT_KEY, "left")
        .join(groups, ELEMENT_KEY, "left")
    )
    rows = joined.unionByName(unnamed, allowMissingColumns=True)
    rows = coerce_columns_in_place(rows)
    return rows.withColumn("group_name", F.coalesce("group_name", F.lit(DEFAULT_GROUP))).select(*MASTER_COLUMNS)


def coerce_columns_in_place(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f: parse_force(F.col(f)) for f in FORCES})


def selected_rows(master: DataFrame) -> DataFrame:
    """Master rows kept when every story and case is selected (both non-NULL)."""
    return master.filter(F.col("story").isNotNull() & F.col("output_case").isNotNull())
