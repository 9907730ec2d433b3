"""Jobs that generate design files and keep stored ones in step with the analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelab.functions.numbers import strip_text
from forcelab.operators import design as dsg
from forcelab.operators import documents as doc
from forcelab.operators import editing as edit
from forcelab.operators import generate as gen
from forcelab.plans import documents as docplans
from forcelab.plans import design
from forcelab.plans.design import export_rows

STANDARD_TEMPLATE = 1


def generate_design_files(spark: SparkSession, root: str, template_id: int = STANDARD_TEMPLATE,
                          skeletons_path: str | None = None) -> DataFrame:
    """One design file per exported element, from the chosen template.

    ``skeletons_path`` names skeletons stored by ``store_template_skeletons``,
    so repeated runs skip parsing the templates.
    """
    skeletons = spark.read.parquet(skeletons_path) if skeletons_path else None
    return gen.design_files_from_rows(export_rows(spark, root), docplans.templates(spark, root), template_id,
                                      skeletons=skeletons)


def store_template_skeletons(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Parse every template once and store its skeleton under ``out``."""
    gen.template_skeletons(docplans.templates(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def file_elements(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored design files, each with the exported element it describes.

    A stored path is ``<model>/<group folder>/<element>.SCO``. The folder
    records the grouping at the time of that export, so files are matched on
    model and file name, and the folder decides only between several
    ``candidates``. ``unique_name`` is NULL unless exactly one element is left.
    """
    latest = docplans.latest_files(docplans.read_table(spark, root, "design_files"))
    steps = F.split("path", "/", -1)
    named = latest.select("doc_id", "model_id", "path", F.element_at(steps, -1).alias("file_name"), F.try_element_at(steps, F.lit(-2)).alias("folder"))
    paths = design.export_paths(spark, root).select("model_id", "file_name", "group_dir", "group_name", "unique_name")
    element, in_folder = F.struct("group_name", "unique_name"), F.col("group_dir") == F.col("folder")
    found = named.join(paths, ["model_id", "file_name"], "left").groupBy("doc_id", "model_id", "path").agg(
        F.count("unique_name").alias("candidates"), F.min(element).alias("only"),
        F.count_if(in_folder).alias("n_in_folder"), F.min(F.when(in_folder, element)).alias("in_folder"))
    chosen = F.when(F.col("candidates") == 1, F.col("only")).when(F.col("n_in_folder") == 1, F.col("in_folder"))
    return found.select("doc_id", "model_id", "path", "candidates", chosen["group_name"].alias("group_name"), chosen["unique_name"].alias("unique_name"))


def _latest_corpus(spark: SparkSession, root: str) -> DataFrame:
    latest = docplans.latest_files(docplans.read_table(spark, root, "design_files")).select("doc_id")
    return docplans.corpus(spark, root).join(latest, "doc_id", "left_semi")


def rewrite_param_lines(spark: SparkSession, root: str) -> DataFrame:
    """Key/value lines of the latest design files rewritten with current parameters."""
    docs = _latest_corpus(spark, root)
    _, _, data = docplans.parsed(spark, root, docs)
    params = doc.document_params(data)
    matched = file_elements(spark, root).filter(F.col("unique_name").isNotNull())
    values = design.design_parameters(spark, root)
    updates = matched.join(values, ["model_id", "group_name", "unique_name"]).select(
        "doc_id", "param_key", "num_value", "text_value")
    return edit.rewrite_param_lines(data, params, updates)


def current_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, row_no, cells)``: current load lines of each latest file's element."""
    matched = file_elements(spark, root).filter(F.col("unique_name").isNotNull())
    loads = dsg.sectional_loads(export_rows(spark, root))
    rows = edit.with_load_texts(matched.join(loads, ["model_id", "group_name", "unique_name"]))
    return rows.select("doc_id", F.col("lc").alias("row_no"), edit.load_cells(rows).alias("cells"))


def replace_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """New loads-table lines of the latest design files, under their own headers."""
    docs = _latest_corpus(spark, root)
    _, tables, data = docplans.parsed(spark, root, docs)
    targets = doc.loads_tables(tables)
    return edit.replace_rows(doc.table_headers(data), targets, current_load_rows(spark, root))


def assemble_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every design file written back from its parsed form, with change flags."""
    docs = docplans.corpus(spark, root)
    lines, tables, data = docplans.parsed(spark, root, docs)
    text = edit.assemble_documents(edit.document_output_lines(lines, tables, data))
    return docs.select("doc_id", "path", F.col("text").alias("original")).join(text, "doc_id", "left").select(
        "doc_id", "path", F.coalesce("text", F.lit(edit.CRLF)).alias("text"),
        (F.coalesce("text", F.lit(edit.CRLF)) != F.col("original")).alias("changed"))


def refreshed_design_files(spark: SparkSession, root: str) -> DataFrame:
    """Latest design files with current parameters and loads, as text."""
    docs = _latest_corpus(spark, root)
    lines, tables, data = docplans.parsed(spark, root, docs)
    params = doc.document_params(data)
    matched = file_elements(spark, root).filter(F.col("unique_name").isNotNull())
    values = design.design_parameters(spark, root)
    updates = matched.join(values, ["model_id", "group_name", "unique_name"]).select(
        "doc_id", "param_key", "num_value", "text_value")
    rewritten = edit.rewrite_param_lines(data, params, updates)
    targets = doc.loads_tables(tables).join(matched.select("doc_id"), "doc_id", "left_semi")
    rows = edit.replace_rows(doc.table_headers(data), targets, current_load_rows(spark, root))
    out = edit.document_output_lines(lines, tables, data, rewritten, targets, rows)
    return edit.assemble_documents(out).join(docs.select("doc_id", "path"), "doc_id")


def design_file_staleness(spark: SparkSession, root: str, tolerance: float = 1e-6) -> DataFrame:
    """Per latest design file: how many of its loads does its element no longer have?

    A load is unchanged if the element has a row of the same case with equal
    axial force and moments, up to ``tolerance`` times the larger one. Rows that
    the file lacks don't make it stale, as an export may hold only a selection.
    ``changed_loads`` and ``stale`` are NULL for files without a clear element.
    """
    files = file_elements(spark, root)
    forces = ("nf", "mfy", "mfz")
    current = dsg.sectional_loads(export_rows(spark, root)).select(
        "model_id", "unique_name", strip_text(F.col("comment")).alias("comment"), F.lit(True).alias("known"), *(F.col(f).alias(f"current_{f}") for f in forces))

    def same(force: str):
        a, b = (F.nanvl(F.col(c), F.lit(None).cast("double")) for c in (force, f"current_{force}"))
        larger = F.greatest(F.abs(a), F.abs(b))
        near = (a == b) | ((F.abs(a - b) <= tolerance * larger) & (larger < float("inf")))
        return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(near)

    stored = docplans.design_corpus_loads(spark, root).select("doc_id", "row_no", "comment", *forces)
    pairs = stored.join(files.select("doc_id", "model_id", "unique_name"), "doc_id").join(current, ["model_id", "unique_name", "comment"], "left")
    unchanged = F.coalesce(F.col("known") & same("nf") & same("mfy") & same("mfz"), F.lit(False))
    loads = pairs.groupBy("doc_id", "row_no").agg(F.bool_or(unchanged).alias("unchanged"))
    counts = loads.groupBy("doc_id").agg(F.count(F.lit(1)).alias("file_loads"), F.count_if(~F.col("unchanged")).alias("changed_loads"))
    changed = F.when(F.col("unique_name").isNotNull(), F.coalesce("changed_loads", F.lit(0)))
    return files.join(counts, "doc_id", "left").select(
        "doc_id", "path", "model_id", "candidates", "unique_name", F.coalesce("file_loads", F.lit(0)).alias("file_loads"),
        changed.alias("changed_loads"), (changed > 0).alias("stale"))
