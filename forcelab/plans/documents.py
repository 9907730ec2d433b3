"""Jobs over a corpus of design files: parse, extract and report.

The stored ``design_files`` table holds one row per file with its raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelab.functions.numbers import strip_text
from forcelab.operators import changes
from forcelab.operators import documents as doc
from forcelab.schema import EXPORT_KEYS
from forcelab.sources.tables import read_table


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, model_id, path, modified_at, text)`` of every design file."""
    files = read_table(spark, root, "design_files")
    return files.select("doc_id", "model_id", "path", "modified_at", doc.decode_latin1(F.col("content")).alias("text"))


def parsed(spark: SparkSession, root: str, docs: DataFrame | None = None):
    """(lines, tables, data lines) of a corpus."""
    docs = docs if docs is not None else corpus(spark, root)
    lines = doc.document_lines(docs)
    tables = doc.document_objects(lines)
    return lines, tables, doc.table_lines(lines, tables)


def read_design_files(spark: SparkSession, root: str) -> DataFrame:
    """Every stored design file decoded as Latin-1 with its line and block counts."""
    return doc.read_design_files(read_table(spark, root, "design_files"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every design file with its role, block number and block name."""
    lines, _, _ = parsed(spark, root)
    return lines.select("doc_id", "line_no", "block_no", "object_name", "role", "raw")


def document_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted table of every design file, as key/value or tabular."""
    _, tables, _ = parsed(spark, root)
    return tables.select("doc_id", "table_no", "object_name", "kind", "n_data_lines")


def document_params(spark: SparkSession, root: str) -> DataFrame:
    """Typed keys and values of the key/value tables of every design file."""
    _, _, data = parsed(spark, root)
    return doc.document_params(data)


def document_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed, header-named cells of the tabular tables of every design file."""
    _, _, data = parsed(spark, root)
    return doc.document_rows(data)


def document_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load rows of each design file's loads table, when that table is tabular."""
    _, tables, data = parsed(spark, root)
    return doc.document_loads(doc.document_rows(data), tables)


def update_params_report(spark: SparkSession, root: str,
                         keys=(*EXPORT_KEYS, "Remark")) -> DataFrame:
    """Per design file and export key: is it settable, and in how many tables."""
    docs = corpus(spark, root)
    _, _, data = parsed(spark, root, docs)
    return doc.update_params_report(doc.document_params(data), docs, keys)


def latest_files(files: DataFrame) -> DataFrame:
    """One file per path: the latest ``modified_at``, ties to the largest ``doc_id``."""
    grouped = files.groupBy("path").agg(
        F.max_by(F.struct("doc_id", "model_id", "modified_at"), F.struct("modified_at", "doc_id")).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    )
    return grouped.select("path", "latest.doc_id", "latest.model_id", "latest.modified_at", "versions")


def latest_design_files(spark: SparkSession, root: str) -> DataFrame:
    """One design file per path: the latest re-export."""
    return latest_files(read_table(spark, root, "design_files"))


def templates(spark: SparkSession, root: str) -> DataFrame:
    """Design templates as documents: ``doc_id`` is the template id."""
    t = read_table(spark, root, "design_templates")
    return t.select(F.col("template_id").cast("bigint").alias("doc_id"), "name",
                    doc.decode_latin1(F.col("content")).alias("text"))


def template_check(spark: SparkSession, root: str) -> DataFrame:
    """Per template and export key: settable? and the loads table's columns."""
    docs = templates(spark, root)
    _, tables, data = parsed(spark, root, docs)
    report = doc.update_params_report(doc.document_params(data), docs, EXPORT_KEYS)
    loads = doc.loads_tables(tables).join(doc.table_headers(data), ["doc_id", "table_no"], "left").select(
        "doc_id", F.lit(True).alias("has_loads"),
        F.coalesce("columns", F.array().cast("array<string>")).alias("load_columns"))
    out = report.join(loads, "doc_id", "left")
    return out.select(F.col("doc_id").cast("int").alias("template_id"), "param_key", "found",
                      F.coalesce("has_loads", F.lit(False)).alias("has_loads"), "load_columns")


def design_corpus_loads(spark: SparkSession, root: str) -> DataFrame:
    """Axial and moment loads of every latest design file, one row per load row."""
    latest = latest_files(read_table(spark, root, "design_files")).select("doc_id", "path")
    docs = corpus(spark, root).join(latest.select("doc_id"), "doc_id", "left_semi")
    _, tables, data = parsed(spark, root, docs)
    rows = doc.document_rows(data).join(doc.loads_tables(tables), ["doc_id", "table_no"], "left_semi")
    number = F.when(F.col("kind") == "int", F.col("int_value").cast("double")).when(
        F.col("kind") == "float", F.col("float_value"))

    def pick(name, value):
        return F.max(F.when(F.col("column_name") == name, value)).alias(name.lower())

    wide = rows.groupBy("doc_id", "row_no").agg(
        pick("LC", number), pick("Nf", number), pick("Mfy", number), pick("Mfz", number),
        pick("Comment", strip_text(F.col("raw_cell"))),
    )
    return wide.join(latest, "doc_id").select("doc_id", "path", "row_no", "lc", "nf", "mfy", "mfz", "comment")


def design_file_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each re-export of a design file changed against the version before, with old and new values."""
    files = read_table(spark, root, "design_files")
    versions = changes.successive_versions(files)
    compared = versions.select(F.explode(F.array("doc_id", "previous_doc_id")).alias("doc_id"))
    _, tables, data = parsed(spark, root, corpus(spark, root).join(compared, "doc_id", "left_semi"))
    loads = doc.document_rows(data).join(doc.loads_tables(tables), ["doc_id", "table_no"], "left_semi")
    return changes.version_changes(versions, changes.document_fields(tables, doc.document_params(data), loads))
