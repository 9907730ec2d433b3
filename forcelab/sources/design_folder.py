"""Reading design files straight from a folder tree of ``.SCO`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_design_folder(spark: SparkSession, folder: str, model_depth: bool = True) -> DataFrame:
    """Design files under ``folder`` as ``(doc_id, model_id, path, modified_at, content)``.

    Uses Spark's ``binaryFile`` source (one row per file, read on executors).
    ``path`` is relative to ``folder``; with ``model_depth`` its first folder
    is taken as the model id (``<model>/<group folder>/<element>.SCO``).
    ``doc_id`` is a stable 64-bit hash of the relative path.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.SCO")
             .option("recursiveFileLookup", "true").load(folder))
    base = folder.rstrip("/") + "/"
    relative = F.regexp_replace(F.regexp_replace("path", "^file:", ""), "^" + _escape(base), "")
    model = F.split(relative, "/", -1).getItem(0) if model_depth else F.lit(None).cast("string")
    return files.select(F.xxhash64(relative).alias("doc_id"), model.alias("model_id"), relative.alias("path"),
                        F.col("modificationTime").alias("modified_at"), "content")


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)
