"""Declared schemas and readers for the stored sheet tables.

Every model table carries ``model_id`` (which workbook) and ``row_id`` (the row
in its sheet, which orders a model's rows as exported). Tables are Parquet,
ideally partitioned by ``model_id`` so that per-model jobs prune files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()
_TS, _I = T.TimestampType(), T.IntegerType()
_STRINGS = T.ArrayType(_S)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS = {
    "workbooks": _schema(
        ("model_id", _S), ("file_name", _S), ("analysis_version", _S), ("units", _S),
        ("sheets", _STRINGS), ("file_bytes", _L), ("exported_at", _TS), ("received_at", _TS),
    ),
    "column_forces": _schema(
        ("model_id", _S), ("row_id", _L), ("story", _S), ("unique_name", _S), ("output_case", _S),
        ("step_type", _S), ("station", _D),
        ("p", _S), ("t", _S), ("v2", _S), ("v3", _S), ("m2", _S), ("m3", _S),
    ),
    "column_connectivity": _schema(
        ("model_id", _S), ("row_id", _L), ("unique_name", _S), ("length", _D), ("pt_i", _S), ("pt_j", _S),
    ),
    "point_coords": _schema(
        ("model_id", _S), ("row_id", _L), ("point_id", _S), ("x", _D), ("y", _D), ("z", _D),
    ),
    "frame_sections": _schema(
        ("model_id", _S), ("row_id", _L), ("unique_name", _S), ("design_type", _S), ("analysis_section", _S),
    ),
    "group_assignments": _schema(
        ("model_id", _S), ("row_id", _L), ("object_type", _S), ("unique_name", _S), ("group_name", _S),
    ),
    "design_files": _schema(
        ("doc_id", _L), ("model_id", _S), ("path", _S), ("modified_at", _TS), ("content", T.BinaryType()),
    ),
    "design_templates": _schema(("template_id", _I), ("name", _S), ("content", T.BinaryType())),
    "export_requests": _schema(
        ("request_id", _L), ("model_id", _S), ("template_id", _I), ("group_names", _STRINGS),
        ("stories", _STRINGS), ("output_cases", _STRINGS), ("requested_at", _TS), ("requested_by", _S),
    ),
    "workbook_files": _schema(
        ("file_id", _L), ("model_id", _S), ("file_name", _S), ("received_at", _TS), ("content", T.BinaryType()),
    ),
}

MASTER_SCHEMA = _schema(
    ("model_id", _S), ("row_id", _L), ("connectivity_row_id", _L), ("point_i_row_id", _L),
    ("point_j_row_id", _L), ("section_row_id", _L), ("group_name", _S), ("story", _S), ("unique_name", _S),
    ("output_case", _S), ("p", _D), ("t", _D), ("v2", _D), ("v3", _D), ("m2", _D), ("m3", _D), ("length", _D),
    ("pt_i", _S), ("pt_j", _S), ("xi", _D), ("yi", _D), ("zi", _D), ("xj", _D), ("yj", _D), ("zj", _D),
    ("analysis_section", _S),
)

FILE_MASTER_SCHEMA = T.StructType([T.StructField("file_id", _L), *MASTER_SCHEMA.fields])

STORY_ENVELOPE_SCHEMA = _schema(
    ("model_id", _S), ("story", _S), ("story_num", _L), ("story_label", _S), ("p_tension", _D),
    ("p_compression", _D), ("t_abs", _D), ("v2_abs", _D), ("v3_abs", _D), ("m2_abs", _D), ("m3_abs", _D),
)

REQUEST_FILE_SCHEMA = _schema(
    ("request_id", _L), ("model_id", _S), ("template_id", _I), ("group_name", _S), ("unique_name", _S),
    ("path", _S), ("n_loads", _L), ("b", _D), ("h", _D), ("lu_mm", _D),
)

SHEET_TABLES = ("column_forces", "column_connectivity", "point_coords", "frame_sections", "group_assignments")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sheets:
    """The five sheet tables of a set of models."""

    forces: DataFrame
    connectivity: DataFrame
    points: DataFrame
    sections: DataFrame
    groups: DataFrame

    def for_models(self, models: DataFrame) -> "Sheets":
        """Restrict every sheet to the models listed in ``models.model_id``."""
        keep = models.select("model_id").distinct()
        return Sheets(*(t.join(keep, "model_id", "left_semi") for t in self))

    def __iter__(self):
        return iter((self.forces, self.connectivity, self.points, self.sections, self.groups))


def read_sheets(spark: SparkSession, root: str) -> Sheets:
    """Read the five sheet tables stored under ``root``."""
    return Sheets(*(read_table(spark, root, name) for name in SHEET_TABLES))


def write_by_model(table: DataFrame, path: str) -> None:
    """Write ``table`` partitioned by ``model_id``, replacing only the models it holds."""
    # Each model goes to as few tasks as its size allows, so it gets few files.
    spread = table.sparkSession.sql("SELECT /*+ REBALANCE(model_id) */ * FROM {table}", table=table)
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_id").parquet(path)


def write_sheets(sheets: Sheets, root: str) -> None:
    """Store sheet tables under ``root`` by model, replacing those of the models they hold.

    Jobs for some models then read only these models' files.
    """
    for name, table in zip(SHEET_TABLES, sheets):
        write_by_model(table, table_path(root, name))


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table this package wrote under ``path``, read with its declared schema.

    Declaring the schema keeps partition values such as ``model_id`` text (no
    type inference); a folder that was never written reads as an empty table.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
