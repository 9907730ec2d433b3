"""Jobs that write reports and design files to a folder.

Each job writes below ``out`` (by default a fresh folder below the cluster's
shared checkpoint folder) and returns the rows it wrote, or a manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelab.operators import filters as flt
from forcelab.plans import analysis
from forcelab.plans.analysis import master_rows
from forcelab.plans.export import generate_design_files
from forcelab.schema import LOOKUP_IDS, REPORT_COLUMNS
from forcelab.session import scratch_path, stored
from forcelab.sources.tables import read_table
from forcelab.sinks import files as sink


def _manifest(spark: SparkSession, status: DataFrame, out: str) -> DataFrame:
    status.write.mode("overwrite").parquet(f"{out}/_manifest")
    return spark.read.parquet(f"{out}/_manifest")


def governing_rows_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One CSV file of governing rows per model; returns the governing rows."""
    out = out or scratch_path(spark, "governing_rows_csv")
    governing = stored(analysis.governing_rows(spark, root), "governing_rows")
    models = read_table(spark, root, "column_forces").select("model_id")
    _manifest(spark, sink.governing_csv_files(governing, models, out), out)
    return governing


def picked_cells_csv(spark: SparkSession, root: str, positions=(2, 0), titles=("Output Case", "P", "Story"),
                     out: str | None = None) -> DataFrame:
    """One CSV file per model with the cells picked from its governing rows; returns the picked cells.

    ``positions`` count a model's rows from 0; both picks keep their order.
    """
    out = out or scratch_path(spark, "picked_cells_csv")
    names = {title: name for name, title in sink.GOVERNING_TITLES.items()}
    picked = stored(flt.pick_cells(analysis.governing_rows(spark, root), positions, [names[t] for t in titles or ()]), "picked_cells")
    shown = {name: sink.GOVERNING_TITLES[name] for name in picked.columns[2:]}
    _manifest(spark, sink.model_csv_files(picked, "line_no", shown, out), out)
    return picked


def selection_csv(spark: SparkSession, root: str, groups=("Core",), out: str | None = None) -> DataFrame:
    """CSV report per model of the selected master rows, in source order."""
    out = out or scratch_path(spark, "selection_csv")
    chosen = stored(flt.filter_forces(master_rows(spark, root), groups), "selection")
    _manifest(spark, sink.report_csv(chosen, out, ["row_id", *LOOKUP_IDS]), out)
    return chosen.select("model_id", "row_id", *(name for name, _ in REPORT_COLUMNS))


def write_design_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every generated design file; returns the manifest of written files."""
    out = out or scratch_path(spark, "design_files")
    return _manifest(spark, sink.write_design_files(generate_design_files(spark, root), out), out)


def bundle_design_archives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One ZIP archive per model and group folder; returns the archive manifest."""
    out = out or scratch_path(spark, "design_archives")
    return _manifest(spark, sink.bundle_design_archives(generate_design_files(spark, root), out), out)
