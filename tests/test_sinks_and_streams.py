"""Round trips of the file sinks and restart behaviour of the streaming loads."""

import glob
import os
import shutil
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forcelab.plans import analysis, export, operations, reports
from forcelab.sinks import files as sink
from forcelab.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def _sorted_rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in key(r)))


def test_governing_csv_files(spark, root, tmp_path):
    out = str(tmp_path / "csv")
    governing = reports.governing_rows_csv(spark, root, out)
    models = {r.model_id for r in read_table(spark, root, "column_forces").select("model_id").distinct().collect()}
    files = sorted(glob.glob(f"{out}/*.csv"))
    assert {os.path.basename(f)[:-4] for f in files} == models
    first = pd.read_csv(files[0], keep_default_na=False)
    assert list(first.columns)[:5] == ["Maximum Type", "Story", "Unique Name", "Group Name", "Output Case"]
    model = os.path.basename(files[0])[:-4]
    want = [r.maximum_type for r in governing.filter(F.col("model_id") == model).orderBy("metric_order").collect()]
    assert list(first["Maximum Type"]) == want


def test_selection_csv_one_file_per_model(spark, root, tmp_path):
    out = str(tmp_path / "sel")
    rows = reports.selection_csv(spark, root, out=out)
    folders = glob.glob(f"{out}/model_id=*")
    assert len(folders) == rows.select("model_id").distinct().count()
    for folder in folders:
        assert len(glob.glob(f"{folder}/*.csv")) == 1
    total = sum(len(pd.read_csv(f, keep_default_na=False)) for f in glob.glob(f"{out}/*/*.csv"))
    assert total == rows.count()


def test_design_files_written_as_generated(spark, root, tmp_path):
    written = reports.write_design_files(spark, root, f"file:{tmp_path}/sco").collect()
    generated = {(r.model_id, r.group_name, r.unique_name): r.text for r in export.generate_design_files(spark, root).collect()}
    assert len(written) == len(generated) and len({r.path for r in written if r.path}) == len([r for r in written if r.path])
    for r in written:
        text = generated[r.model_id, r.group_name, r.unique_name]
        if r.path is None:
            assert any(ord(c) > 255 for c in text)
        else:
            assert (tmp_path / "sco" / r.path).read_bytes().decode("latin-1") == text


#: Elements and groups made up for the test, whose names clash or try to leave their folder.
CLASHING = [("M/1", "..", "a", "../a.SCO", ".."), ("M/1", "", "a", "/a.SCO", ""), ("M/1", "_", "a", "_/a.SCO", "_"),
            ("M/1", "Core", "A/1", "Core/A_1.SCO", "Core"), ("M/1", "Core ", "A_1", "Core/A_1.SCO", "Core"), ("M/1", "Core", "x", "Core/x.SCO", "Core")]


def test_clashing_names_keep_separate_files(spark, tmp_path):
    rows = [(m, g, e, d, p, f"text of {g}|{e}" if e != "x" else "\u4e00") for m, g, e, p, d in CLASHING]
    files = spark.createDataFrame(rows, "model_id string, group_name string, unique_name string, group_dir string, path string, text string")
    written = sink.write_design_files(files, f"file:{tmp_path}/sco").collect()
    assert {(tmp_path / "sco" / r.path).resolve().read_text() for r in written if r.path} == {r[5] for r in rows if r[2] != "x"}
    assert all((tmp_path / "sco" / "M%2F1") in (tmp_path / "sco" / r.path).resolve().parents for r in written if r.path)
    archives = {r.group_dir: r for r in sink.bundle_design_archives(files, f"file:{tmp_path}/zip").collect()}
    assert {k: (r.archive_name, r.n_files) for k, r in archives.items()} == {
        "..": ("_...zip", 1), "": ("_.zip", 1), "_": ("__.zip", 1), "Core": ("Core.zip", 2)}
    with zipfile.ZipFile(tmp_path / "zip" / "M%2F1" / "Core.zip") as archive:
        assert {archive.read(n).decode() for n in archive.namelist()} == {"text of Core|A/1", "text of Core |A_1"}


def test_archives_hold_every_encodable_file(spark, root, tmp_path):
    files = reports.write_design_files(spark, root, str(tmp_path / "sco")).filter("path is not null").collect()
    archives = reports.bundle_design_archives(spark, root, str(tmp_path / "zip")).collect()
    assert sum(r.n_files for r in archives) == len(files) and sum(r.total_bytes for r in archives) == sum(r.n_bytes for r in files)
    assert len(list(tmp_path.glob("zip/*/*.zip"))) == len(archives)


def _split_arrivals(spark, root, folder, table, order):
    """Copy a table as several files, in arrival order, into ``folder``."""
    rows = read_table(spark, root, table).orderBy(order).toPandas()
    chunks = [rows.iloc[i::3] for i in range(3)]
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        chunk.to_parquet(f"{folder}/{table}-{i}.parquet", index=False, coerce_timestamps="us")
    return [f"{folder}/{table}-{i}.parquet" for i in range(3)]


def test_master_table_rerun_replaces_one_model(spark, root, tmp_path):
    out = str(tmp_path / "master")
    full = analysis.build_master_table(spark, root, out)
    n = full.count()
    models = full.select("model_id").distinct().count()
    model = full.select("model_id").first().model_id
    again = analysis.build_master_table(spark, root, out, models=[model])
    assert again.count() == n
    assert len(glob.glob(f"{out}/model_id=*")) == models


def test_request_design_files_cover_served_requests(spark, root):
    files = operations.request_design_files(spark, root)
    served = operations.process_export_requests(spark, root)
    key = ["request_id", "group_name", "unique_name"]
    got = {tuple(r) for r in files.select(*key).collect()}
    assert got == {tuple(r) for r in served.select(*key).collect()}
    paths = {(r.request_id, r.unique_name): r.path for r in served.collect()}
    for r in files.filter(F.col("template_id") == 1).limit(20).collect():
        assert r.path == paths[(r.request_id, r.unique_name)]
        assert r.text.endswith("@EndTable@\r\n")


def test_stored_skeletons_give_the_same_files(spark, root, tmp_path):
    stored = str(tmp_path / "skeletons")
    assert export.store_template_skeletons(spark, root, stored).count() == 5
    a = sorted((r.model_id, r.unique_name, r.path, r.text) for r in export.generate_design_files(spark, root).collect())
    b = sorted((r.model_id, r.unique_name, r.path, r.text)
               for r in export.generate_design_files(spark, root, skeletons_path=stored).collect())
    assert a == b
