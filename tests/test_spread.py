"""How rows are dealt to tasks, which keeps jobs within memory on large tables."""

import re
from dataclasses import replace

from forcelab.operators import documents as doc
from forcelab.operators import master as mst
from forcelab.operators import quality
from forcelab.sinks import files as sink
from tests import small_model


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)
    assert inputs
    return {re.sub(r"#.*", "", column) for columns in inputs for column in columns.split(", ")}


def test_tables_of_design_files_are_not_broadcast(spark, capsys):
    lines = doc.document_lines(spark.createDataFrame([(1, small_model.TEMPLATE)], "doc_id bigint, text string"))
    params = doc.document_params(doc.table_lines(lines, doc.document_objects(lines)))
    assert "Broadcast" not in _plan(params, capsys)
    assert params.filter("param_key = 'LuYY'").count() == 1


def test_archives_shuffle_compressed_files_only(spark, tmp_path, capsys):
    files = spark.createDataFrame([("m1", "Core", "Core", "C1", "Core/C1.SCO", "some text")],
                                  "model_id string, group_dir string, group_name string, unique_name string, path string, text string")
    packed = sink.bundle_design_archives(files, str(tmp_path))
    assert not {"text", "data"} & _shuffled_columns(_plan(packed, capsys))
    assert packed.first()["total_bytes"] == len("some text")


def test_quality_counts_shuffle_no_force_cells(spark, capsys):
    counts = quality.force_data_quality(*small_model.sheets(spark))
    assert not {"p", "t", "v2", "v3", "m2", "m3"} & _shuffled_columns(_plan(counts, capsys))
    assert counts.first()["bad_cells"] == 1


def test_typed_force_records_keep_all_their_parts(spark):
    records = mst.coerce_forces(small_model.sheets(spark).forces)
    assert records.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert records.count() == 7


def test_records_with_connectivity_keep_all_their_parts(spark):
    sheets = small_model.sheets(spark)
    joined = mst.with_connectivity(sheets.forces, sheets.connectivity)
    assert joined.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeated_force_records_are_found_by_order_and_not_in_hash_tables(spark, capsys):
    forces = small_model.sheets(spark).forces
    named, _ = mst.distinct_records(forces.union(forces))
    assert "HashAggregate" not in _plan(named, capsys)
    assert named.count() == 7


def test_element_lookups_are_merged_instead_of_broadcast(spark, tmp_path, capsys):
    sheets = small_model.sheets(spark)
    sheets.connectivity.write.parquet(f"{tmp_path}/connectivity")
    sheets.sections.write.parquet(f"{tmp_path}/sections")
    for joined in (mst.with_connectivity(sheets.forces, spark.read.parquet(f"{tmp_path}/connectivity")),
                   mst.with_section(sheets.forces, spark.read.parquet(f"{tmp_path}/sections"))):
        assert "Broadcast" not in _plan(joined, capsys)
        assert joined.count() == 7
