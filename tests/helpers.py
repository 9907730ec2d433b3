"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

MODEL_TABLES = (
    "workbooks", "column_forces", "column_connectivity", "point_coords", "frame_sections",
    "group_assignments", "design_files", "design_templates", "export_requests",
)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in MODEL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (2, round(value, 6))
    if isinstance(value, (list, tuple)):
        return (3, tuple(_norm(v) for v in value))
    if hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0:
        return (3, tuple(_norm(v) for v in value.tolist()))
    if hasattr(value, "item"):
        value = value.item()
        if isinstance(value, float) and math.isnan(value):
            return (0, "")
    if isinstance(value, pd.Timestamp):
        return (4, value.value)
    if isinstance(value, bool):
        return (5, value)
    if isinstance(value, int):
        return (2, round(float(value), 6))
    return (6, str(value))


def _missing(value) -> bool:
    if value is None or value is pd.NaT:
        return True
    if isinstance(value, (list, tuple, dict)) or getattr(value, "ndim", 0) > 0:
        return False
    if isinstance(value, float):
        return False
    try:
        return bool(pd.isna(value))
    except (TypeError, ValueError):
        return False


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if _missing(v) else v) for v in record))
    return sorted(out)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    got = spark_rows(spark_df)
    want = con.execute(sql).fetchdf()
    cols = columns or list(spark_df.columns)
    assert list(want.columns) == list(spark_df.columns), (list(want.columns), spark_df.columns)
    a, b = rows_of(got, cols), rows_of(want, cols)
    if a != b:
        sa, sb = set(a), set(b)
        extra = [r for r in a if r not in sb][:5]
        missing = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in spark: {extra}; only in sql: {missing}")
    return len(a)
