"""Run the library's expected-result SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

import framewise

SQL_DIR = Path(framewise.__file__).parent / "plans" / "sql"
TABLES = ["categories", "images", "annotations", "videos", "frames", "raw_detections", "model_versions", "feature_rows"]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    from pyspark.sql import Row

    if isinstance(v, Row):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, sql_df: pd.DataFrame, tol: float = 1e-9) -> None:
    assert sorted(spark_df.columns) == sorted(sql_df.columns), (list(spark_df.columns), list(sql_df.columns))
    cols = list(spark_df.columns)
    a = [tuple(_norm(v) for v in row) for row in spark_df[cols].itertuples(index=False)]
    b = [tuple(_norm(v) for v in row) for row in sql_df[cols].itertuples(index=False)]
    assert len(a) == len(b), (len(a), len(b))

    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in r)

    a.sort(key=key)
    b.sort(key=key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, bad[:3]
