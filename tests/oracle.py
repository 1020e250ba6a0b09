"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "case_reports", "weather_readings", "station_file_headers", "municipality_directory",
    "sanitation_survey", "census_sectors", "population_responses", "case_fetch_log",
    "landed_files", "ingest_ledger", "documents",
)


def data_root(sf: str) -> str:
    """Folder of one test-data scale, from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    """Comparable form: NULL-likes to None, numbers to rounded floats,
    dates and midnight timestamps to ISO dates."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits)
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same(df, root: str, sql: str, drop: tuple[str, ...] = (), digits: int = 6) -> None:
    """Same columns and the same multiset of rows (floats rounded)."""
    got = spark_rows(df)
    want = run_sql(root, sql)
    cols = [c for c in df.columns if c not in drop]
    assert list(want.columns) == list(df.columns), (list(want.columns), df.columns)
    a, b = rows_of(got, cols, digits), rows_of(want, cols, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
