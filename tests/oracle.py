"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["teachers", "schools", "students", "export_files"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v, places):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, places)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows(pdf: pd.DataFrame, places: int = 6):
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, root: str, sql: str, places: int = 6):
    got = spark_df.toPandas()
    exp = duck(root, sql)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g, e = rows(got, places), rows(exp, places)
    assert len(g) == len(e), (len(g), len(e))
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:5]
