"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["telemetry", "error_log", "maint_log", "failure_log", "machines", "engine_cycles",
          "engine_truth", "drill_runs", "subscribers", "home_usage", "device_messages",
          "air_quality", "embeddings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, digits: int = 6):
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for i, (p, q) in enumerate(zip(x, y)):
                if p != q and not (isinstance(p, float) and isinstance(q, float)
                                   and math.isclose(p, q, rel_tol=10 ** (1 - digits), abs_tol=1e-9)):
                    return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def compare(df, sql: str, data_dir: str, digits: int = 6):
    """Run ``sql`` in DuckDB and compare with the Spark DataFrame (column order as in ``df``)."""
    cols = df.columns
    con = duck(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    duck_rows = [tuple(r[i] for i in idx) for r in got]
    return rows_equal(df.collect(), duck_rows, digits)
