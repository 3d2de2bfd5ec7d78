"""Comparing a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("subjects", "exports", "health_records", "uploads", "upload_lines", "score_requests")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not hasattr(v, "item") or (hasattr(v, "ndim") and v.ndim > 0):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return abs((a - b).total_seconds()) < 1e-3
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_rows: list, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
            abs_tol: float = 1e-6, loose: dict | None = None) -> list[str]:
    """Differences between Spark rows and the expected frame, keyed by ``key``.

    ``loose`` maps a column to its own absolute tolerance (for values rounded
    half-even where a tie may round either way)."""
    loose = loose or {}
    problems = []
    cols = list(expected.columns)
    got = {}
    for r in spark_rows:
        d = r.asDict()
        got[tuple(_norm(d[k]) for k in key)] = d
    exp = {}
    for rec in expected.to_dict("records"):
        exp[tuple(_norm(rec[k]) for k in key)] = rec
    if len(got) != len(spark_rows):
        problems.append(f"duplicate keys in Spark result: {len(spark_rows)} rows, {len(got)} keys")
    missing = set(exp) - set(got)
    extra = set(got) - set(exp)
    if missing:
        problems.append(f"{len(missing)} expected keys missing, e.g. {sorted(missing, key=str)[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {sorted(extra, key=str)[:3]}")
    for k in set(exp) & set(got):
        for c in cols:
            a, b = _norm(got[k].get(c)), _norm(exp[k][c])
            tol = loose.get(c, abs_tol)
            if not _close(a, b, rel, tol):
                problems.append(f"{k} {c}: spark={a!r} expected={b!r}")
                if len(problems) > 20:
                    return problems
    return problems
