"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        return str(t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (np.isscalar(x) or x is None) and pd.isna(x) else x)
                         for x in rec))
    return out


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def assert_same_rows(df: DataFrame, sql: str, root: str, ordered: bool = False) -> None:
    got = rows_of(df.toPandas())
    want = rows_of(duckdb_result(sql, root))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        if not _close(g, w):
            missing = [r for r in want if not any(_close(r, x) for x in got)][:3]
            extra = [r for r in got if not any(_close(r, x) for x in want)][:3]
            assert False, f"first difference {g} != {w}; missing {missing}; unexpected {extra}"


def _close(g: tuple, w: tuple) -> bool:
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(a, tuple) and isinstance(b, tuple):
            if not _close(a, b):
                return False
        elif a != b:
            return False
    return True
