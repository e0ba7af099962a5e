"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return str(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist"):
                try:
                    if pd.isna(v):
                        v = None
                except (TypeError, ValueError):
                    pass
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) or isinstance(x, bool) else x)
                 if not isinstance(x, (int, float)) or isinstance(x, bool) else (False, x) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-6, ignore=()):
    """Spark rows and SQL rows must be equal as multisets (floats within ``rel``), and there must be some."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = [c for c in got.columns if c not in ignore]
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"SQL lacks columns {missing}"
    g = sorted(_rows(got, cols), key=lambda r: [str(x) for x in r])
    w = sorted(_rows(want, cols), key=lambda r: [str(x) for x in r])
    assert len(g) == len(w), f"row count: spark {len(g)} vs sql {len(w)}"
    assert w, "neither side has rows, so nothing was compared"
    # Rows are matched after sorting on their text form; floats that differ in
    # the last digits still sort together at 9 significant digits.
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"
