"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("seed_rows", "channels", "videos", "channel_payloads", "video_payloads",
          "campaigns", "shortlists", "tree_nodes")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, list) else str(v)) for v in row)


def assert_same(spark_df, sql: str, root: str, key=None, tol: float = 1e-9):
    """Spark rows equal DuckDB rows (as a multiset), doubles within ``tol``."""
    columns = spark_df.columns
    got = rows(spark_df.toPandas(), columns)
    expected_df = duck(root, sql)
    assert list(expected_df.columns) == list(columns), (list(expected_df.columns), columns)
    want = rows(expected_df, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        idx = [columns.index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        want.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"\nspark : {g}\nduckdb: {w}"
