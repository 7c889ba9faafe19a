"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import numbers

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raters", "movies", "ratings", "postings", "traffic_lines", "score_sheets", "follows",
          "category_tree", "ip_ranges", "access_log", "cells", "topic_records", "documents"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 6))
    if isinstance(v, numbers.Integral) and not isinstance(v, bool):
        return ("2num", float(v))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("4ts", v.tz_localize(None) if v.tzinfo else v)
    if hasattr(v, "isoformat"):
        return ("4ts", pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v))
    return ("5", v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x) and not (isinstance(x, float) and math.isnan(x)))
                              else x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    """Spark result equals the DuckDB result as a multiset of rows (columns by name)."""
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want_rows = duck(data_dir, sql)
    assert cols == want_cols, (cols, want_cols)
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    w = sorted((tuple(_norm(x) for x in r) for r in want_rows), key=repr)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)


def _is_missing(x) -> bool:
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    if isinstance(x, (list, tuple, np.ndarray)):
        return False
    try:
        return bool(pd.isna(x)) and not isinstance(x, float)
    except (TypeError, ValueError):
        return False
