"""Row-set comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.6g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def as_bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows over the Spark columns."""
    cols = spark_df.columns
    left = as_bag([r.asDict() for r in spark_df.collect()], cols)
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    right = as_bag([dict(zip(names, t)) for t in rel.fetchall()], cols)
    if left == right:
        return True, ""
    only_left = list((left - right).items())[:3]
    only_right = list((right - left).items())[:3]
    return False, f"only in Spark: {only_left}; only in reference: {only_right}"
