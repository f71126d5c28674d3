"""Helpers to compare a Spark result with reference rows computed by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = (
    "landed_files", "user_rows", "txn_rows", "other_rows", "user_history", "user_removals", "txn_store", "column_specs",
    "documents", "orders",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A hashable, comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> str | None:
    """None when the frames hold the same bag of rows, else a short report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs reference {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    a = Counter(tuple(norm(r[i]) for i in keep) for r in s_rows)
    b = Counter(tuple(norm(r[i]) for i in keep) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return (
        f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows; "
        f"only in spark: {only_s}; only in reference: {only_d}"
    )
