"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "member_raw", "alignment_raw", "crosswalk_raw", "member_responses", "roster_pages",
    "alignment_docs", "staged_files", "crosswalk_loads",
)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_bag(df, tables_dir: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = Counter(s_rows), Counter(d_rows)
    only_spark = list((s - d).elements())[:5]
    only_duck = list((d - s).elements())[:5]
    assert s == d, f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark {only_spark}; only in SQL {only_duck}"
    return len(s_rows)
