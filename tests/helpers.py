"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, tables_dir: str, check_columns: bool = True) -> int:
    """The Spark DataFrame and the DuckDB statement give the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    s, d = as_multiset(s_rows), as_multiset(d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
    return len(s_rows)
