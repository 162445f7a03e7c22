"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_rows(folder: Path, sql: str, tables: tuple[str, ...]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: Path, sql: str, tables: tuple[str, ...]) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql, tables)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}")
    return len(s_rows)
