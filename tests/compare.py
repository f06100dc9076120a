"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from fieldops.sources.schemas import SCHEMAS


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (date, datetime, str, int)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Spark and DuckDB give the same multiset of rows and the same column names."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)


def sort_key(values):
    """Ascending order with NULLs first, as the reports sort."""
    return tuple((v is not None, v) for v in values)
