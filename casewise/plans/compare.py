"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets.

Used by the tests: DuckDB states what a job returns in plain SQL, Spark computes it.
Values are normalised so the engines agree: lists become tuples, floats are rounded.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

from pyspark.sql import DataFrame


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized_rows(rows, digits: int = 9) -> collections.Counter:
    return collections.Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, source_dir: str, tables: list[str] | None = None):
    import duckdb

    con = duckdb.connect()
    names = tables or [f[: -len(".parquet")] for f in os.listdir(source_dir) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(df: DataFrame, sql: str, source_dir: str, tables: list[str] | None = None, digits: int = 9):
    """(columns match, rows only in Spark, rows only in DuckDB)."""
    cols, expected = duckdb_rows(sql, source_dir, tables)
    actual = df.collect()
    a, e = normalized_rows(actual, digits), normalized_rows(expected, digits)
    return list(cols) == df.columns, a - e, e - a
