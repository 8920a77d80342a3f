"""Helpers to compare a Spark result with a DuckDB reference result, order-insensitively."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("itineraries", "posts", "profiles")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(_norm(x, 5))) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalized(rows, digits: int = 15) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def rows_match(got, expected, rel: float = 1e-9) -> list[str]:
    """Differences between two row lists, order ignored and doubles compared relatively."""
    g, e = normalized(got), normalized(expected)
    problems = []
    if len(g) != len(e):
        problems.append(f"rows {len(g)} != {len(e)}")
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, rel)]
    if bad:
        problems.append(f"{len(bad)} differing rows, first: {bad[0]}")
    return problems


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the DuckDB result (empty when they agree)."""
    problems = []
    cols, expected = duckdb_rows(data_dir, sql)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {spark_df.columns} != {cols}")
    return problems + rows_match([tuple(r) for r in spark_df.collect()], expected, rel)
