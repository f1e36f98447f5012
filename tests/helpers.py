"""Comparison helpers: run a SQL statement of the expected result in DuckDB over the same parquet
tables and compare multisets of rows with Spark's result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["attribute_lines", "event_lines", "retest_lines", "attribute_uploads", "item_profiles",
          "bracket_profiles", "unit_profiles", "page_views", "session_props"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    """A hashable, order-insensitive-for-maps form of a value."""
    if v is None:
        return None
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items())))
    if isinstance(v, (list, tuple)):
        # DuckDB returns maps in some paths as {'key': [...], 'value': [...]}
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(df, sql: str, folder: str) -> tuple[bool, str]:
    got = Counter(spark_rows(df))
    want = Counter(tuple(norm(x) for x in r) for r in duck_rows(sql, folder))
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} duck {sum(want.values())}; extra {extra}; missing {missing}"
