"""Comparing a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["meter_feed", "channel_codes", "quality_codes", "purchases", "cluster_metrics"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    """A comparable form of a value: floats rounded to ``digits`` significant digits (NaN kept
    as a marker), timestamps without zone."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v) or abs(v) < 1e-9:
            return 0.0 if abs(v) < 1e-9 else str(v)
        return float(f"{v:.{digits}g}") + 0.0
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a, 12) == _norm(b, 12)


def _same_rows(got: list[tuple], want: list[tuple]) -> tuple[list, list]:
    """Match rows as multisets; floats match within a relative 1e-9. Rows are grouped by their
    non-float values and matched greedily inside each group."""
    def key(row):
        return tuple(None if isinstance(v, float) else _norm(v, 12) for v in row)

    groups: dict = {}
    for row in want:
        groups.setdefault(key(row), []).append(row)
    extra = []
    for row in got:
        bucket = groups.get(key(row), [])
        for i, cand in enumerate(bucket):
            if len(cand) == len(row) and all(_close(a, b) for a, b in zip(row, cand)):
                bucket.pop(i)
                break
        else:
            extra.append(row)
    missing = [r for bucket in groups.values() for r in bucket]
    return missing, extra


def assert_same(spark_df, sql: str, tables_dir: str) -> int:
    """Assert equal column names and equal multisets of rows (floats within 1e-9 relative)."""
    got = [tuple(r) for r in spark_df.collect()]
    cursor = duck(tables_dir).execute(sql)
    want_columns = [d[0] for d in cursor.description]
    want = cursor.fetchall()
    assert spark_df.columns == want_columns, (spark_df.columns, want_columns)
    missing, extra = _same_rows(got, want)
    if missing or extra:
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing[:5]}; "
                             f"extra {extra[:5]}")
    return len(got)
