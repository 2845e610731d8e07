"""Comparing Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["respondents", "csv_lines", "libsvm_lines", "intake_events", "sites", "codebook", "models"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row, key):
    out = []
    for k in key:
        v = _norm(row[k])
        nan = isinstance(v, float) and math.isnan(v)
        out.append((v is None, nan, "" if v is None or nan else v))
    return tuple(out)


def assert_matches_sql(df, con, sql: str, key: list[str], tol: float = 1e-9, columns: list[str] | None = None):
    """The Spark frame equals the SQL result: same columns, rows and values (floats within tol)."""
    spark_rows = [r.asDict(recursive=True) for r in df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = [dict(zip(names, r)) for r in rel.fetchall()]
    columns = columns or list(df.columns)
    assert set(columns) <= set(names), f"SQL lacks columns {set(columns) - set(names)}"
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} sql {len(duck_rows)}"
    spark_rows.sort(key=lambda r: _key(r, key))
    duck_rows.sort(key=lambda r: _key(r, key))
    for s, d in zip(spark_rows, duck_rows):
        for c in columns:
            assert _same(s[c], d[c], tol), f"{c}: spark {s[c]!r} vs sql {d[c]!r} in row {[s[k] for k in key]}"
