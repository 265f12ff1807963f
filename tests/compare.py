"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("song_records", "listen_events", "song_json", "log_json")


def _run(root: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = root / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql)


def duckdb_rows(root: Path, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _run(root, sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duckdb_types(root: Path, sql: str) -> list[tuple[str, str]]:
    """Names and types of the result's columns."""
    return [(d[0], str(d[1])) for d in _run(root, sql).description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, expected, ordered: bool = False):
    s_cols, s_rows = spark_result
    d_cols, d_rows = expected
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s) == len(d), (len(s), len(d))
    if ordered:
        for a, b in zip(s, d):
            assert _close(a, b), (a, b)
        return
    groups_s, groups_d = _grouped(s), _grouped(d)
    assert groups_s.keys() == groups_d.keys(), _diff(groups_s, groups_d)
    for key, rows_s in groups_s.items():
        rows_d = groups_d[key]
        assert len(rows_s) == len(rows_d), (key, len(rows_s), len(rows_d))
        for a, b in zip(sorted(rows_s, key=_order), sorted(rows_d, key=_order)):
            assert _close(a, b), (a, b)


def _is_float(v) -> bool:
    return isinstance(v, float) or (isinstance(v, tuple) and any(isinstance(x, float) for x in v))


def _exact_part(row):
    return tuple(None if _is_float(v) else v for v in row)


def _grouped(rows):
    out: dict = {}
    for r in rows:
        out.setdefault(_exact_part(r), []).append(r)
    return out


def _order(row):
    return tuple((0, v) if _is_float(v) else (1, 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _diff(gs, gd):
    only_s = [k for k in gs if k not in gd][:5]
    only_d = [k for k in gd if k not in gs][:5]
    return f"spark only {only_s}; duckdb only {only_d}"
