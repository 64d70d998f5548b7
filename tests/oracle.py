"""Run reference SQL in DuckDB over a data folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_trips_early", "raw_trips_late", "raw_trips_republished", "zone_lookup", "spark_event_log"]


def duck_rows(folder: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _exact_part(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def _pair_up(extra: list[tuple], missing: list[tuple]) -> tuple[list, list]:
    """Match leftover rows that differ only by floating-point summation order."""
    pool: dict = {}
    for row in missing:
        pool.setdefault(_exact_part(row), []).append(row)
    unmatched = []
    for row in extra:
        candidates = pool.get(_exact_part(row), [])
        hit = next((c for c in candidates if _close(row, c)), None)
        if hit is None:
            unmatched.append(row)
        else:
            candidates.remove(hit)
    return unmatched, [r for rows in pool.values() for r in rows]


def _plain(v):
    """Like _norm, but keeps floats unrounded."""
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row: tuple) -> tuple:
    return tuple(_norm(x) for x in row)


def _leftovers(rows: list[tuple], surplus: Counter) -> list[tuple]:
    """The rows whose rounded form is in ``surplus``, as many times as it counts them."""
    out = []
    for r in rows:
        k = _key(r)
        if surplus[k] > 0:
            surplus[k] -= 1
            out.append(r)
    return out


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    raw = [tuple(_plain(x) for x in r) for r in spark_df.collect()]
    want_rows, want_cols = duck_rows(folder, sql)
    want_raw = [tuple(_plain(x) for x in r) for r in want_rows]
    assert spark_df.columns == want_cols
    got, want = Counter(map(_key, raw)), Counter(map(_key, want_raw))
    if got == want:
        return
    extra, missing = _pair_up(_leftovers(raw, got - want), _leftovers(want_raw, want - got))
    if extra or missing:
        raise AssertionError(f"{len(raw)} vs {len(want_raw)} rows; only in Spark: {sorted(extra, key=repr)[:3]}; "
                             f"only in DuckDB: {sorted(missing, key=repr)[:3]}")
