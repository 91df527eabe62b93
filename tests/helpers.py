"""Comparison helpers for the tests."""

from __future__ import annotations

import decimal
import math

import duckdb

RAW_TABLES = ("purchases", "purchase_prices", "vendor_invoice", "store_sales", "end_inventory",
              "begin_inventory")


def duck(sql: str, data_dir) -> list[dict]:
    """Run ``sql`` in DuckDB over views named after the raw tables of ``data_dir``."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def spark_rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def _sort_key(row: dict, cols):
    out = []
    for c in cols:
        v = _norm(row[c])
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual: list[dict], expected: list[dict], tol: float = 1e-9, ordered: bool = False):
    """Same multiset of rows (or same sequence when ``ordered``), numbers
    compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    cols = list(actual[0].keys())
    assert set(cols) == set(expected[0].keys()), (cols, list(expected[0].keys()))
    if not ordered:
        actual = sorted(actual, key=lambda r: _sort_key(r, cols))
        expected = sorted(expected, key=lambda r: _sort_key(r, cols))
    for a, e in zip(actual, expected):
        bad = [c for c in cols if not _close(a[c], e[c], tol)]
        assert not bad, f"differs in {bad}:\n{a}\n{e}"
