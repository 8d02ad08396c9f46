"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "ledger_accounts", "ledger_entries", "entry_commands", "import_rows", "signups", "intent_sets",
    "questions", "net_layers", "net_terms", "net_tags",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key_part(x):
    if isinstance(x, float):
        return (False, f"{x:.4e}")
    if isinstance(x, tuple):
        return (x is None, tuple(_key_part(y) for y in x))
    return (x is None, repr(x))


def _key(row):
    return tuple(_key_part(x) for x in row)


def _same(g, e) -> bool:
    if isinstance(g, float) and isinstance(e, float):
        return math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(g, tuple) and isinstance(e, tuple):
        return len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e))
    return g == e


def assert_matches_sql(df, folder: str, sql: str) -> int:
    """Assert ``df`` equals the SQL result as a multiset of rows, column by column. Returns the count."""
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _same(g, e), (g, e)
    return len(got)
