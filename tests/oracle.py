"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("members", "shop_orders", "order_goods", "products", "areas", "page_logs", "access_lines",
          "refund_changes", "tag_catalog", "tag_terms", "holidays", "profile_tags", "tag_catalog_added", "support_contacts")

_CONS: dict[str, duckdb.DuckDBPyConnection] = {}


def connection(root: str) -> duckdb.DuckDBPyConnection:
    if root not in _CONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(root, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _CONS[root] = con
    return _CONS[root]


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(df, sql: str, root: str, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(connection(root), sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_g = sorted(gs - ws, key=repr)[:5]
        only_w = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; only in Spark: {only_g}; only in SQL: {only_w}")
