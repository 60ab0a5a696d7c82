"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_orders", "order_lines", "order_payments", "order_reviews", "shop_customers",
          "shop_products", "zip_geolocation", "state_messages", "flight_messages", "aircraft_registry",
          "edit_messages", "sensor_changes", "customer", "supplier", "part", "nation", "orders",
          "lineitem", "events", "region"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple(float(f"{x:.6g}") for x in row if isinstance(x, float))
    return exact + (approx,)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    if len(got) != len(want) or not all(_close(g, w) for g, w in zip(got, want)):
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nextra: {extra}\nmissing: {missing}")
