"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "organizations", "accounts", "org_members", "event_listings", "ticket_tiers", "purchases",
    "purchase_lines", "payments", "fee_ledger", "registration_requests", "event_submissions",
    "order_actions",
]


def duck(base: str):
    con = duckdb.connect()
    for name in TABLES:
        path = f"{base}/{name}.parquet"
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(spark_rows, sql_rows):
    return sorted(spark_rows, key=_key) == sorted(sql_rows, key=_key)


def diff(spark_rows, sql_rows, limit=5):
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    sa, sb = set(a), set(b)
    return {
        "spark_rows": len(a),
        "sql_rows": len(b),
        "only_spark": [r for r in a if r not in sb][:limit],
        "only_sql": [r for r in b if r not in sa][:limit],
    }
