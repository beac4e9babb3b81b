"""Helpers that compare a Spark result with DuckDB over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("feed_config", "delivery_contract", "sale_files", "sale_rows",
              "customer_responses", "weather_responses", "load_log")
LOAD_INSTANT_COLUMNS = {"lh_created_date", "lh_updated_date"}


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("dec", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(cols, rows, keep):
    idx = [cols.index(c) for c in keep]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)


def assert_same_rows(spark_df, folder: str, sql: str, ignore=LOAD_INSTANT_COLUMNS, ordered=False):
    """The Spark result and the SQL give the same multiset of rows (or sequence when ``ordered``)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(folder, sql)
    keep = [c for c in d_cols if c not in ignore]
    missing = [c for c in keep if c not in s_cols]
    assert not missing, f"columns missing from the Spark result: {missing}"
    if ordered:
        s = [tuple(_norm(r[s_cols.index(c)]) for c in keep) for r in s_rows]
        d = [tuple(_norm(r[d_cols.index(c)]) for c in keep) for r in d_rows]
    else:
        s = normalized(s_cols, s_rows, keep)
        d = normalized(d_cols, d_rows, keep)
    if s != d:
        s_set, d_set = set(s), set(d)
        only_s = [r for r in s if r not in d_set][:5]
        only_d = [r for r in d if r not in s_set][:5]
        raise AssertionError(f"{len(s)} Spark rows vs {len(d)} SQL rows; only in Spark: {only_s}; "
                             f"only in SQL: {only_d}")
