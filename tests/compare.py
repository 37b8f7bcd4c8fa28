"""Helpers comparing Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # A statement that would spill more than this is a bug in the statement.
    con.execute("SET max_temp_directory_size = '2GB'")
    for t in ("order_export", "shipment_export", "feed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
