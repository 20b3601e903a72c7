"""Comparing Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("adsb_messages", "weather_docs", "sensor_lines", "sbs_lines")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines agree on."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_key(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    got = rows_key(spark_df.collect())
    want = rows_key(con.execute(sql).fetchall())
    if got == want:
        return True, ""
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"{len(got)} rows vs {len(want)}; only in Spark {extra}; only in SQL {missing}"
