"""Order-insensitive comparison of Spark results with DuckDB results and plain-Python rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "feed_messages", "catalog_dump", "movie_base", "movie_company_base", "movie_genre_base",
    "company_base", "genre_base", "word_lines",
)


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return norm_rows(df.collect())


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return norm_rows(con.execute(sql).fetchall())
