"""Row comparison between a Spark result and reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "video_trending",
    "trending_exports",
    "category_docs",
    "churn_customers",
    "emoji_dictionary",
    "language_texts",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__name__ == "Decimal":
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    actual_cols = spark_df.columns
    assert actual_cols == cols, f"columns differ: {actual_cols} vs {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalise(actual, digits), normalise(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"row differs:\n spark  {x}\n duckdb {y}"
