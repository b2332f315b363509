"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("struct", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in data), names


def assert_same_rows(spark_df, con, sql):
    duck_rows, names = rows_of_duck(con, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    spark_rows = rows_of_spark(spark_df, names)
    if spark_rows != duck_rows:
        extra = list((spark_rows - duck_rows).items())[:3]
        missing = list((duck_rows - spark_rows).items())[:3]
        raise AssertionError(f"rows differ: spark-only {extra}; duckdb-only {missing}")
