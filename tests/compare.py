"""Row-multiset comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("feed", "lexicon", "boxes", "keywords", "follows", "board_updates", "labeled_posts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (column order by name), else a short report."""
    cols, expected = rows_of_duck(con, sql)
    got_df = spark_df.select(*cols)
    got = rows_of_spark(got_df)
    exp_sorted = sorted(expected, key=_key)
    got_sorted = sorted(got, key=_key)
    if exp_sorted == got_sorted:
        return None
    from collections import Counter
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:limit]
    extra = list((cg - ce).elements())[:limit]
    return f"expected {len(expected)} rows, got {len(got)}; missing {missing}; extra {extra}"
