"""Row-set comparison between a Spark result and a reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(values, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()], digits)


def assert_same_rows(df: DataFrame, ref_columns: list[str], ref_rows: list[tuple], digits: int = 6) -> None:
    """Same column names (in order) and the same multiset of rows, floats to ``digits`` places."""
    assert df.columns == ref_columns, (df.columns, ref_columns)
    got = spark_rows(df, digits)
    want = rows_of(ref_rows, digits)
    if got != want:
        extra = list((Counter(got) - Counter(want)).elements())[:10]
        missing = list((Counter(want) - Counter(got)).elements())[:10]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra={extra}; missing={missing}")


def run_reference(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
