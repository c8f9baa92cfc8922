"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are dealt to at most.
PARTS = 64


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: Column) -> DataFrame:
    """``rows`` left-joined with ``table``, which has each ``key`` once, without taking all rows of a key to one task.

    The rows of a key are dealt into parts by the hash of ``by``. Only the parts
    that occur, few rows for each key, fetch their row of ``table``; the rows
    then join on key and part. An own column ``part`` is lost.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)))
    parts = dealt.select(key, "part").distinct().join(table, key)
    return dealt.join(parts, [key, "part"], "left").drop("part")
