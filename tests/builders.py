"""Small hand-built listing and search rows for boundary and structure tests.

All names, codes and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daywatch.sources.schemas import PRODUCT_HIST, SEARCH_HIST

TODAY = dt.date(2024, 3, 1)
YDAY = dt.date(2024, 2, 29)

_LISTING_DEFAULTS = {
    "report_date": TODAY,
    "region": "UK",
    "online_store": "Shop UK",
    "customers_id": 1,
    "brand_owner": "Owner UK",
    "brand": "Brand",
    "trusted_rpc": "P1",
    "availability": "in stock",
    "number_of_customer_reviews": None,
    "normalised_ratings": None,
    "change_on_last_period": None,
    "captured_at": None,
}
_SEARCH_DEFAULTS = {
    "report_date": TODAY,
    "market": "UK",
    "online_store": "Shop UK",
    "customers_id": 1,
    "brand_owner": "Owner UK",
    "search_term": "shampoo",
    "trusted_rpc": "P1",
    "score": None,
    "captured_at": None,
}


def _row(defaults: dict, overrides: dict) -> tuple:
    values = {**defaults, **overrides}
    if values["captured_at"] is None:
        d = values["report_date"]
        values["captured_at"] = dt.datetime(d.year, d.month, d.day, 12, 0, 0)
    return tuple(values[k] for k in defaults)


def listing(**overrides) -> tuple:
    return _row(_LISTING_DEFAULTS, overrides)


def search(**overrides) -> tuple:
    return _row(_SEARCH_DEFAULTS, overrides)


def listings(n: int, prefix: str = "P", **overrides) -> list[tuple]:
    """``n`` listing rows with distinct product codes ``<prefix>0 .. <prefix>n-1``."""
    return [listing(trusted_rpc=f"{prefix}{i}", **overrides) for i in range(n)]


def searches(n: int, prefix: str = "P", **overrides) -> list[tuple]:
    return [search(trusted_rpc=f"{prefix}{i}", **overrides) for i in range(n)]


def listing_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_HIST)


def search_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SEARCH_HIST)
