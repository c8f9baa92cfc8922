"""Declared schemas of the history and metadata tables.

Readers always apply these schemas instead of inferring one, so a file whose
columns drift is detected (see ``sources.ingest``) instead of silently changing
the type of a check's output.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_HIST = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("online_store", T.StringType()),
        T.StructField("customers_id", T.LongType()),
        T.StructField("brand_owner", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("trusted_rpc", T.StringType()),
        T.StructField("availability", T.StringType()),
        T.StructField("number_of_customer_reviews", T.LongType()),
        T.StructField("normalised_ratings", T.DoubleType()),
        T.StructField("change_on_last_period", T.DoubleType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

SEARCH_HIST = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("market", T.StringType()),
        T.StructField("online_store", T.StringType()),
        T.StructField("customers_id", T.LongType()),
        T.StructField("brand_owner", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("trusted_rpc", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

GEO_HIST = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("online_store", T.StringType()),
        T.StructField("customers_id", T.LongType()),
        T.StructField("brand_owner", T.StringType()),
        T.StructField("trusted_rpc", T.StringType()),
        T.StructField("availability", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

ONLINE_STORES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("online_store_id", T.LongType()),
        T.StructField("rpc", T.StringType()),
        T.StructField("active", T.IntegerType()),
    ]
)

CUSTOMERS_REPORTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "product_hist": PRODUCT_HIST,
    "search_hist": SEARCH_HIST,
    "geo_hist": GEO_HIST,
    "customers": CUSTOMERS,
    "online_stores": ONLINE_STORES,
    "products": PRODUCTS,
    "customers_reports": CUSTOMERS_REPORTS,
}
