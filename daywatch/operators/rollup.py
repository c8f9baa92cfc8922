"""The daily listing rollup and the component view of raw listing rows.

Every count, sum and mean check over the listing history can be derived from
additive components grouped by (report_date, region, online_store,
customers_id, brand_owner, availability):

=============  =====================================================
n_rows         all rows, repeated rows included
n_rpc          rows with a non-null ``trusted_rpc``
reviews_sum/n  sum and count of non-null ``number_of_customer_reviews``
rating_sum/n   sum and count of ``normalised_ratings`` (NaN counts as null)
change_sum/n   sum and count of ``change_on_last_period`` (NaN counts as null)
=============  =====================================================

``listing_components`` projects raw rows onto those columns without any
shuffle (each row is its own one-row group), and ``daily_listing_rollup``
aggregates them. A check written against the components therefore runs
unchanged on the raw history or on a stored rollup, and the rollup is a much
smaller input when many checks read the same days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.functions.measures import nan_to_null

ROLLUP_KEYS = ("report_date", "region", "online_store", "customers_id", "brand_owner", "availability")
COMPONENTS = (
    "n_rows",
    "n_rpc",
    "reviews_sum",
    "reviews_n",
    "rating_sum",
    "rating_n",
    "change_sum",
    "change_n",
)


def is_components(df: DataFrame) -> bool:
    """True when ``df`` already carries the component columns (a rollup)."""
    return all(c in df.columns for c in COMPONENTS)


def listing_components(product_hist: DataFrame) -> DataFrame:
    """Project listing rows (or pass a rollup through) onto keys + components."""
    if is_components(product_hist):
        return product_hist.select(*ROLLUP_KEYS, *COMPONENTS)
    rating = nan_to_null("normalised_ratings")
    change = nan_to_null("change_on_last_period")
    reviews = F.col("number_of_customer_reviews")
    return product_hist.select(
        *ROLLUP_KEYS,
        F.lit(1).cast("bigint").alias("n_rows"),
        F.col("trusted_rpc").isNotNull().cast("bigint").alias("n_rpc"),
        reviews.cast("bigint").alias("reviews_sum"),
        reviews.isNotNull().cast("bigint").alias("reviews_n"),
        rating.alias("rating_sum"),
        rating.isNotNull().cast("bigint").alias("rating_n"),
        change.alias("change_sum"),
        change.isNotNull().cast("bigint").alias("change_n"),
    )


def daily_listing_rollup(product_hist: DataFrame) -> DataFrame:
    """One row per (report_date, region, online_store, customers_id, brand_owner, availability).

    Null key values form their own groups. Sums are null when a group has no
    non-null value; counts are 0 then.
    """
    comps = listing_components(product_hist)
    return comps.groupBy(*ROLLUP_KEYS).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_rpc").cast("bigint").alias("n_rpc"),
        F.sum("reviews_sum").cast("bigint").alias("reviews_sum"),
        F.sum("reviews_n").cast("bigint").alias("reviews_n"),
        F.sum("rating_sum").cast("double").alias("rating_sum"),
        F.sum("rating_n").cast("bigint").alias("rating_n"),
        F.sum("change_sum").cast("double").alias("change_sum"),
        F.sum("change_n").cast("bigint").alias("change_n"),
    )
