"""Approximate aggregates for dashboards over large histories.

Distinct counts use HyperLogLog sketches, which are exact for small groups, and
quantiles use the Greenwald-Khanna summary behind ``percentile_approx``. Both are
mergeable sketches, so partial aggregation happens before the shuffle and a
group never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.functions.measures import nan_to_null
from daywatch.operators.compare import drop_null_keys

# Sketch sizes as powers of two. The relative standard deviation is about 0.83 over the root of the size: 0.65% for
# region totals and 1.3% for search terms. Groups up to some hundreds of products are counted exactly.
LISTINGS_SIZE = 14
COVERAGE_SIZE = 12
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct_codes(size: int) -> Column:
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("trusted_rpc", size))
    return F.coalesce(estimate, F.lit(0)).cast("bigint")


def distinct_listings_approx(product_hist: DataFrame, size: int = LISTINGS_SIZE) -> DataFrame:
    """Estimated distinct non-null product codes per region and day, with exact row counts."""
    return product_hist.groupBy("report_date", "region").agg(
        _distinct_codes(size).alias("approx_rpc"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def search_coverage_approx(search_hist: DataFrame, size: int = COVERAGE_SIZE) -> DataFrame:
    """Estimated distinct products found per day, market, store and search term."""
    keys = ["report_date", "market", "online_store", "search_term"]
    return (
        drop_null_keys(search_hist, keys)
        .groupBy(*keys)
        .agg(_distinct_codes(size).alias("approx_products"))
    )


def rating_quantiles_approx(product_hist: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile rating per store and day over non-void listings.

    Usable ratings are non-null, non-NaN ratings of rows whose availability is
    not exactly 'void' (null availability excluded). The returned quantiles are
    values present in the group.
    """
    rows = product_hist.where(F.col("availability") != F.lit("void")).withColumn(
        "_rating", nan_to_null("normalised_ratings")
    )
    rows = rows.where(F.col("_rating").isNotNull())
    q = F.percentile_approx("_rating", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("report_date", "region", "online_store")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings"), q.alias("_q"))
        .select(
            "report_date",
            "region",
            "online_store",
            "n_ratings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )
