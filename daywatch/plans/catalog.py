"""Catalogue and schedule queries: who is reported, where, and against which catalogue.

The catalogue (``products``) grows with the number of tracked customers, so
it is aggregated to one row per (customer, store) before it meets the
dimension tables; ``online_stores`` and ``customers`` are small and are
broadcast behind a row-count check (``operators.joins``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.functions.dates import WEEKDAY_NAMES, DateLike, lit_date, weekday_name
from daywatch.functions.measures import summed
from daywatch.operators.compare import compare_days, drop_null_keys
from daywatch.operators.rollup import listing_components
from daywatch.plans.checks import STORE_CUSTOMER, product_count_change

# Two-letter name endings that are not report regions (from names ending in
# "...Global", "...Standard", "...Europe").
JUNK_REGIONS = ("al", "rd", "pe")

CPC = "CPC"
NOT_IN_CPC = "NOT IN CPC"


def _due_condition(day: str | None):
    freq = F.col("frequency")
    daily = freq == F.lit("daily")
    if day is None:
        weekly = (freq == F.lit("weekly")) & F.col("day").isin(list(WEEKDAY_NAMES))
    else:
        weekly = (freq == F.lit("weekly")) & (F.col("day") == F.lit(day))
    return F.coalesce(daily | weekly, F.lit(False))


def customers_due(customers_reports: DataFrame, as_of: DateLike) -> DataFrame:
    """Customers whose report is due on ``as_of``: every daily one, and weekly ones scheduled that weekday.

    Frequencies and weekday names compare exactly ('Weekly', 'tuesday' and
    'Tue' never match).
    """
    return (
        customers_reports.where(_due_condition(weekday_name(as_of)))
        .select(F.col("customer_id").alias("customers_id"))
        .distinct()
    )


def report_periods(customers_reports: DataFrame, as_of: DateLike) -> DataFrame:
    """``customers_id, days`` for the customers due on ``as_of``: 7 with a weekly schedule for the day, else 1."""
    due = customers_reports.where(_due_condition(weekday_name(as_of)))
    days = F.when(F.col("frequency") == F.lit("weekly"), F.lit(7)).otherwise(F.lit(1))
    return due.groupBy(F.col("customer_id").alias("customers_id")).agg(F.max(days).alias("days"))


def never_due_schedules(customers_reports: DataFrame) -> DataFrame:
    """Schedule rows that can never make a customer due (misspelt frequency or weekday, ...)."""
    return (
        customers_reports.where(~_due_condition(None))
        .groupBy("customer_id", "frequency", "day")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def catalog_counts(products: DataFrame, online_stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Catalogued product codes per customer and store, with region suffix and CPC status.

    ``rpc_count`` counts non-null codes (repeated rows each time);
    ``cpc_status`` is 'CPC' when any row of the group has ``active = 1``.
    Rows whose store or customer does not exist are dropped.
    """
    per_pair = products.groupBy("customer_id", "online_store_id").agg(
        F.count("rpc").cast("bigint").alias("rpc_count"),
        F.max(F.when(F.col("active") == 1, F.lit(1))).alias("_active"),
    )
    stores = online_stores.select(F.col("id").alias("online_store_id"), F.col("name").alias("online_store"))
    owners = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("brand_owner"))
    joined = per_pair.join(stores, "online_store_id").join(owners, "customer_id")
    return joined.select(
        F.right(F.col("brand_owner"), F.lit(2)).alias("region"),
        F.col("customer_id").alias("customers_id"),
        "online_store_id",
        "online_store",
        "brand_owner",
        "rpc_count",
        F.when(F.col("_active").isNotNull(), F.lit(CPC)).otherwise(F.lit(NOT_IN_CPC)).alias("cpc_status"),
    )


def discover_regions(
    products: DataFrame, online_stores: DataFrame, customers: DataFrame, junk: Sequence[str] = JUNK_REGIONS
) -> DataFrame:
    """Report regions: distinct name suffixes of catalogued customers, minus the junk list (case-sensitive)."""
    regions = catalog_counts(products, online_stores, customers).select("region")
    return regions.where(F.col("region").isNotNull() & ~F.col("region").isin(list(junk))).distinct()


def regions_without_listings(
    products: DataFrame, online_stores: DataFrame, customers: DataFrame, product_hist: DataFrame, as_of: DateLike
) -> DataFrame:
    """Discovered regions with no listing row on ``as_of``: a missed regional load."""
    seen = product_hist.where(F.col("report_date") == lit_date(as_of)).select("region").distinct()
    return discover_regions(products, online_stores, customers).join(seen, "region", "left_anti")


def catalog_vs_observed(
    products: DataFrame,
    online_stores: DataFrame,
    customers: DataFrame,
    product_hist: DataFrame,
    as_of: DateLike,
) -> DataFrame:
    """Catalogue counts (CPC / not in CPC) beside observed listing counts today and yesterday."""
    catalog = (
        drop_null_keys(catalog_counts(products, online_stores, customers), STORE_CUSTOMER)
        .groupBy(*STORE_CUSTOMER)
        .agg(
            F.sum(F.when(F.col("cpc_status") == CPC, F.col("rpc_count"))).alias("cpc"),
            F.sum(F.when(F.col("cpc_status") != CPC, F.col("rpc_count"))).alias("not_in_cpc"),
        )
    )
    observed = compare_days(
        listing_components(product_hist), STORE_CUSTOMER, summed("n_rpc"), as_of, value_type="bigint", diffs=False
    )
    joined = catalog.join(observed, STORE_CUSTOMER, "full_outer")
    return joined.select(
        *STORE_CUSTOMER,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("cpc", "not_in_cpc", "tday", "yday")],
    )


def due_customer_count_changes(
    product_hist: DataFrame, customers_reports: DataFrame, as_of: DateLike
) -> DataFrame:
    """The listing-count change check restricted to customers whose report is due on ``as_of``."""
    due = customers_due(customers_reports, as_of)
    changes = product_count_change(product_hist, as_of)
    return changes.join(due, "customers_id", "left_semi").select(*changes.columns)


def catalog_orphan_rows(products: DataFrame, online_stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Catalogue rows pointing to a store or customer that does not exist ('store', 'customer' or 'both')."""
    per_pair = products.groupBy("customer_id", "online_store_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    stores = online_stores.select(F.col("id").alias("online_store_id"), F.lit(True).alias("_store"))
    owners = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_customer"))
    joined = per_pair.join(stores, "online_store_id", "left").join(owners, "customer_id", "left")
    missing = (
        F.when(F.col("_store").isNull() & F.col("_customer").isNull(), F.lit("both"))
        .when(F.col("_store").isNull(), F.lit("store"))
        .when(F.col("_customer").isNull(), F.lit("customer"))
    )
    return (
        joined.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("customer_id", "online_store_id", "missing", "n_rows")
    )


def _catalogue_products(products: DataFrame, online_stores: DataFrame, active_only: bool) -> DataFrame:
    rows = products.where(F.col("rpc").isNotNull())
    if active_only:
        rows = rows.where(F.col("active") == 1)
    rows = rows.select("customer_id", "online_store_id", "rpc").distinct()
    stores = online_stores.select(F.col("id").alias("online_store_id"), F.col("name").alias("online_store"))
    return rows.join(stores, "online_store_id").select(
        F.col("customer_id").alias("customers_id"), "online_store", F.col("rpc").alias("trusted_rpc")
    )


def catalog_products_missing_today(
    products: DataFrame, online_stores: DataFrame, product_hist: DataFrame, as_of: DateLike
) -> DataFrame:
    """Active catalogue products not observed in their store on ``as_of``."""
    keys = ["customers_id", "online_store", "trusted_rpc"]
    catalogue = _catalogue_products(products, online_stores, active_only=True).distinct()
    seen = drop_null_keys(product_hist.where(F.col("report_date") == lit_date(as_of)), keys).select(*keys)
    return catalogue.join(seen, keys, "left_anti").select(
        "customers_id", "online_store", F.col("trusted_rpc").alias("rpc")
    )


def observed_not_in_catalog(
    product_hist: DataFrame, products: DataFrame, online_stores: DataFrame, as_of: DateLike
) -> DataFrame:
    """Listings observed on ``as_of`` with no catalogue entry for their customer and store."""
    keys = ["customers_id", "online_store", "trusted_rpc"]
    today = drop_null_keys(product_hist.where(F.col("report_date") == lit_date(as_of)), keys)
    observed = today.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    catalogue = _catalogue_products(products, online_stores, active_only=False)
    return observed.join(catalogue, keys, "left_anti").select(*keys, "n_rows")
