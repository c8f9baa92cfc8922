"""A repaired listing history, for counts that double loads and odd spellings can't distort.

The raw history stays as it is: the daily checks are there to show its faults.
The repaired one has one row per report date, store, customer and product code.
A listing captured several times keeps the latest usable value of every column
on its own, availability spellings are unified, and a missing region is taken
from the store's other rows where these agree. Rows without a store, customer or
product code can't be matched to anything and are set aside unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.functions.dates import DateLike
from daywatch.functions.measures import nan_to_null
from daywatch.functions.text import canonical_state
from daywatch.plans.report import run_checks
from daywatch.sources.paths import materialize
from daywatch.sources.published import PublishedTables
from daywatch.sources.schemas import PRODUCT_HIST

LISTING_KEYS = ("online_store", "customers_id", "trusted_rpc")
DAY_KEYS = ("report_date", *LISTING_KEYS)
EXCEPTION_KEYS = ("check_id", "region", "online_store", "customers_id", "brand_owner", "availability")


def _without_keys() -> Column:
    missing = F.lit(False)
    for key in LISTING_KEYS:
        missing = missing | F.col(key).isNull()
    return missing


def rows_without_keys(product_hist: DataFrame) -> DataFrame:
    """Listing rows that lack a store, customer or product code, unchanged."""
    return product_hist.where(_without_keys())


def store_regions(product_hist: DataFrame) -> DataFrame:
    """``online_store, store_region`` for every store whose rows name exactly one region."""
    named = product_hist.where(F.col("region").isNotNull() & F.col("online_store").isNotNull())
    regions = named.groupBy("online_store").agg(F.min("region").alias("store_region"), F.max("region").alias("last"))
    return regions.where(F.col("store_region") == F.col("last")).drop("last")


def repaired_listings(product_hist: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """One row per listing and report date, in the columns of ``product_hist``.

    Every other column takes its latest captured value that isn't null, the
    greatest one if several were captured at once. ``regions`` defaults to
    ``store_regions`` of all rows.
    """
    if regions is None:
        # Written first: one row for each store, small enough to be sent to all tasks instead of sorting the listings by store.
        regions = materialize(store_regions(product_hist), "store-regions")
    usable = {
        "availability": canonical_state(F.col("availability")),
        "normalised_ratings": nan_to_null("normalised_ratings"),
        "change_on_last_period": nan_to_null("change_on_last_period"),
    }
    rows = product_hist.where(~_without_keys()).withColumns(usable)
    values = [c for c in PRODUCT_HIST.names if c not in (*DAY_KEYS, "captured_at")]

    def latest(name: str) -> Column:
        dated = F.struct(F.col("captured_at").alias("at"), F.col(name).alias("value"))
        return F.max(F.when(F.col(name).isNotNull(), dated))["value"].alias(name)

    # Nearly all groups are single rows: dealt out first, each row is sorted once and not once before and after.
    listings = rows.repartition(*DAY_KEYS).groupBy(*DAY_KEYS).agg(*map(latest, values), F.max("captured_at").alias("captured_at"))
    known = listings.join(regions, "online_store", "left")
    return known.withColumn("region", F.coalesce("region", "store_region")).select(*PRODUCT_HIST.names)


def clean_listing_history(product_hist: DataFrame, out: str) -> DataFrame:
    """Write the repaired history and the rows set aside under ``out``; return the repaired one, read back.

    Both tables are partitioned by report date and replaced together.
    """
    tables = PublishedTables(product_hist.sparkSession, out)
    parts = {name: tables.new_folder() for name in ("listings", "quarantine")}
    for name, rows in (("listings", repaired_listings(product_hist)), ("quarantine", rows_without_keys(product_hist))):
        by_date = rows.hint("rebalance", F.col("report_date"))
        by_date.write.partitionBy("report_date").parquet(tables.full_path(parts[name]))
    tables.publish(parts)
    return tables.read(PRODUCT_HIST, "listings")


def exceptions_after_repair(product_hist: DataFrame, as_of: DateLike) -> DataFrame:
    """Exceptions of the listing checks on the raw and on the repaired history, and which of the two have them.

    ``finding`` is 'real' for an exception of both, 'false' for one that only
    the raw rows cause and 'hidden' for one that only the repaired rows show.
    """
    runs = [
        run_checks(rows, None, as_of).withColumn("repaired", F.lit(repaired))
        for rows, repaired in ((product_hist, False), (repaired_listings(product_hist), True))
    ]
    raw, clean = ~F.col("repaired"), F.col("repaired")
    found = runs[0].unionByName(runs[1]).groupBy(*EXCEPTION_KEYS).agg(
        F.when(F.min("repaired") != F.max("repaired"), "real").when(F.max("repaired"), "hidden").otherwise("false").alias("finding"),
        *[
            F.max(F.when(run, F.col(value))).alias(f"{name}_{value}")
            for name, run in (("raw", raw), ("clean", clean))
            for value in ("tday", "yday")
        ],
    )
    return found.select(*EXCEPTION_KEYS, "finding", "raw_tday", "raw_yday", "clean_tday", "clean_yday")
