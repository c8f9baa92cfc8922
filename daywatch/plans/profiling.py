"""Load and data-hygiene profiles of the history tables.

These explain *why* a day-over-day check fires or stays silent: missed store
loads, gaps, double loads, late captures, null keys, spelling variants and
customers that dominate the snapshot volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.functions.dates import DateLike, lit_date, previous_day, to_date
from daywatch.functions.text import canonical_state, canonical_term
from daywatch.operators.compare import drop_null_keys, two_day_slice

STORE = ["region", "online_store"]
KEY_COLUMNS = ("region", "online_store", "customers_id", "brand_owner", "trusted_rpc", "availability")
MICROS_PER_DAY = 86_400_000_000
# Rows that one task compares in the search for repeated listings.
LISTINGS_PER_TASK = 250_000


def missing_store_loads(product_hist: DataFrame, as_of: DateLike) -> DataFrame:
    """Stores with rows yesterday and none on ``as_of``: their snapshot was not loaded."""
    t, y = to_date(as_of), previous_day(as_of)
    day = F.col("report_date")
    rows = drop_null_keys(two_day_slice(product_hist, t), STORE)
    per_store = rows.groupBy(*STORE).agg(
        F.count(F.when(day == lit_date(y), F.lit(1))).cast("bigint").alias("yday_rows"),
        F.count(F.when(day == lit_date(t), F.lit(1))).alias("_tday_rows"),
    )
    return per_store.where((F.col("yday_rows") > 0) & (F.col("_tday_rows") == 0)).select(*STORE, "yday_rows")


def load_gaps(product_hist: DataFrame) -> DataFrame:
    """Dates strictly inside a store's loaded span on which it has no rows.

    Works on the distinct loaded dates per store (bounded by the calendar):
    each gap between consecutive loaded dates expands to its missing dates.
    """
    loaded = drop_null_keys(product_hist, STORE).select(*STORE, "report_date").distinct()
    order = Window.partitionBy(*STORE).orderBy("report_date")
    gaps = loaded.withColumn("_next", F.lead("report_date").over(order)).where(
        F.datediff(F.col("_next"), F.col("report_date")) > 1
    )
    missing = F.sequence(F.date_add("report_date", 1), F.date_sub("_next", 1))
    return gaps.select(*STORE, F.explode(missing).alias("report_date"))


def null_key_listings(product_hist: DataFrame) -> DataFrame:
    """Per day: all rows, and rows lacking each key value (they drop out of comparisons)."""
    return product_hist.groupBy("report_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).cast("bigint").alias(f"null_{c}") for c in KEY_COLUMNS],
    )


def availability_value_profile(product_hist: DataFrame) -> DataFrame:
    """Exact availability values per day with their canonical form and row count."""
    counts = product_hist.groupBy("report_date", "availability").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return counts.select("report_date", "availability", canonical_state(F.col("availability")).alias("canonical"), "n_rows")


def duplicate_listing_rows(product_hist: DataFrame) -> DataFrame:
    """Listings recorded more than once for one store and day (double loads).

    ``n_identical`` counts rows beyond the first that equal an earlier row of
    the group in every column. Rows of a listing are told apart by a 64-bit
    hash, so only the keys and one number per row cross the network, once.
    Hardly any listing repeats, so tasks hold nearly a group for each row;
    more rows make more tasks, not larger ones.
    """
    keys = ["report_date", "online_store", "trusted_rpc"]
    rows = drop_null_keys(product_hist, ["online_store", "trusted_rpc"])
    # The hash skips nulls; the flags keep a value apart from the same value in the next column.
    content = F.xxhash64(*[c for name in rows.columns for c in (F.col(name).isNull(), F.col(name))])
    tasks = math.ceil(product_hist.count() / LISTINGS_PER_TASK) or 1
    dealt = rows.select(*keys, content.alias("_row")).repartition(tasks, *keys)
    copies = dealt.groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_listing = copies.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("n_identical"),
    )
    return per_listing.where(F.col("n_rows") > 1)


def late_snapshot_rows(product_hist: DataFrame) -> DataFrame:
    """Rows captured at or after midnight (UTC) ending their report date, per day and store.

    Capture days are computed from epoch microseconds, so the result does not
    depend on the session time zone.
    """
    capture_day = F.floor(F.unix_micros(F.col("captured_at")) / F.lit(MICROS_PER_DAY))
    delay = (capture_day - F.unix_date(F.col("report_date"))).cast("int")
    rows = product_hist.select("report_date", "region", "online_store", delay.alias("_delay"))
    late = F.col("_delay") >= 1
    per_store = rows.groupBy("report_date", "region", "online_store").agg(
        F.count(F.when(late, F.lit(1))).cast("bigint").alias("n_late"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.max(F.when(late, F.col("_delay"))).cast("int").alias("max_delay_days"),
    )
    return per_store.where(F.col("n_late") > 0)


def hot_customer_store_load(product_hist: DataFrame) -> DataFrame:
    """Rows per customer and day, their share of the day's rows, and distinct stores."""
    per_customer = product_hist.groupBy("report_date", "customers_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("online_store").cast("bigint").alias("n_stores"),
    )
    # Day totals come from the per-customer counts, not a second scan; one row
    # per day, so adaptive execution broadcasts it from its measured size.
    per_day = per_customer.groupBy("report_date").agg(F.sum("n_rows").alias("_day_rows"))
    joined = per_customer.join(per_day, "report_date")
    return joined.select(
        "report_date",
        "customers_id",
        "n_rows",
        (F.col("n_rows").cast("double") / F.col("_day_rows").cast("double")).alias("share"),
        "n_stores",
    )


def owner_customer_conflicts(product_hist: DataFrame) -> DataFrame:
    """Customers seen under more than one exact brand owner text on a day."""
    keys = ["report_date", "customers_id", "brand_owner"]
    # Distinct spellings first (hash-based, partially aggregated), then text min/max over that small set.
    spellings = drop_null_keys(product_hist, keys).select(*keys).distinct()
    per_customer = spellings.groupBy("report_date", "customers_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_owners"),
        F.min("brand_owner").alias("min_owner"),
        F.max("brand_owner").alias("max_owner"),
    )
    return per_customer.where(F.col("n_owners") > 1)


def search_term_variants(search_hist: DataFrame) -> DataFrame:
    """Search terms tracked under several spellings differing only in case or white space."""
    rows = drop_null_keys(search_hist, ["market", "search_term"])
    per_spelling = rows.groupBy("market", "search_term").agg(F.count(F.lit(1)).alias("_rows"))
    per_canonical = per_spelling.groupBy("market", canonical_term(F.col("search_term")).alias("canonical")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_variants"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
    )
    return per_canonical.where(F.col("n_variants") > 1)


def null_region_by_store(product_hist: DataFrame) -> DataFrame:
    """Rows without a region, per day and store, with the region(s) the store has on other rows.

    Such rows drop out of every per-region comparison; when the store is
    known under exactly one region, ``inferred_region`` names it, so a loader
    fix can restore them. ``known_regions`` lists every region the store has
    anywhere in the table (sorted; a handful at most).
    """
    stores = (
        product_hist.where(F.col("region").isNotNull() & F.col("online_store").isNotNull())
        .select("online_store", "region")
        .distinct()
        .groupBy("online_store")
        .agg(F.array_sort(F.collect_list("region")).alias("known_regions"))
    )
    missing = (
        product_hist.where(F.col("region").isNull() & F.col("online_store").isNotNull())
        .groupBy("report_date", "online_store")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )
    joined = missing.join(stores, "online_store", "left")
    known = F.coalesce(F.col("known_regions"), F.array().cast("array<string>"))
    return joined.select(
        "report_date",
        "online_store",
        "n_rows",
        known.alias("known_regions"),
        F.when(F.size(known) == 1, known[0]).alias("inferred_region"),
    )
