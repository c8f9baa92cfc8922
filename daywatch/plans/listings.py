"""Listing-level views: products that appear, disappear, change state or stay void.

A *listing* is a product code in a store: (region, online_store, trusted_rpc)
or (online_store, trusted_rpc), all non-null. Each query reduces the history
to one row per listing and day (or pair of days) with a partially aggregated
shuffle keyed by the listing, so a hot customer or store is spread over its
many product codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.functions.dates import DateLike, date_stamp_col, lit_date, previous_day, to_date
from daywatch.operators.compare import drop_null_keys, two_day_slice
from daywatch.sources.published import PublishedTables

LISTING = ["region", "online_store", "trusted_rpc"]


def _listing_days(product_hist: DataFrame, as_of: DateLike) -> DataFrame:
    """Per listing: presence and smallest customer id on ``as_of`` and on the day before."""
    t, y = to_date(as_of), previous_day(as_of)
    day = F.col("report_date")
    rows = drop_null_keys(two_day_slice(product_hist, t), LISTING)
    return rows.groupBy(*LISTING).agg(
        F.max(F.when(day == lit_date(t), F.lit(1))).alias("t_p"),
        F.max(F.when(day == lit_date(y), F.lit(1))).alias("y_p"),
        F.min(F.when(day == lit_date(t), F.col("customers_id"))).alias("t_cust"),
        F.min(F.when(day == lit_date(y), F.col("customers_id"))).alias("y_cust"),
    )


def new_listings_today(product_hist: DataFrame, as_of: DateLike) -> DataFrame:
    """Listings with a row on ``as_of`` and none the day before, whatever their availability."""
    days = _listing_days(product_hist, as_of)
    return days.where(F.col("t_p").isNotNull() & F.col("y_p").isNull()).select(
        *LISTING, F.col("t_cust").alias("customers_id")
    )


def delisted_today(product_hist: DataFrame, as_of: DateLike) -> DataFrame:
    """Listings with a row the day before ``as_of`` and none on ``as_of``."""
    days = _listing_days(product_hist, as_of)
    return days.where(F.col("y_p").isNotNull() & F.col("t_p").isNull()).select(
        *LISTING, F.col("y_cust").alias("customers_id")
    )


def availability_transitions(product_hist: DataFrame, as_of: DateLike) -> DataFrame:
    """Listings per store by availability yesterday (from) and today (to).

    A listing's state on a day is its greatest non-null availability text in
    binary order (null only when all its rows are null); listings present on
    one day only are left out; null states form their own groups. The state
    is taken as the greatest of the listing's distinct values that day, which
    keeps the aggregation hash-based (a listing has a handful of states).
    """
    t, y = to_date(as_of), previous_day(as_of)
    day = F.col("report_date")
    rows = drop_null_keys(two_day_slice(product_hist, t), LISTING)
    per_listing = rows.groupBy(*LISTING).agg(
        F.max(F.when(day == lit_date(t), F.lit(1))).alias("t_p"),
        F.max(F.when(day == lit_date(y), F.lit(1))).alias("y_p"),
        F.array_max(F.collect_set(F.when(day == lit_date(t), F.col("availability")))).alias("to_state"),
        F.array_max(F.collect_set(F.when(day == lit_date(y), F.col("availability")))).alias("from_state"),
    )
    both = per_listing.where(F.col("t_p").isNotNull() & F.col("y_p").isNotNull())
    return both.groupBy("region", "online_store", "from_state", "to_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_listings")
    )


def void_streaks(product_hist: DataFrame) -> DataFrame:
    """Per listing (online_store, trusted_rpc): longest run of consecutive void days and its last date.

    Gaps and islands: within a listing, ``day_number - row_number`` is constant
    along a run of consecutive dates. The window holds one row per void day
    of one listing, so it is bounded by the calendar, not by the data volume.
    When several runs share the longest length the latest one is reported.
    """
    keys = ["online_store", "trusted_rpc"]
    void_days = (
        drop_null_keys(product_hist, keys)
        .where(F.col("availability") == F.lit("void"))
        .select(*keys, "report_date")
        .distinct()
    )
    order = Window.partitionBy(*keys).orderBy("report_date")
    runs = void_days.withColumn("_run", F.unix_date("report_date") - F.row_number().over(order))
    per_run = runs.groupBy(*keys, "_run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.max("report_date").alias("end")
    )
    best = per_run.groupBy(*keys).agg(F.max(F.struct("length", "end")).alias("b"))
    return best.select(
        *keys, F.col("b.length").alias("longest_streak"), F.col("b.end").alias("streak_end")
    )


PERIOD_VALUES = ["region", "brand_owner", "brand", "availability"]


def listing_periods(listings: DataFrame) -> DataFrame:
    """Periods of consecutive dates on which a listing stayed the same, both ends included.

    ``listings`` has one row per store, customer, product code and date. A date
    without a row ends a period. The window holds the dates of one listing, so
    it is bounded by the calendar.
    """
    keys = ["online_store", "customers_id", "trusted_rpc"]
    order = Window.partitionBy(*keys).orderBy("report_date")
    values = F.struct(*PERIOD_VALUES)
    goes_on = (F.lag("report_date").over(order) == F.date_sub("report_date", 1)) & F.lag(values).over(order).eqNullSafe(values)
    starts = listings.select(*keys, "report_date", *PERIOD_VALUES, (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("starts"))
    numbered = starts.withColumn("period", F.sum("starts").over(order))
    periods = numbered.groupBy(*keys, "period").agg(
        F.min("report_date").alias("valid_from"),
        F.max("report_date").alias("valid_to"),
        F.first(values).alias("same"),
    )
    return periods.select(*keys, "valid_from", "valid_to", "same.*")


def write_listing_periods(listings: DataFrame, out: str) -> DataFrame:
    """Write ``listing_periods`` under ``out`` in place of earlier ones; return them, read back."""
    tables = PublishedTables(listings.sparkSession, out)
    periods, folder = listing_periods(listings), tables.new_folder()
    periods.write.parquet(tables.full_path(folder))
    tables.publish({"periods": folder})
    return tables.read(periods.schema, "periods")


def listing_trend(product_hist: DataFrame, as_of: DateLike, days: int = 7) -> DataFrame:
    """Daily listing count per store over ``as_of - days`` .. ``as_of``; today is labelled 'TDAY'.

    Null region or store values form their own groups and are kept.
    """
    start = previous_day(as_of, days)
    rows = product_hist.where(F.col("report_date").between(lit_date(start), lit_date(as_of)))
    counts = rows.groupBy("report_date", "region", "online_store").agg(
        F.count("trusted_rpc").cast("bigint").alias("rpc_count")
    )
    label = F.when(F.col("report_date") == lit_date(as_of), F.lit("TDAY")).otherwise(date_stamp_col(F.col("report_date")))
    return counts.select("report_date", label.alias("day_label"), "region", "online_store", "rpc_count")


def top_void_rate_stores(product_hist: DataFrame, as_of: DateLike, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest share of void listings on ``as_of``.

    Ties go to more void listings, then region and store in binary order.
    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    keys = ["region", "online_store"]
    today = drop_null_keys(product_hist.where(F.col("report_date") == lit_date(as_of)), keys)
    per_store = today.groupBy(*keys).agg(
        F.count("trusted_rpc").cast("bigint").alias("n_rpc"),
        F.count(F.when(F.col("availability") == F.lit("void"), F.col("trusted_rpc"))).cast("bigint").alias("n_void"),
    )
    scored = per_store.where(F.col("n_rpc") > 0).withColumn(
        "void_share", F.col("n_void").cast("double") / F.col("n_rpc").cast("double")
    )
    order = [F.col("void_share").desc(), F.col("n_void").desc(), F.col("region").asc(), F.col("online_store").asc()]
    top = scored.orderBy(*order).limit(k)
    # The window runs over the k rows left after the top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, "n_void", "n_rpc", "void_share")
