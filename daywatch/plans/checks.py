"""The daily checks: each compares one report date with the day before.

Every check is a pure ``DataFrame -> DataFrame`` function of the history table
and an explicit ``as_of``: one date, or a ``DateSpan`` to evaluate every date
of a range in one pass (the output then starts with ``report_date``). Listing
checks accept either raw ``product_hist`` rows or a ``daily_listing_rollup``
of them (the additive components make both give the same result).
``regions`` restricts the run to a list of regions (``market`` for search
checks); the default is all.

Shared conventions (see ``operators.compare``): yesterday is ``as_of`` minus
one calendar day; a key with rows on one day only gets 0 for the other; rows
with a null key column are dropped; text compares exactly (case and white
space matter).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.functions import rules
from daywatch.functions.measures import mean_of, rounded_mean, summed
from daywatch.operators.compare import AsOf, compare_days, drop_null_keys, single_day, two_day_slice
from daywatch.operators.rollup import listing_components

STORE = ["region", "online_store"]
STORE_CUSTOMER = ["region", "online_store", "customers_id"]
STORE_CUSTOMER_OWNER = ["region", "online_store", "customers_id", "brand_owner"]
STORE_OWNER_CUSTOMER = ["region", "online_store", "brand_owner", "customers_id"]
SEARCH_OWNER_CUSTOMER = ["market", "online_store", "brand_owner", "customers_id"]
SEARCH_TERM_KEYS = ["market", "online_store", "customers_id", "brand_owner", "search_term"]

VOID = "void"
UNKNOWN = "unknown"


def in_regions(df: DataFrame, regions: Sequence[str] | None, col: str = "region") -> DataFrame:
    """Keep rows of the listed regions (exact text); ``None`` keeps everything."""
    if regions is None:
        return df
    return df.where(F.col(col).isin(list(regions)))


def _dated(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Select ``cols``, led by ``report_date`` when the result spans several dates."""
    lead = ["report_date"] if "report_date" in df.columns else []
    return df.select(*lead, *cols)


def _availability_is(state: str) -> Column:
    return F.col("availability") == F.lit(state)


def _not_void() -> Column:
    # A null availability fails the comparison and is dropped, like SQL's !=.
    return F.col("availability") != F.lit(VOID)


# --- listing counts -------------------------------------------------------------------


def product_count_change(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Store and customer pairs whose count of tracked listings changed since yesterday.

    Counts rows with a non-null ``trusted_rpc`` per (region, online_store,
    customers_id) and day, whatever the availability; keeps keys with
    ``tday != yday``.
    """
    comps = listing_components(in_regions(product_hist, regions))
    out = compare_days(comps, STORE_CUSTOMER, summed("n_rpc"), as_of, value_type="bigint")
    return _dated(out.where(F.col("tday") != F.col("yday")), *STORE_CUSTOMER, "tday", "yday", "nom_diff")


def compare_days_by_store(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Every store's listing count today and yesterday with all difference measures, unfiltered."""
    comps = listing_components(in_regions(product_hist, regions))
    out = compare_days(comps, STORE, summed("n_rpc"), as_of, value_type="bigint")
    return _dated(
        out,
        *STORE,
        "tday",
        "yday",
        F.col("nom_diff").cast("bigint").alias("nom_diff"),
        F.col("abs_diff").cast("bigint").alias("abs_diff"),
        "dec_diff",
        "change",
    )


def week_over_week_listing_change(
    product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None
) -> DataFrame:
    """Stores whose listing count swung by more than 20% against the same weekday a week earlier."""
    comps = listing_components(in_regions(product_hist, regions))
    out = compare_days(comps, STORE, summed("n_rpc"), as_of, baseline_days=7, value_type="bigint")
    return _dated(out.where(rules.band_rule("tday", "yday")), *STORE, "tday", F.col("yday").alias("base_count"))


def unknown_availability(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Today's listing counts in the exact 'unknown' state per store, customer and brand owner.

    Null key values form their own groups and are kept; ``rpc_count`` counts
    non-null codes, so a group whose codes are all null shows 0.
    """
    comps = listing_components(in_regions(product_hist, regions))
    rows, lead = single_day(comps.where(_availability_is(UNKNOWN)), as_of)
    return rows.groupBy(*lead, *STORE_CUSTOMER_OWNER).agg(F.sum("n_rpc").cast("bigint").alias("rpc_count"))


# --- void and availability states -----------------------------------------------------


def void_spike_by_store(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Stores whose number of void listings rose by more than 20 and 5% since yesterday."""
    return state_spike(product_hist, as_of, VOID, exclude_regions=(), regions=regions)


def state_spike(
    product_hist: DataFrame,
    as_of: AsOf,
    state: str = VOID,
    exclude_regions: Sequence[str] = ("cn",),
    regions: Sequence[str] | None = None,
    min_increase: float = rules.RISE_MIN_INCREASE,
    min_ratio: float = rules.RISE_MIN_RATIO,
) -> DataFrame:
    """The void rise rule for any availability ``state`` per store, skipping excluded regions."""
    comps = listing_components(in_regions(product_hist, regions)).where(_availability_is(state))
    if exclude_regions:
        comps = comps.where(~F.col("region").isin(list(exclude_regions)))
    out = compare_days(comps, STORE, summed("n_rpc"), as_of, value_type="bigint", diffs=False)
    return _dated(out.where(rules.rise_rule("tday", "yday", min_increase, min_ratio)), *STORE, "tday", "yday")


def void_spike_by_customer(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Customers whose void listings in a store rose by more than 20 and 5% since yesterday."""
    comps = listing_components(in_regions(product_hist, regions)).where(_availability_is(VOID))
    out = compare_days(comps, STORE_CUSTOMER_OWNER, summed("n_rpc"), as_of, value_type="bigint", diffs=False)
    return _dated(out.where(rules.rise_rule("tday", "yday")), *STORE_CUSTOMER_OWNER, "tday", "yday")


def void_spike_store_mean(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Stores whose mean void count per brand owner rose sharply since yesterday.

    The mean runs over the owners that had void rows that day, so it can be
    fractional; a store missing on one day gets 0 there (after the mean).
    Two aggregations: per owner (partially aggregated), then per store.
    """
    comps = listing_components(in_regions(product_hist, regions))
    out = compare_days(
        comps,
        STORE,
        summed("n_rpc"),
        as_of,
        where=_availability_is(VOID),
        inner_keys=["brand_owner"],
        fill_value=0.0,
        value_type="double",
        diffs=False,
    )
    return _dated(out.where(rules.rise_rule("tday", "yday")), *STORE, "tday", "yday")


def availability_shift_by_store(
    product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None
) -> DataFrame:
    """Stores where the count of listings in some availability state swung by more than 20%."""
    keys = [*STORE, "availability"]
    comps = listing_components(in_regions(product_hist, regions))
    out = compare_days(comps, keys, summed("n_rpc"), as_of, value_type="bigint", diffs=False)
    return _dated(out.where(rules.band_rule("tday", "yday")), *keys, "tday", "yday")


def availability_shift_by_customer(
    product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None
) -> DataFrame:
    """Customers whose count of listings in some availability state in a store swung by more than 20%."""
    keys = [*STORE_CUSTOMER_OWNER, "availability"]
    comps = listing_components(in_regions(product_hist, regions))
    out = compare_days(comps, keys, summed("n_rpc"), as_of, value_type="bigint", diffs=False)
    return _dated(out.where(rules.band_rule("tday", "yday")), *keys, "tday", "yday")


def geo_availability_change(geo_hist: DataFrame, as_of: AsOf) -> DataFrame:
    """Delivery areas where the count of listings in some availability state swung by more than 20%.

    Counts all stores of an area together; an area can fire while its region's
    total stays flat. The same area name in two regions is two areas.
    """
    keys = ["region", "area", "availability"]
    counts = geo_hist.groupBy("report_date", *keys).agg(F.count("trusted_rpc").alias("n_rpc"))
    out = compare_days(counts, keys, summed("n_rpc"), as_of, value_type="bigint", diffs=False)
    return _dated(out.where(rules.band_rule("tday", "yday")), *keys, "tday", "yday")


# --- reviews, ratings, prices -------------------------------------------------------------


def review_count_drop(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Customers whose total customer reviews in a store fell by more than ten since yesterday.

    Sums over all rows, void and null availability included.
    """
    comps = listing_components(in_regions(product_hist, regions))
    out = compare_days(comps, STORE_OWNER_CUSTOMER, summed("reviews_sum"), as_of, value_type="bigint", diffs=False)
    return _dated(out.where(rules.review_drop_rule("tday", "yday")), *STORE_OWNER_CUSTOMER, "tday", "yday")


def rating_shift(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Customers whose mean rating over non-void listings moved by more than 0.8 either way."""
    comps = listing_components(in_regions(product_hist, regions)).where(_not_void())
    out = compare_days(
        comps,
        STORE_OWNER_CUSTOMER,
        mean_of("rating_sum", "rating_n"),
        as_of,
        fill_value=0.0,
        value_type="double",
        diffs=False,
    )
    return _dated(out.where(rules.move_rule("tday", "yday")), *STORE_OWNER_CUSTOMER, "tday", "yday")


def price_change_drop(product_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Customers whose mean price change over non-void listings fell by more than 5 points and 5%.

    ``dec_diff`` keeps the sign of yesterday's value, so a negative baseline
    never fires.
    """
    comps = listing_components(in_regions(product_hist, regions)).where(_not_void())
    out = compare_days(
        comps, STORE_CUSTOMER_OWNER, mean_of("change_sum", "change_n"), as_of, fill_value=0.0, value_type="double"
    )
    return _dated(
        out.where(rules.price_drop_rule("tday", "yday")),
        *STORE_CUSTOMER_OWNER,
        "tday",
        "yday",
        F.col("nom_diff").cast("double").alias("nom_diff"),
        F.col("abs_diff").cast("double").alias("abs_diff"),
        "dec_diff",
    )


# --- search ---------------------------------------------------------------------------------


def search_term_coverage_shift(
    search_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None
) -> DataFrame:
    """Search terms where the number of a customer's distinct products found swung by more than 20%.

    All days of a term's results for one customer and store meet in one task: a
    few products a day, and a hot customer is spread over its stores and terms.
    There the products are counted per day, and only the counts are aligned, so
    the history is shuffled once and a span of dates doubles no raw rows.
    """
    rows = drop_null_keys(in_regions(search_hist, regions, "market"), SEARCH_TERM_KEYS)
    # A key without any product code on both days stays at 0/0 and cannot fire.
    rows = two_day_slice(rows, as_of).where(F.col("trusted_rpc").isNotNull())
    found = rows.select("report_date", *SEARCH_TERM_KEYS, "trusted_rpc").repartition(*SEARCH_TERM_KEYS).distinct()
    counts = found.groupBy("report_date", *SEARCH_TERM_KEYS).agg(F.count(F.lit(1)).alias("n_found"))
    out = compare_days(counts, SEARCH_TERM_KEYS, summed("n_found"), as_of, value_type="bigint", diffs=False)
    return _dated(
        out.where(rules.band_rule("tday", "yday")),
        F.col("market").alias("region"),
        "online_store",
        "customers_id",
        "brand_owner",
        "search_term",
        "tday",
        "yday",
    )


def search_score_drop(search_hist: DataFrame, as_of: AsOf, regions: Sequence[str] | None = None) -> DataFrame:
    """Customers whose rounded mean search score fell by more than 50 points and 5% since yesterday."""
    rows = in_regions(search_hist, regions, "market")
    out = compare_days(
        rows, SEARCH_OWNER_CUSTOMER, rounded_mean("score"), as_of, fill_value=0.0, value_type="double"
    )
    return _dated(
        out.where(rules.score_drop_rule("tday", "yday")),
        F.col("market").alias("region"),
        "online_store",
        "brand_owner",
        "customers_id",
        "tday",
        "yday",
    )
