"""Job entry points: ``job(spark, base, ...) -> DataFrame``.

Each job reads the tables it needs from ``base`` (one ``<name>.parquet`` file
or folder per table, read with the declared schema, or ``catalog:<database>``
or ``catalog:<histories>+<metadata>`` for catalog tables) and returns the result of one query as a lazy DataFrame;
sink jobs write their tables and return what they wrote, read back.

``as_of`` defaults to the latest report date present in the history the job
reads, which is how a daily run is scheduled; pass a date to run any other
day. Sink jobs write under ``out`` (default: a ``daywatch`` folder in the
session's warehouse).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.functions.dates import DateLike, to_date
from daywatch.plans import (
    approx,
    catalog,
    checks,
    history,
    integrity,
    listings,
    models,
    owners,
    profiling,
    recipients,
    refresh,
    repair,
    report,
    search,
)
from daywatch.sources import export, ingest
from daywatch.sources.paths import default_output
from daywatch.sources.tables import load_tables, partition_dates, read_table, table_path


def latest_date(spark: SparkSession, base: str, name: str) -> DateLike:
    """The latest ``report_date`` of a history table; one stored by date is opened only at its latest date."""
    rows = read_table(spark, base, name)
    for day in partition_dates(spark, base, name):
        if not rows.where(F.col("report_date") == F.lit(day)).isEmpty():
            return day
    value = rows.agg(F.max("report_date")).first()[0]
    if value is None:
        raise ValueError(f"{name} has no rows, so there is no latest report date")
    return value


def _as_of(spark: SparkSession, base: str, name: str, as_of: DateLike | None) -> DateLike:
    return to_date(as_of) if as_of is not None else latest_date(spark, base, name)


def _output(spark: SparkSession, name: str, *inputs: str) -> str:
    """Default output folder of a sink job, the same for the same inputs."""
    tag = hashlib.sha1("|".join(inputs).encode("utf-8")).hexdigest()[:10]
    return default_output(spark, f"{name}/{tag}")


# --- daily checks ---------------------------------------------------------------------------


def _listing_check(name: str):
    def job(
        spark: SparkSession, base: str, as_of: DateLike | None = None, regions: Sequence[str] | None = None
    ) -> DataFrame:
        product_hist = load_tables(spark, base).product_hist
        return getattr(checks, name)(product_hist, _as_of(spark, base, "product_hist", as_of), regions)

    job.__name__ = name
    job.__doc__ = getattr(checks, name).__doc__
    return job


def _search_check(name: str):
    def job(
        spark: SparkSession, base: str, as_of: DateLike | None = None, regions: Sequence[str] | None = None
    ) -> DataFrame:
        search_hist = load_tables(spark, base).search_hist
        return getattr(checks, name)(search_hist, _as_of(spark, base, "search_hist", as_of), regions)

    job.__name__ = name
    job.__doc__ = getattr(checks, name).__doc__
    return job


product_count_change = _listing_check("product_count_change")
unknown_availability = _listing_check("unknown_availability")
void_spike_by_store = _listing_check("void_spike_by_store")
void_spike_store_mean = _listing_check("void_spike_store_mean")
void_spike_by_customer = _listing_check("void_spike_by_customer")
availability_shift_by_store = _listing_check("availability_shift_by_store")
availability_shift_by_customer = _listing_check("availability_shift_by_customer")
review_count_drop = _listing_check("review_count_drop")
rating_shift = _listing_check("rating_shift")
price_change_drop = _listing_check("price_change_drop")
compare_days_by_store = _listing_check("compare_days_by_store")
week_over_week_listing_change = _listing_check("week_over_week_listing_change")


def geo_availability_change(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Delivery areas where the count of listings in some availability state swung by more than 20%."""
    geo_hist = load_tables(spark, base).geo_hist
    return checks.geo_availability_change(geo_hist, _as_of(spark, base, "geo_hist", as_of))


search_term_coverage_shift = _search_check("search_term_coverage_shift")
search_score_drop = _search_check("search_score_drop")


def state_spike(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    state: str = checks.VOID,
    exclude_regions: Sequence[str] = ("cn",),
) -> DataFrame:
    """Void rise rule for any availability state per store, all regions but the excluded ones."""
    product_hist = load_tables(spark, base).product_hist
    return checks.state_spike(product_hist, _as_of(spark, base, "product_hist", as_of), state, exclude_regions)


# --- whole-history checks -------------------------------------------------------------------


def _daily_counts(spark: SparkSession, base: str, rollup: str | None) -> DataFrame:
    """The rollup kept under ``rollup``, or else the raw listing history; the checks give the same on both."""
    return refresh.read_rollup(spark, rollup) if rollup else load_tables(spark, base).product_hist


def void_spike_history(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Per-store void rise rule for every consecutive pair of days."""
    return history.void_spike_history(_daily_counts(spark, base, rollup))


def product_count_change_history(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Listing-count change for every consecutive pair of days."""
    return history.product_count_change_history(_daily_counts(spark, base, rollup))


def review_count_drop_history(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Review count drop for every consecutive pair of days."""
    return history.review_count_drop_history(_daily_counts(spark, base, rollup))


def search_score_drop_history(spark: SparkSession, base: str) -> DataFrame:
    """Search score drop for every consecutive pair of days."""
    return history.search_score_drop_history(load_tables(spark, base).search_hist)


# --- listings ---------------------------------------------------------------------------------


def listing_trend(spark: SparkSession, base: str, as_of: DateLike | None = None, days: int = 7) -> DataFrame:
    """Daily listing count per store over the eight days ending ``as_of``."""
    product_hist = load_tables(spark, base).product_hist
    return listings.listing_trend(product_hist, _as_of(spark, base, "product_hist", as_of), days)


def new_listings_today(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Listings present today and absent yesterday."""
    product_hist = load_tables(spark, base).product_hist
    return listings.new_listings_today(product_hist, _as_of(spark, base, "product_hist", as_of))


def delisted_today(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Listings present yesterday and absent today."""
    product_hist = load_tables(spark, base).product_hist
    return listings.delisted_today(product_hist, _as_of(spark, base, "product_hist", as_of))


def availability_transitions(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Listings per store by availability yesterday and today."""
    product_hist = load_tables(spark, base).product_hist
    return listings.availability_transitions(product_hist, _as_of(spark, base, "product_hist", as_of))


def void_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Longest run of consecutive void days per listing."""
    return listings.void_streaks(load_tables(spark, base).product_hist)


def top_void_rate_stores(spark: SparkSession, base: str, as_of: DateLike | None = None, k: int = 10) -> DataFrame:
    """The ten stores with the highest share of void listings today."""
    product_hist = load_tables(spark, base).product_hist
    return listings.top_void_rate_stores(product_hist, _as_of(spark, base, "product_hist", as_of), k)


# --- profiles -----------------------------------------------------------------------------------


def missing_store_loads(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Stores with rows yesterday and none today."""
    product_hist = load_tables(spark, base).product_hist
    return profiling.missing_store_loads(product_hist, _as_of(spark, base, "product_hist", as_of))


def load_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Dates inside each store's loaded span without rows."""
    return profiling.load_gaps(load_tables(spark, base).product_hist)


def null_key_listings(spark: SparkSession, base: str) -> DataFrame:
    """Rows lacking each key value, per day."""
    return profiling.null_key_listings(load_tables(spark, base).product_hist)


def availability_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Exact availability values per day."""
    return profiling.availability_value_profile(load_tables(spark, base).product_hist)


def duplicate_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Listings recorded more than once for one store and day."""
    return profiling.duplicate_listing_rows(load_tables(spark, base).product_hist)


def late_snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows captured after their report date ended, per day and store."""
    return profiling.late_snapshot_rows(load_tables(spark, base).product_hist)


def hot_customer_store_load(spark: SparkSession, base: str) -> DataFrame:
    """Rows per customer and day with their share of the day."""
    return profiling.hot_customer_store_load(load_tables(spark, base).product_hist)


def null_region_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Rows without a region per day and store, with the region the store has elsewhere."""
    return profiling.null_region_by_store(load_tables(spark, base).product_hist)


def owner_customer_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Customers under several owner spellings on a day."""
    return profiling.owner_customer_conflicts(load_tables(spark, base).product_hist)


def search_term_variants(spark: SparkSession, base: str) -> DataFrame:
    """Search terms tracked under several spellings."""
    return profiling.search_term_variants(load_tables(spark, base).search_hist)


def owner_customer_components(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids linked through shared owner spellings."""
    tables = load_tables(spark, base)
    return owners.owner_customer_components(tables.product_hist, tables.search_hist)


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows per table and link whose customer, store or owner name doesn't exist."""
    t = load_tables(spark, base)
    return integrity.integrity_report({name: getattr(t, name) for name in integrity.LINKS}, t.customers, t.online_stores)


def share_of_search(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's share of the products found per search term, store and day."""
    return search.share_of_search(load_tables(spark, base).search_hist)


def search_hits_without_listing(spark: SparkSession, base: str) -> DataFrame:
    """Products that search shows on a day when the listing history lacks them or calls them void."""
    t = load_tables(spark, base)
    return search.search_hits_without_listing(t.search_hist, t.product_hist)


# --- approximate ------------------------------------------------------------------------------


def distinct_listings_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct product codes per region and day."""
    return approx.distinct_listings_approx(load_tables(spark, base).product_hist)


def search_coverage_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct products per day, market, store and search term."""
    return approx.search_coverage_approx(load_tables(spark, base).search_hist)


def rating_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile rating per store and day."""
    return approx.rating_quantiles_approx(load_tables(spark, base).product_hist)


# --- catalogue and schedules ----------------------------------------------------------------


def customers_due(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Customers whose report is due on ``as_of`` (default: the latest listing date)."""
    tables = load_tables(spark, base)
    return catalog.customers_due(tables.customers_reports, _as_of(spark, base, "product_hist", as_of))


def never_due_schedules(spark: SparkSession, base: str) -> DataFrame:
    """Schedule rows that can never make a customer due."""
    return catalog.never_due_schedules(load_tables(spark, base).customers_reports)


def catalog_counts(spark: SparkSession, base: str) -> DataFrame:
    """Catalogued product codes per customer and store."""
    t = load_tables(spark, base)
    return catalog.catalog_counts(t.products, t.online_stores, t.customers)


def discover_regions(spark: SparkSession, base: str) -> DataFrame:
    """Report regions from catalogued customer names."""
    t = load_tables(spark, base)
    return catalog.discover_regions(t.products, t.online_stores, t.customers)


def regions_without_listings(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Discovered regions without listing rows on ``as_of``."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return catalog.regions_without_listings(
        t.products, t.online_stores, t.customers, product_hist, _as_of(spark, base, "product_hist", as_of)
    )


def catalog_vs_observed(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Catalogue counts beside observed listing counts today and yesterday."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return catalog.catalog_vs_observed(
        t.products, t.online_stores, t.customers, product_hist, _as_of(spark, base, "product_hist", as_of)
    )


def due_customer_count_changes(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Listing-count changes of customers whose report is due."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return catalog.due_customer_count_changes(product_hist, t.customers_reports, _as_of(spark, base, "product_hist", as_of))


def catalog_orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows pointing to a missing store or customer."""
    t = load_tables(spark, base)
    return catalog.catalog_orphan_rows(t.products, t.online_stores, t.customers)


def catalog_products_missing_today(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Active catalogue products not observed today."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return catalog.catalog_products_missing_today(t.products, t.online_stores, product_hist, _as_of(spark, base, "product_hist", as_of))


def observed_not_in_catalog(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Listings observed today without a catalogue entry."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return catalog.observed_not_in_catalog(product_hist, t.products, t.online_stores, _as_of(spark, base, "product_hist", as_of))


# --- the daily report -------------------------------------------------------------------------


def run_checks(
    spark: SparkSession, base: str, as_of: DateLike | None = None, regions: Sequence[str] | None = None
) -> DataFrame:
    """All twelve daily checks in one exceptions table."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return report.run_checks(product_hist, t.search_hist, _as_of(spark, base, "product_hist", as_of), regions)


def late_row_effect(spark: SparkSession, base: str, as_of: DateLike | None = None, lateness_days: int = 1) -> DataFrame:
    """Exceptions of ``as_of`` that change once late-captured rows have arrived."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return report.late_row_effect(product_hist, t.search_hist, _as_of(spark, base, "product_hist", as_of), lateness_days)


def exceptions_after_repair(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Listing exceptions that are real, that only dirty rows cause, and that dirty rows hide."""
    return repair.exceptions_after_repair(load_tables(spark, base).product_hist, _as_of(spark, base, "product_hist", as_of))


def regional_daily_reports(spark: SparkSession, base: str, as_of: DateLike | None = None, out: str | None = None) -> DataFrame:
    """Run the whole daily job and write one readable report for each region of the catalogue."""
    t = load_tables(spark, base)
    inputs = (t.product_hist, t.search_hist, t.products, t.online_stores, t.customers)
    out = out or _output(spark, "regional_daily_reports", base)
    return recipients.regional_daily_reports(*inputs, _as_of(spark, base, "product_hist", as_of), out)


def due_customer_reports(spark: SparkSession, base: str, as_of: DateLike | None = None, out: str | None = None) -> DataFrame:
    """Write the exceptions of the last day or week for each customer whose report is due."""
    t = load_tables(spark, base)
    out = out or _output(spark, "due_customer_reports", base)
    return recipients.due_customer_reports(
        t.product_hist, t.search_hist, t.customers_reports, _as_of(spark, base, "product_hist", as_of), out
    )


def exceptions_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Exceptions per report date, region and check over the whole history."""
    t = load_tables(spark, base)
    return report.exceptions_by_day(t.product_hist, t.search_hist)


def regions_with_exceptions(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Regions where at least one check fired."""
    t = load_tables(spark, base)
    product_hist = t.product_hist
    return report.regions_with_exceptions(product_hist, t.search_hist, _as_of(spark, base, "product_hist", as_of))


def daily_quality_report(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    regions: Sequence[str] | str | None = None,
    out: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run and write the daily report; return its status rows.

    With ``resume`` a report under ``out`` that was finished earlier is not made again.

    ``regions`` is a list, ``None`` for every region with listing or search
    rows on the date or the day before, or ``"catalog"`` for the regions
    discovered from the catalogued customers' names (``discover_regions``).
    """
    t = load_tables(spark, base)
    product_hist = t.product_hist
    if regions == "catalog":
        # One row per region code: a short list, brought to the driver to scope the report.
        found = catalog.discover_regions(t.products, t.online_stores, t.customers).collect()
        regions = sorted(r.region for r in found)
    out = out or _output(spark, "daily_quality_report", base, uuid.uuid4().hex)
    return report.daily_quality_report(product_hist, t.search_hist, _as_of(spark, base, "product_hist", as_of), out, regions, resume)


def daily_quality_backfill(
    spark: SparkSession,
    base: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    regions: Sequence[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run the daily report for every date of a range (default: the whole history).

    Pass ``out`` to make the backfill resumable: a rerun with the same
    ``out`` skips the dates already finished there. Without it the run
    writes to a new folder in the warehouse.
    """
    t = load_tables(spark, base)
    product_hist = t.product_hist
    if start is None or end is None:
        bounds = product_hist.agg(F.min("report_date"), F.max("report_date")).first()
        start = start or bounds[0]
        end = end or bounds[1]
    out = out or _output(spark, "daily_quality_backfill", base, uuid.uuid4().hex)
    return report.daily_quality_backfill(product_hist, t.search_hist, start, end, out, regions)


# --- tables, ingest and export ------------------------------------------------------------------


def daily_listing_rollup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the daily listing rollup, write it partitioned by report date, and read it back."""
    return refresh.write_rollup(load_tables(spark, base).product_hist, out or _output(spark, "daily_listing_rollup", base))


def rollup_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add the loads that the kept rollup under ``out`` lacks, redoing only their report dates; return the log.

    Without ``out`` the rollup is built load by load in a new folder.
    """
    out = out or _output(spark, "rollup_refresh", base, uuid.uuid4().hex)
    return refresh.refresh_rollup(load_tables(spark, base).product_hist, out)


def clean_listing_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write a repaired listing history, and apart from it the rows without keys; return the repaired rows."""
    return repair.clean_listing_history(load_tables(spark, base).product_hist, out or _output(spark, "clean_listing_history", base))


def listing_periods(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the periods in which each repaired listing stayed the same."""
    listed = repair.repaired_listings(load_tables(spark, base).product_hist)
    return listings.write_listing_periods(listed, out or _output(spark, "listing_periods", base))


def ingest_product_hist(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the listing snapshot file(s) under ``base`` into a date-partitioned history table."""
    src = table_path(base, "product_hist")
    return ingest.ingest_product_hist(spark, [src], target or _output(spark, "product_hist", src))


def ingest_search_hist(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the search snapshot file(s) under ``base`` into a date-partitioned history table."""
    src = table_path(base, "search_hist")
    return ingest.ingest_search_hist(spark, [src], target or _output(spark, "search_hist", src))


def export_history(
    spark: SparkSession,
    base: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    out: str | None = None,
) -> DataFrame:
    """Per-customer gzip CSV extract of the search history (default: the whole history)."""
    t = load_tables(spark, base)
    search_hist = t.search_hist
    if start is None or end is None:
        bounds = search_hist.agg(F.min("report_date"), F.max("report_date")).first()
        start = start or bounds[0]
        end = end or bounds[1]
    out = out or _output(spark, "export_history", base)
    return export.export_history(search_hist, t.customers, start, end, out)


# --- learned baselines ---------------------------------------------------------------------------


def listing_anomaly_model(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    """Score each store's day-over-day movements against its learned normal movement."""
    product_hist = load_tables(spark, base).product_hist
    return models.listing_anomaly_model(product_hist, _as_of(spark, base, "product_hist", as_of))


def listing_count_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One-day-ahead listing-count forecasts per store and customer over the whole history."""
    return models.listing_count_forecast(load_tables(spark, base).product_hist)
