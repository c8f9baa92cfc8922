"""Structural cases: empty inputs, missing days, null keys, averaging traps and laws between queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daywatch import jobs
from daywatch.operators.compare import DateSpan
from daywatch.plans import catalog, checks, history, report

from .builders import TODAY, YDAY, listing, listing_frame, listings, search_frame
from .compare import spark_rows
from .conftest import data_dir

LISTING_CHECKS = [c for c, on_search in report.CHECK_ORDER if not on_search]


def test_empty_history_gives_empty_results_with_full_schema(spark):
    empty = listing_frame(spark, [])
    for name in LISTING_CHECKS:
        full = getattr(checks, name)(listing_frame(spark, [listing()]), TODAY)
        out = getattr(checks, name)(empty, TODAY)
        assert out.count() == 0
        assert out.schema == full.schema, name


def test_report_for_a_region_without_data_is_quiet(spark, scratch_dir):
    empty_l, empty_s = listing_frame(spark, []), search_frame(spark, [])
    status = report.daily_quality_report(empty_l, empty_s, TODAY, f"{scratch_dir}/empty", regions=["UK"]).collect()
    assert len(status) == 12
    assert {r.status for r in status} == {report.NO_CHANGE}
    assert sorted(r.section_order for r in status) == list(range(1, 13))


def test_yesterday_is_the_calendar_day_before(spark):
    rows = listings(30, availability="void", report_date=dt.date(2024, 3, 1))
    rows += listings(5, availability="void", report_date=dt.date(2024, 2, 29))
    out = checks.void_spike_by_store(listing_frame(spark, rows), "2024-03-01").collect()
    assert [(r.tday, r.yday) for r in out] == [(30, 5)]


def test_store_mean_versus_per_customer(spark):
    # Owner A: 10 voids yesterday, 40 today; owner B: 10 on both days, one store.
    rows = listings(40, "A", availability="void", brand_owner="A", customers_id=1)
    rows += listings(10, "A", availability="void", brand_owner="A", customers_id=1, report_date=YDAY)
    rows += listings(10, "B", availability="void", brand_owner="B", customers_id=2)
    rows += listings(10, "B", availability="void", brand_owner="B", customers_id=2, report_date=YDAY)
    df = listing_frame(spark, rows)
    assert [(r.tday, r.yday) for r in checks.void_spike_by_store(df, TODAY).collect()] == [(50, 20)]
    assert checks.void_spike_store_mean(df, TODAY).count() == 0
    mean = checks.void_spike_store_mean(listing_frame(spark, rows + listings(30, "C", availability="void",
                                                                             brand_owner="A", customers_id=1)), TODAY)
    assert [(r.tday, r.yday) for r in mean.collect()] == [(40.0, 10.0)]
    per_customer = checks.void_spike_by_customer(df, TODAY).collect()
    assert [(r.brand_owner, r.tday, r.yday) for r in per_customer] == [("A", 40, 10)]


def test_customers_swap_states_while_store_total_is_flat(spark):
    rows = listings(100, "X", customers_id=1, brand_owner="A", availability="void")
    rows += listings(50, "Y", customers_id=2, brand_owner="B", availability="void")
    rows += listings(50, "X", customers_id=1, brand_owner="A", availability="void", report_date=YDAY)
    rows += listings(100, "Y", customers_id=2, brand_owner="B", availability="void", report_date=YDAY)
    df = listing_frame(spark, rows)
    assert checks.availability_shift_by_store(df, TODAY).count() == 0
    assert checks.availability_shift_by_customer(df, TODAY).count() == 2


def test_no_rows_today_compares_with_zero(spark):
    rows = listings(12, report_date=YDAY)
    out = checks.product_count_change(listing_frame(spark, rows), TODAY).collect()
    assert [(r.tday, r.yday, r.nom_diff) for r in out] == [(0, 12, -12)]


def test_all_null_ratings_today_count_as_zero(spark):
    rows = [listing(normalised_ratings=None), listing(normalised_ratings=float("nan"), trusted_rpc="P2")]
    rows += [listing(normalised_ratings=4.0, report_date=YDAY)]
    out = checks.rating_shift(listing_frame(spark, rows), TODAY).collect()
    assert [(r.tday, r.yday) for r in out] == [(0.0, 4.0)]


def test_null_store_dropped_by_comparisons_kept_by_unknowns(spark):
    rows = listings(15, online_store=None, availability="unknown")
    df = listing_frame(spark, rows)
    assert checks.product_count_change(df, TODAY).count() == 0
    out = checks.unknown_availability(df, TODAY).collect()
    assert [(r.online_store, r.rpc_count) for r in out] == [(None, 15)]


def test_null_availability_counted_only_where_state_does_not_matter(spark):
    rows = listings(15, availability=None, number_of_customer_reviews=1, normalised_ratings=1.0,
                    change_on_last_period=-10.0)
    rows += listings(15, availability=None, report_date=YDAY, number_of_customer_reviews=2,
                     normalised_ratings=5.0, change_on_last_period=10.0)
    rows += listings(1, "Q", report_date=YDAY)
    df = listing_frame(spark, rows)
    assert checks.product_count_change(df, TODAY).count() == 1  # 15 vs 16
    assert checks.review_count_drop(df, TODAY).count() == 1  # 15 vs 30
    for name in ("availability_shift_by_store", "availability_shift_by_customer", "rating_shift", "price_change_drop"):
        assert getattr(checks, name)(df, TODAY).count() == 0, name


def test_unknown_group_with_only_null_codes_shows_zero(spark):
    rows = [listing(availability="unknown", trusted_rpc=None), listing(availability="Unknown", trusted_rpc="P9")]
    out = checks.unknown_availability(listing_frame(spark, rows), TODAY).collect()
    assert [r.rpc_count for r in out] == [0]


def test_identical_days_fire_only_unknowns(spark):
    base = data_dir("odd")
    product_hist = jobs.load_tables(spark, base).product_hist
    day = product_hist.where(F.col("report_date") == F.lit(dt.date(2024, 3, 1)))
    twin = day.union(day.withColumn("report_date", F.lit(dt.date(2024, 3, 2))))
    for name in LISTING_CHECKS:
        n = getattr(checks, name)(twin, dt.date(2024, 3, 2)).count()
        assert (n > 0) == (name == "unknown_availability") or n == 0, name


def test_row_order_and_partitioning_do_not_change_results(spark):
    product_hist = jobs.load_tables(spark, data_dir("odd")).product_hist
    shuffled = product_hist.repartition(13, F.rand(7))
    for name in LISTING_CHECKS:
        a = getattr(checks, name)(product_hist, TODAY)
        b = getattr(checks, name)(shuffled, TODAY)
        assert spark_rows(a) == spark_rows(b), name


def test_all_region_run_equals_union_of_single_region_runs(spark):
    tables = jobs.load_tables(spark, data_dir("odd"))
    everything = report.run_checks(tables.product_hist, tables.search_hist, TODAY, materialize=False)
    regions = [r.region for r in everything.select("region").distinct().collect() if r.region is not None]
    pieces = None
    for region in regions:
        one = report.run_checks(tables.product_hist, tables.search_hist, TODAY, [region], materialize=False)
        pieces = one if pieces is None else pieces.unionByName(one)
    assert spark_rows(everything.where(F.col("region").isNotNull())) == spark_rows(pieces)


@pytest.mark.parametrize(
    "name,daily",
    [
        ("void_spike_history", checks.void_spike_by_store),
        ("product_count_change_history", checks.product_count_change),
        ("review_count_drop_history", checks.review_count_drop),
    ],
)
def test_history_rows_equal_the_daily_check(spark, name, daily):
    product_hist = jobs.load_tables(spark, data_dir("odd")).product_hist
    hist = getattr(history, name)(product_hist)
    for d in (dt.date(2024, 2, 2), dt.date(2024, 2, 24), dt.date(2024, 3, 1)):
        day = hist.where(F.col("report_date") == F.lit(d)).drop("report_date")
        assert spark_rows(day) == spark_rows(daily(product_hist, d)), (name, d)


def test_span_of_checks_equals_single_dates(spark):
    tables = jobs.load_tables(spark, data_dir("odd"))
    span = DateSpan.of("2024-02-28", "2024-03-02")
    many = report.run_checks(tables.product_hist, tables.search_hist, span, materialize=False)
    for d in (dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 2)):
        one = report.run_checks(tables.product_hist, tables.search_hist, d, materialize=False)
        assert spark_rows(many.where(F.col("report_date") == F.lit(d))) == spark_rows(one), d


def test_customer_due_daily_and_weekly_once(spark):
    rows = [(1, "daily", None), (1, "weekly", "Friday"), (2, "weekly", "friday"), (3, "Weekly", "Friday"),
            (4, "weekly", "Friday"), (4, "weekly", "Friday")]
    schedules = spark.createDataFrame(rows, "customer_id bigint, frequency string, day string")
    due = sorted(r.customers_id for r in catalog.customers_due(schedules, "2024-03-01").collect())
    assert due == [1, 4]


def test_discover_regions_junk_is_case_sensitive(spark):
    products = spark.createDataFrame([(1, 1, "a", 1), (2, 1, "b", 1), (3, 1, "c", 0)],
                                     "customer_id bigint, online_store_id bigint, rpc string, active int")
    stores = spark.createDataFrame([(1, "Shop")], "id bigint, name string")
    customers = spark.createDataFrame([(1, "Brand Global"), (2, "BRAND GLOBAL"), (3, "Brand UK")], "id bigint, name string")
    regions = sorted(r.region for r in catalog.discover_regions(products, stores, customers).collect())
    assert regions == ["AL", "UK"]


def test_exceptions_by_day_counts_single_date_runs(spark):
    tables = jobs.load_tables(spark, data_dir("odd"))
    by_day = report.exceptions_by_day(tables.product_hist, tables.search_hist)
    for d in (dt.date(2024, 2, 2), dt.date(2024, 3, 1)):
        one = report.run_checks(tables.product_hist, tables.search_hist, d, materialize=False)
        expected = one.groupBy("report_date", "region", "check_id").agg(F.count(F.lit(1)).alias("n_exceptions"))
        got = by_day.where(F.col("report_date") == F.lit(d))
        assert spark_rows(got) == spark_rows(expected), d
    first = tables.product_hist.agg(F.min("report_date")).first()[0]
    assert by_day.where(F.col("report_date") <= F.lit(first)).count() == 0


def test_null_region_rows_name_the_store_region_only_when_unique(spark):
    from daywatch.plans import profiling

    rows = [
        listing(region="UK", online_store="One"),
        listing(region=None, online_store="One"),
        listing(region=None, online_store="One", trusted_rpc="P2"),
        listing(region="UK", online_store="Two"),
        listing(region="DE", online_store="Two", report_date=YDAY),
        listing(region=None, online_store="Two"),
        listing(region=None, online_store="Lost"),
        listing(region=None, online_store=None),
    ]
    out = {r.online_store: r for r in profiling.null_region_by_store(listing_frame(spark, rows)).collect()}
    assert set(out) == {"One", "Two", "Lost"}
    assert (out["One"].n_rows, out["One"].known_regions, out["One"].inferred_region) == (2, ["UK"], "UK")
    assert (out["Two"].known_regions, out["Two"].inferred_region) == (["DE", "UK"], None)
    assert (out["Lost"].known_regions, out["Lost"].inferred_region) == ([], None)


def test_late_rows_can_remove_an_exception(spark):
    import datetime as _dt

    late = _dt.datetime(2024, 3, 4, 9, 0)  # captured three days after yesterday's date
    rows = listings(60, availability="void") + listings(30, availability="void", report_date=YDAY)
    rows += listings(25, "L", availability="void", report_date=YDAY, captured_at=late)
    df = listing_frame(spark, rows)
    searches = search_frame(spark, [])
    effect = report.late_row_effect(df, searches, TODAY).collect()
    changes = {(r.change, r.check_id) for r in effect}
    assert ("removed", "void_spike_by_store") in changes
    assert all(c in ("removed", "added") for c, _ in changes)
    on_time = listing_frame(spark, listings(60, availability="void") + listings(30, availability="void", report_date=YDAY))
    assert report.late_row_effect(on_time, searches, TODAY).count() == 0
