"""Result tables that a rerun replaces, and the jobs that write them, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from daywatch.operators.rollup import daily_listing_rollup
from daywatch.plans import recipients, refresh, repair, search
from daywatch.plans.report import CHECK_IDS
from daywatch.sources import export
from daywatch.sources.published import PublishedTables

from .builders import TODAY, YDAY, listing, listing_frame, listings, search as hit, search_frame, searches
from .compare import spark_rows


@pytest.fixture
def out(scratch_dir):
    return os.path.join(scratch_dir, uuid.uuid4().hex)


def at(hour: int, day: dt.date = TODAY) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


def test_readers_see_only_published_runs(spark, out):
    rows = spark.range(3)
    tables = PublishedTables(spark, out)
    assert tables.read(rows.schema).count() == 0
    first, second = tables.new_folder(), tables.new_folder()
    rows.write.parquet(tables.full_path(first))
    assert tables.read(rows.schema).count() == 0
    tables.publish({"a": first, "b/1": first}, {"step": 1})
    spark.range(7, 9).write.parquet(tables.full_path(second))
    before = tables.read(rows.schema, "a")
    tables.publish({"b/2": second}, {"other": "é"}, keep_others=True)
    assert dict(tables.latest().notes) == {"step": 1, "other": "é"}
    assert sorted(r.id for r in tables.read(rows.schema, "b").collect()) == [0, 1, 2, 7, 8]
    tables.publish({"b/2": second})
    assert tables.read(rows.schema, "a").count() == 0 and before.count() == 3
    assert sorted(r.id for r in tables.read(rows.schema).collect()) == [7, 8]


def test_a_second_extract_leaves_nothing_of_the_first(spark, out):
    history = search_frame(spark, searches(4, customers_id=1) + searches(3, customers_id=2))
    customers = spark.createDataFrame([(1, "A UK"), (2, "B UK")], "id bigint, name string")
    assert export.export_history(history, customers, TODAY, TODAY, out).count() == 7
    assert {r.customers_id for r in export.export_history(history, customers.where("id = 1"), TODAY, TODAY, out).collect()} == {1}
    assert export.export_history(history, customers, YDAY, YDAY, out).count() == 0


def test_a_second_rollup_leaves_no_date_of_the_first(spark, out):
    history = listing_frame(spark, listings(2) + listings(2, report_date=YDAY))
    assert refresh.write_rollup(history, out).count() == 2
    assert [r.report_date for r in refresh.write_rollup(history.where("report_date = '2024-03-01'"), out).collect()] == [TODAY]


# --- the repaired history ---


def repaired(spark, rows, out):
    return repair.clean_listing_history(listing_frame(spark, rows), out)


def test_every_column_takes_its_latest_usable_value(spark, out):
    rows = [
        listing(captured_at=at(1), brand="Old", number_of_customer_reviews=5, normalised_ratings=4.0, availability=" VOID　"),
        listing(captured_at=at(2), brand="New", number_of_customer_reviews=None, normalised_ratings=float("nan"), availability=None),
        listing(captured_at=at(2), brand="Newer", region=None, brand_owner=None, change_on_last_period=-1.0),
    ]
    rows[2] = (*rows[2][:7], None, *rows[2][8:])
    (got,) = repaired(spark, rows + rows, out).collect()
    assert (got.brand, got.number_of_customer_reviews, got.normalised_ratings, got.availability) == ("Newer", 5, 4.0, "void")
    assert (got.region, got.brand_owner, got.change_on_last_period, got.captured_at) == ("UK", "Owner UK", -1.0, at(2))


def test_regions_come_from_the_store_if_it_has_only_one(spark, out):
    rows = [
        listing(region=None, online_store="One"),
        listing(region="DE", online_store="One", trusted_rpc=None, report_date=YDAY),  # set aside, but it knows the region
        listing(region=None, online_store="Two"),
        listing(region="DE", online_store="Two", trusted_rpc="X"),
        listing(region="FR", online_store="Two", trusted_rpc="Y"),
        listing(region=None, online_store="None"),
    ]
    got = {(r.online_store, r.trusted_rpc): r.region for r in repaired(spark, rows, out).collect()}
    assert got == {("One", "P1"): "DE", ("Two", "P1"): None, ("Two", "X"): "DE", ("Two", "Y"): "FR", ("None", "P1"): None}


def test_rows_without_keys_are_set_aside_and_replaced_together(spark, out):
    rows = [listing(), listing(customers_id=None, availability="Void "), listing(online_store=None), listing(online_store=None)]
    first = repaired(spark, rows, out)
    tables = PublishedTables(spark, out)
    aside = tables.read(first.schema, "quarantine")
    assert first.count() == 1 and spark_rows(aside) == spark_rows(listing_frame(spark, rows[1:]))
    assert repaired(spark, listings(2, report_date=YDAY), out).count() == 2
    assert tables.read(first.schema, "quarantine").count() == 0


def test_double_loads_cause_and_hide_exceptions(spark):
    double = listings(3, online_store="Double UK", report_date=YDAY) + 2 * listings(3, online_store="Double UK")
    hidden = 2 * listings(2, online_store="Hidden UK", report_date=YDAY) + listings(4, online_store="Hidden UK")
    real = listings(1, online_store="Real UK")
    got = repair.exceptions_after_repair(listing_frame(spark, double + hidden + real), TODAY)
    found = {r.online_store: (r.finding, r.raw_tday, r.raw_yday, r.clean_tday, r.clean_yday) for r in got.where("check_id = 'product_count_change'").collect()}
    assert found == {
        "Double UK": ("false", 6.0, 3.0, None, None),
        "Hidden UK": ("hidden", None, None, 4.0, 2.0),
        "Real UK": ("real", 1.0, 0.0, 1.0, 0.0),
    }


# --- search against listings ---


def test_shares_count_each_product_once(spark):
    rows = [
        hit(trusted_rpc="A"), hit(trusted_rpc="A", search_term=" SHAMPOO "), hit(trusted_rpc="B"), hit(trusted_rpc="B", customers_id=2),
        hit(trusted_rpc="C", customers_id=None), hit(trusted_rpc=None), hit(trusted_rpc="D", customers_id=3, search_term="dry  Shampoo"),
    ]
    got = {(r.term, r.customers_id): (r.n_products, r.n_total, r.share) for r in search.share_of_search(search_frame(spark, rows + rows)).collect()}
    assert got == {("shampoo", 1): (2, 3, 2 / 3), ("shampoo", 2): (1, 3, 1 / 3), ("dry shampoo", 3): (1, 1, 1.0)}


def test_hits_are_missing_or_void(spark):
    states = {"void": ["void", None], "mixed": ["void", "Void"], "unknown": [None], "listed": ["in stock"]}
    history = listing_frame(spark, [(*listing(trusted_rpc=code)[:7], s, *listing()[8:]) for code, all_ in states.items() for s in all_])
    found = [hit(trusted_rpc=c, score=s, search_term=t) for c in [*states, "gone", None] for s, t in [(3, "a"), (None, "A"), (9, None)]]
    got = search.search_hits_without_listing(search_frame(spark, found + found), history.union(history))
    assert {tuple(r)[2:] for r in got.collect()} == {("void", "void", 2, 9), ("gone", "missing", 2, 9)}


# --- reports for their readers ---


def test_each_region_has_all_sections(spark, out):
    history = listing_frame(spark, listings(2, online_store='Shop "UK", new ') + listings(1, region="US"))
    stores = spark.createDataFrame([(1, "Shop")], "id bigint, name string")
    customers = spark.createDataFrame([(1, "Owner UK"), (2, "Owner kr"), (3, "Big Global")], "id bigint, name string")
    products = spark.createDataFrame([(i, 1, "P", 1) for i in (1, 2, 3)], "customer_id bigint, online_store_id bigint, rpc string, active int")
    nothing = search_frame(spark, [])
    args = (nothing, products, stores, customers)
    recipients.regional_daily_reports(history, *args, YDAY, out)
    got = recipients.regional_daily_reports(history, *args, TODAY, out).collect()
    assert {(r.region, r.check_id) for r in got} == {(region, c) for region in ("UK", "kr") for c in CHECK_IDS}
    fired = [r for r in got if r.status == "EXCEPTIONS"]
    assert [(r.region, r.check_id, r.online_store, r.tday, r.yday) for r in fired] == [("UK", "product_count_change", 'Shop "UK", new ', 2.0, 0.0)]
    quiet = recipients.regional_daily_reports(history.limit(0), *args, TODAY, out)
    assert quiet.count() == 24 and {r.status for r in quiet.collect()} == {"NO CHANGE TODAY"}
    assert recipients.read_reports(spark, out, quiet.schema).count() == 48


def test_customers_get_the_days_since_their_last_report(spark, out):
    # Friday, 1 March 2024: customer 1 has a daily report, 2 a weekly one, 3 both, 4 none today, 5 no exceptions.
    plans = [(1, "daily", None), (1, "daily", None), (2, "weekly", "Friday"), (3, "weekly", "Friday"), (3, "daily", None), (4, "weekly", "Monday"), (5, "daily", None)]
    plans = spark.createDataFrame(plans, "customer_id bigint, frequency string, day string")
    days = [TODAY - dt.timedelta(days=n) for n in (0, 6, 7)]
    rows = [row for c in (1, 2, 3, 4, None) for n, day in enumerate(days) for row in listings(n + 1, customers_id=c, report_date=day, online_store=f"Shop {c}")]
    got = recipients.due_customer_reports(listing_frame(spark, rows), search_frame(spark, []), plans, TODAY, out).collect()
    counts = {(r.customers_id, r.report_date, r.tday, r.yday) for r in got if r.check_id == "product_count_change"}
    week = {(day, t, y) for day, t, y in [(TODAY, 1.0, 0.0), (days[1], 2.0, 3.0), (days[1] + dt.timedelta(days=1), 0.0, 2.0)]}
    assert counts == {(1, TODAY, 1.0, 0.0)} | {(c, *row) for c in (2, 3) for row in week}
    assert [tuple(r) for r in got if r.customers_id == 5] == [(5, "NO CHANGE TODAY", *[None] * 10)]
    assert {r.customers_id for r in got} == {1, 2, 3, 5}


# --- the rollup, load by load ---


def test_a_stopped_refresh_goes_on_where_it_was(spark, out, monkeypatch):
    late = listings(2, prefix="L", report_date=YDAY, captured_at=at(3), customers_id=2)
    history = listing_frame(spark, listings(3, report_date=YDAY) + late + listings(1, captured_at=at(4)))
    add, seen = refresh.add_load, []

    def stop_at_second(rows, load_date, tables):
        seen.append(load_date)
        if len(seen) == 2:
            raise RuntimeError("stopped")
        add(rows, load_date, tables)

    monkeypatch.setattr(refresh, "add_load", stop_at_second)
    with pytest.raises(RuntimeError):
        refresh.refresh_rollup(history, out)
    assert refresh.read_rollup(spark, out).count() == 1
    log = {tuple(r) for r in refresh.refresh_rollup(history, out).collect()}
    assert seen == [YDAY, TODAY, TODAY]
    assert log == {(YDAY, YDAY, 3, 3, 1, 1), (TODAY, YDAY, 2, 5, 1, 2), (TODAY, TODAY, 1, 1, 1, 1)}
    assert spark_rows(refresh.read_rollup(spark, out)) == spark_rows(daily_listing_rollup(history))
    refresh.refresh_rollup(history, out)
    assert len(seen) == 3
