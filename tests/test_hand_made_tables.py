"""Listing, catalogue and history queries on a few hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from daywatch.plans import catalog, checks, history, listings, report
from daywatch.sources.schemas import SCHEMAS

from .builders import TODAY, YDAY, listing, listing_frame, search, search_frame

UK = "Shop UK"
US = "Shop US"


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def row(code, day=TODAY, state="in stock", **other) -> tuple:
    made = list(listing(trusted_rpc=code, report_date=day, **other))
    made[7] = state
    return tuple(made)


@pytest.fixture(scope="module")
def listed(spark):
    us = {"region": "US", "online_store": US, "customers_id": 3}
    rows = [
        row("A", YDAY), row("A", state="void"),
        row("B", YDAY), row("B", YDAY, "void"), row("B", state=None),
        row("C", customers_id=5), row("C", customers_id=2),
        row("D", YDAY, customers_id=None),
        row("E", region=None), row(None), row("F", state="Void", **us),
        row("Z", TODAY - dt.timedelta(days=7), online_store="Old"), row("Z", TODAY - dt.timedelta(days=8), online_store="Old"),
    ]
    return listing_frame(spark, rows).cache()


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([(1, UK), (2, US)], SCHEMAS["online_stores"])


@pytest.fixture(scope="module")
def customers(spark):
    names = [(1, "One UK"), (2, "Two US"), (3, None), (5, "Five Global"), (6, "Six kr")]
    return spark.createDataFrame(names, SCHEMAS["customers"])


@pytest.fixture(scope="module")
def products(spark):
    rows = [
        (1, 1, "A", 1), (1, 1, "A", 1), (1, 1, "G", 0), (1, 1, None, None), (2, 2, "F", 0), (2, 1, "C", 1), (3, 2, "F", 1),
        (5, 1, "H", None), (6, 1, "K", 1), (9, 1, "X", 1), (1, 7, "X", 1), (9, 7, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["products"])


@pytest.fixture(scope="module")
def schedules(spark):
    # 1 March 2024 is a Friday.
    rows = [(1, "daily", None), (2, "Weekly", "Friday"), (2, "Weekly", "Friday"), (3, "weekly", "fri"), (4, "monthly", None), (5, "weekly", "Friday")]
    return spark.createDataFrame(rows, SCHEMAS["customers_reports"])


def test_listings_that_come_go_and_change(listed):
    assert found(listings.new_listings_today(listed, TODAY)) == {("UK", UK, "C", 2), ("US", US, "F", 3)}
    assert found(listings.delisted_today(listed, TODAY)) == {("UK", UK, "D", None)}
    assert found(listings.availability_transitions(listed, TODAY)) == {("UK", UK, "in stock", "void", 1), ("UK", UK, "void", None, 1)}


def test_store_counts(listed):
    assert found(checks.compare_days_by_store(listed, TODAY)) == {("UK", UK, 4, 4, 0, 0, 0.0, 1.0), ("US", US, 1, 0, 1, 1, None, None)}
    week_ago = TODAY - dt.timedelta(days=7)
    assert found(listings.listing_trend(listed, TODAY)) == {
        (week_ago, "2024-02-23", "UK", "Old", 1), (YDAY, "2024-02-29", "UK", UK, 4),
        (TODAY, "TDAY", "UK", UK, 4), (TODAY, "TDAY", None, UK, 1), (TODAY, "TDAY", "US", US, 1),
    }
    assert found(listings.top_void_rate_stores(listed, TODAY)) == {(1, "UK", UK, 1, 4, 0.25), (2, "US", US, 0, 1, 0.0)}


def test_catalogue(products, stores, customers):
    assert found(catalog.catalog_counts(products, stores, customers)) == {
        ("UK", 1, 1, UK, "One UK", 3, "CPC"), ("US", 2, 2, US, "Two US", 1, "NOT IN CPC"), ("US", 2, 1, UK, "Two US", 1, "CPC"),
        (None, 3, 2, US, None, 1, "CPC"), ("al", 5, 1, UK, "Five Global", 1, "NOT IN CPC"), ("kr", 6, 1, UK, "Six kr", 1, "CPC"),
    }
    assert found(catalog.catalog_orphan_rows(products, stores, customers)) == {(9, 1, "customer", 1), (1, 7, "store", 1), (9, 7, "both", 1)}


def test_catalogue_against_listings(products, stores, customers, listed):
    assert found(catalog.catalog_vs_observed(products, stores, customers, listed, TODAY)) == {
        ("UK", UK, 1, 3, 0, 2, 3), ("UK", UK, 2, 0, 0, 1, 0), ("UK", UK, 5, 0, 0, 1, 0), ("US", US, 3, 0, 0, 1, 0),
        ("US", US, 2, 0, 1, 0, 0), ("US", UK, 2, 1, 0, 0, 0), ("al", UK, 5, 0, 1, 0, 0), ("kr", UK, 6, 1, 0, 0, 0),
    }
    assert found(catalog.catalog_products_missing_today(products, stores, listed, TODAY)) == {(9, UK, "X"), (6, UK, "K")}
    assert found(catalog.observed_not_in_catalog(listed, products, stores, TODAY)) == {(1, UK, "B", 1), (1, UK, "E", 1), (5, UK, "C", 1)}
    assert found(catalog.regions_without_listings(products, stores, customers, listed, TODAY)) == {("kr",)}


def test_schedules(schedules, listed):
    assert found(catalog.never_due_schedules(schedules)) == {(2, "Weekly", "Friday", 2), (3, "weekly", "fri", 1), (4, "monthly", None, 1)}
    assert found(catalog.due_customer_count_changes(listed, schedules, TODAY)) == {("UK", UK, 1, 2, 3, -1), ("UK", UK, 5, 1, 0, 1)}


def test_regions_with_exceptions(spark, listed):
    assert found(report.regions_with_exceptions(listed, search_frame(spark, []), TODAY)) == {("UK",), ("US",)}
    only = listed.where("trusted_rpc = 'F' or report_date < '2024-02-29'")
    assert found(report.regions_with_exceptions(only, search_frame(spark, []), TODAY)) == {("US",)}


def test_score_drops_over_the_history(spark):
    first = YDAY - dt.timedelta(days=1)
    scores = [(1, first, 500), (1, YDAY, 441), (1, YDAY, 440), (1, YDAY, None), (1, TODAY, 400), (2, first, 90)]
    rows = search_frame(spark, [search(customers_id=c, report_date=day, score=score) for c, day, score in scores])
    assert found(history.search_score_drop_history(rows)) == {
        (YDAY, "UK", UK, "Owner UK", 1, 441.0, 500.0),  # 440.5 is rounded up
        (YDAY, "UK", UK, "Owner UK", 2, 0.0, 90.0),
    }


def test_an_area_fires_while_its_region_is_flat(spark):
    counts = {("North", YDAY): 20, ("North", TODAY): 5, ("South", YDAY): 5, ("South", TODAY): 20, ("East", YDAY): 12, ("East", TODAY): 11}
    rows = [
        (day, "UK", area, UK, 1, "Owner", f"P{i}", "in stock", dt.datetime.combine(day, dt.time(9)))
        for (area, day), n in counts.items()
        for i in range(n)
    ]
    rows.append((TODAY, "UK", None, UK, 1, "Owner", "P", "in stock", dt.datetime(2024, 3, 1)))
    geo = spark.createDataFrame(rows, SCHEMAS["geo_hist"])
    assert found(checks.geo_availability_change(geo, TODAY)) == {("UK", "North", "in stock", 5, 20), ("UK", "South", "in stock", 20, 5)}
