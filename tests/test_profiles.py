"""Load profiles and reports on hand-written rows: nulls, repeated rows, spellings and a month's end."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from daywatch import jobs
from daywatch.plans import checks, profiling, report
from daywatch.sources import ingest

from .builders import TODAY, YDAY, listing, listing_frame, listings, search, search_frame
from .compare import spark_rows
from .conftest import data_dir


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stores_without_todays_load(spark):
    rows = [listing(online_store=store, report_date=YDAY) for store in ("Gone", "Gone", "Stays", None)]
    rows += [listing(online_store=store) for store in ("Stays", "New")]
    assert rows_of(profiling.missing_store_loads(listing_frame(spark, rows), TODAY)) == [("UK", "Gone", 2)]


def test_gaps_between_loads(spark):
    rows = [listing(report_date=dt.date(2024, 2, 27)), listing(), listing(online_store="Once")]
    missing = [("UK", "Shop UK", dt.date(2024, 2, 28)), ("UK", "Shop UK", dt.date(2024, 2, 29))]
    assert rows_of(profiling.load_gaps(listing_frame(spark, rows))) == missing


def test_repeated_listings(spark):
    rows = [listing(), listing(), listing(), listing(trusted_rpc="P3"), listing(trusted_rpc=None), listing(trusted_rpc=None)]
    # The same text in neighbouring columns is not the same row.
    rows += [listing(trusted_rpc="P2", brand_owner="X", brand=None), listing(trusted_rpc="P2", brand_owner=None, brand="X")]
    got = rows_of(profiling.duplicate_listing_rows(listing_frame(spark, rows)))
    assert got == [(TODAY, "Shop UK", "P1", 3, 2), (TODAY, "Shop UK", "P2", 2, 0)]


def test_more_listings_are_compared_in_more_tasks(spark):
    # A made-up history of 300,000 listings, each loaded twice.
    codes = spark.range(600_000).select((F.col("id") % 300_000).cast("string").alias("trusted_rpc"))
    rows = listing_frame(spark, [listing()]).drop("trusted_rpc").crossJoin(codes)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        found = profiling.duplicate_listing_rows(rows).groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)), F.sum("n_rows"), F.sum("n_identical"))
        per_task = [tuple(r)[1:] for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(per_task) > 1
    assert [sum(n) for n in zip(*per_task)] == [300_000, 600_000, 300_000]


def test_rows_without_keys(spark):
    rows = [listing(), listing(region=None, trusted_rpc=None), listing(availability=None), listing(trusted_rpc=None)]
    assert rows_of(profiling.null_key_listings(listing_frame(spark, rows))) == [(TODAY, 4, 1, 0, 0, 0, 2, 1)]


def test_spellings_of_availability(spark):
    rows = [listing(availability=state) for state in ("void", "void", "Void ", None)]
    got = {(r.availability, r.canonical, r.n_rows) for r in profiling.availability_value_profile(listing_frame(spark, rows)).collect()}
    assert got == {("void", "void", 2), ("Void ", "void", 1), (None, None, 1)}


def test_rows_captured_late(spark):
    times = [dt.datetime(2024, 3, day, 12) for day in (1, 2, 4)]
    rows = [listing(captured_at=t) for t in times] + [listing(online_store="In time")]
    assert rows_of(profiling.late_snapshot_rows(listing_frame(spark, rows))) == [(TODAY, "UK", "Shop UK", 2, 3, 3)]


def test_share_of_each_customer(spark):
    rows = [listing(), listing(), listing(online_store="Other"), listing(customers_id=2)]
    got = rows_of(profiling.hot_customer_store_load(listing_frame(spark, rows)))
    assert got == [(TODAY, 1, 3, 0.75, 2), (TODAY, 2, 1, 0.25, 1)]


def test_customers_under_several_owners(spark):
    owners = [(1, "A"), (1, "a"), (1, "a"), (2, "B"), (2, "B"), (3, "C"), (3, None)]
    rows = [listing(customers_id=customer, brand_owner=owner) for customer, owner in owners]
    assert rows_of(profiling.owner_customer_conflicts(listing_frame(spark, rows))) == [(TODAY, 1, 2, "A", "a")]


def test_spellings_of_search_terms(spark):
    rows = [search(search_term=term) for term in ("Shampoo", "shampoo ", "shampoo", "shampoo", "soap", None)]
    assert rows_of(profiling.search_term_variants(search_frame(spark, rows))) == [("UK", "shampoo", 3, 4)]


def test_week_over_week_compares_the_same_weekday(spark):
    week_ago = dt.date(2024, 2, 23)
    rows = listings(30) + listings(11, report_date=week_ago) + listings(30, report_date=YDAY)
    rows += listings(30, online_store="Calm") + listings(30, online_store="Calm", report_date=week_ago)
    got = rows_of(checks.week_over_week_listing_change(listing_frame(spark, rows), TODAY))
    assert got == [("UK", "Shop UK", 30, 11)]


def test_late_rows_add_and_remove_exceptions(spark):
    late = dt.datetime(2024, 3, 10, 12)
    rows = listings(5, availability="void", report_date=YDAY) + listings(5, availability="void")
    rows += listings(40, "L", availability="void", captured_at=late)
    rows += listings(30, online_store="Slow", report_date=YDAY) + listings(30, online_store="Slow", captured_at=late)
    history, searches = listing_frame(spark, rows), search_frame(spark, [search()])
    got = rows_of(report.late_row_effect(history, searches, TODAY))
    early = set(rows_of(report.run_checks(history.where("captured_at < '2024-03-03'"), searches, TODAY)))
    final = set(rows_of(report.run_checks(history, searches, TODAY)))
    expected = [("removed", *r) for r in early - final] + [("added", *r) for r in final - early]
    assert got == sorted(expected, key=repr)
    found = {(change, check, store) for change, _, _, check, store, *_ in got}
    assert {("added", "void_spike_by_store", "Shop UK"), ("removed", "product_count_change", "Slow")} <= found


def test_every_file_of_a_folder_is_checked(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"snapshots {uuid.uuid4().hex[:8]}")
    good = listing_frame(spark, [listing()]).coalesce(1)
    good.write.parquet(folder)
    assert ingest.read_snapshots(spark, [folder], "product_hist").count() == 1
    good.drop("availability").write.mode("append").parquet(folder)
    with pytest.raises(ingest.SchemaMismatch, match="columns"):
        ingest.read_snapshots(spark, [folder], "product_hist")


def test_latest_date_of_a_table_stored_by_date(spark, scratch_dir):
    base = os.path.join(scratch_dir, f"by-date-{uuid.uuid4().hex[:8]}")
    path = os.path.join(base, "product_hist.parquet")
    ingest.write_history(listing_frame(spark, [listing(), listing(report_date=YDAY)]), path)
    os.makedirs(os.path.join(path, "report_date=2024-03-05"))  # a date without rows
    assert jobs.latest_date(spark, base, "product_hist") == TODAY
    assert jobs.product_count_change(spark, base, TODAY).count() == 0


def test_jobs_read_catalog_tables(spark):
    database = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    tables = jobs.load_tables(spark, data_dir("odd"))
    for name in ("product_hist", "search_hist"):
        getattr(tables, name).write.saveAsTable(f"{database}.{name}")
    status = jobs.daily_quality_report(spark, f"catalog:{database}")
    assert spark_rows(status) == spark_rows(jobs.daily_quality_report(spark, data_dir("odd")))
