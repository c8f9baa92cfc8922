"""Written tables: report reruns, resumable backfill, snapshot ingest and CSV export."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from daywatch import jobs
from daywatch.plans import report
from daywatch.sources import export, ingest
from daywatch.sources.published import PublishedTables
from daywatch.sources.schemas import SCHEMAS

from .builders import TODAY, YDAY, listing_frame, listings, search, search_frame
from .compare import spark_rows
from .conftest import data_dir


def _fresh(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex[:8]}")


def test_rerun_replaces_the_date_and_region_scope(spark, scratch_dir):
    out = _fresh(scratch_dir, "report")
    spiky = listings(40, availability="void") + listings(5, availability="void", report_date=YDAY)
    searches = search_frame(spark, [search()])
    report.daily_quality_report(listing_frame(spark, spiky), searches, TODAY, out)
    first = report.read_exceptions(spark, out).where(F.col("check_id") == "void_spike_by_store").count()
    assert first == 1
    calm = listings(5, availability="void") + listings(5, availability="void", report_date=YDAY)
    status = report.daily_quality_report(listing_frame(spark, calm), searches, TODAY, out).collect()
    assert report.read_exceptions(spark, out).where(F.col("check_id") == "void_spike_by_store").count() == 0
    assert {r.status for r in status if r.check_id == "void_spike_by_store"} == {report.NO_CHANGE}


def test_report_status_counts_match_exceptions(spark, scratch_dir):
    out = _fresh(scratch_dir, "report")
    tables = jobs.load_tables(spark, data_dir("odd"))
    status = report.daily_quality_report(tables.product_hist, tables.search_hist, TODAY, out)
    exceptions = report.run_checks(tables.product_hist, tables.search_hist, TODAY, materialize=False)
    counts = {(r.region, r.check_id): r["count"] for r in exceptions.groupBy("region", "check_id").count().collect()}
    for r in status.collect():
        assert r.n_exceptions == counts.get((r.region, r.check_id), 0)
        assert r.status == (report.NO_CHANGE if r.n_exceptions == 0 else report.EXCEPTIONS)
    regions = {r.region for r in status.collect()}
    assert len(status.collect()) == 12 * len(regions)
    assert spark_rows(report.read_exceptions(spark, out)) == spark_rows(exceptions)


def test_backfill_resumes_and_equals_single_date_runs(spark, scratch_dir):
    out = _fresh(scratch_dir, "backfill")
    tables = jobs.load_tables(spark, data_dir("sf0.001"))
    start, end = dt.date(2024, 2, 26), dt.date(2024, 3, 2)
    # A first, interrupted run that finished only part of the range.
    report.daily_quality_backfill(tables.product_hist, tables.search_hist, start, dt.date(2024, 2, 27), out)
    assert report.finished_dates(spark, out) == {dt.date(2024, 2, 26), dt.date(2024, 2, 27)}
    result = report.daily_quality_backfill(tables.product_hist, tables.search_hist, start, end, out, chunk_days=3)
    assert report.finished_dates(spark, out) == {start + dt.timedelta(days=i) for i in range(6)}
    expected = None
    for i in range(6):
        one = report.run_checks(tables.product_hist, tables.search_hist, start + dt.timedelta(days=i), materialize=False)
        expected = one if expected is None else expected.unionByName(one)
    assert spark_rows(result) == spark_rows(expected)


def test_backfill_skips_finished_dates(spark, scratch_dir):
    out = _fresh(scratch_dir, "backfill")
    tables = jobs.load_tables(spark, data_dir("sf0.001"))
    day = dt.date(2024, 3, 1)
    first = report.daily_quality_backfill(tables.product_hist, tables.search_hist, day, day, out)
    # With the history emptied, a resumed run must not recompute the finished date.
    empty = tables.product_hist.where(F.lit(False))
    again = report.daily_quality_backfill(empty, tables.search_hist.where(F.lit(False)), day, day, out)
    assert spark_rows(first) == spark_rows(again)


def test_ingest_is_idempotent_and_replaces_only_loaded_dates(spark, scratch_dir):
    src = os.path.join(data_dir("odd"), "product_hist.parquet")
    target = _fresh(scratch_dir, "product_hist")
    once = spark_rows(ingest.ingest_product_hist(spark, [src], target))
    twice = spark_rows(ingest.ingest_product_hist(spark, [src], target))
    assert once == twice
    raw = spark.read.parquet(src)
    nan = raw.where(F.isnan("normalised_ratings")).count()
    assert nan > 0
    loaded = ingest.read_history(spark, target, "product_hist")
    assert loaded.where(F.isnan("normalised_ratings")).count() == 0
    assert loaded.count() == raw.count()
    # Reload one date from a smaller snapshot: only that date changes.
    one_day = os.path.join(_fresh(scratch_dir, "snapshot"), "day.parquet")
    raw.where(F.col("report_date") == F.lit(TODAY)).limit(3).write.parquet(one_day)
    reloaded = ingest.ingest_product_hist(spark, [one_day], target)
    assert reloaded.where(F.col("report_date") == F.lit(TODAY)).count() == 3
    assert reloaded.where(F.col("report_date") != F.lit(TODAY)).count() == raw.where(
        F.col("report_date") != F.lit(TODAY)
    ).count()


def test_ingest_rejects_files_with_other_columns_or_types(spark, scratch_dir):
    src = os.path.join(data_dir("odd"), "search_hist.parquet")
    bad = os.path.join(_fresh(scratch_dir, "bad"), "search.parquet")
    spark.read.parquet(src).withColumn("score", F.col("score").cast("string")).write.parquet(bad)
    target = _fresh(scratch_dir, "search_hist")
    with pytest.raises(ingest.SchemaMismatch, match="score"):
        ingest.ingest_search_hist(spark, [src, bad], target)
    assert not os.path.exists(target)


def test_export_round_trip_keeps_every_character(spark, scratch_dir):
    # Made-up search rows with awkward text: quotes, commas, trailing blanks, Hangul, a line break.
    rows = [
        search(search_term='razor "pro", 3 pack ', customers_id=1, score=5),
        search(search_term=" 치약\n2 pack", customers_id=1, score=None),
        search(search_term="shampoo", customers_id=2, score=7),
        search(search_term="shampoo", customers_id=2, score=7),
        search(search_term="gone", customers_id=3, score=1),
        search(search_term="old", customers_id=1, report_date=dt.date(2024, 1, 1)),
    ]
    hist = search_frame(spark, rows)
    customers = spark.createDataFrame([(1, "A UK"), (2, "B UK")], "id bigint, name string")
    out = _fresh(scratch_dir, "export")
    got = export.export_history(hist, customers, TODAY, TODAY, out)
    expected = hist.where((F.col("report_date") == F.lit(TODAY)) & F.col("customers_id").isin(1, 2))
    assert got.columns == hist.columns
    assert spark_rows(got) == spark_rows(expected)
    out = (tables := PublishedTables(spark, out)).full_path(tables.latest().parts["extract"])
    folders = sorted(d for d in os.listdir(out) if d.startswith("customer="))
    assert folders == ["customer=1", "customer=2"]
    part = next(f for f in os.listdir(os.path.join(out, folders[0])) if f.endswith(".csv.gz"))
    with gzip.open(os.path.join(out, folders[0], part), "rt", encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(hist.columns)


def test_report_scoped_to_catalogue_regions(spark, scratch_dir):
    base = data_dir("odd")
    status = jobs.daily_quality_report(spark, base, as_of=TODAY, regions="catalog", out=_fresh(scratch_dir, "report"))
    t = jobs.load_tables(spark, base)
    from daywatch.plans import catalog

    regions = {r.region for r in catalog.discover_regions(t.products, t.online_stores, t.customers).collect()}
    rows = status.collect()
    assert {r.region for r in rows} == regions
    assert len(rows) == 12 * len(regions)


def test_all_region_rerun_leaves_no_row_of_a_region_that_has_gone(spark, scratch_dir):
    rows = [("2024-03-01", region, 30) for region in ("01", "", "XX")]
    full = counted_listings(spark, rows)
    searches = spark.createDataFrame([], SCHEMAS["search_hist"])
    out = f"{scratch_dir}/gone-region"
    status = report.daily_quality_report(full, searches, "2024-03-01", out)
    assert {r.region for r in status.collect()} == {"01", "", "XX"}
    assert report.read_exceptions(spark, out).where("region = 'XX'").count() > 0
    report.daily_quality_report(full.where("region <> 'XX'"), searches, "2024-03-01", out)
    assert {r.region for r in report.read_status(spark, out).collect()} == {"01", ""}
    assert {r.region for r in report.read_exceptions(spark, out).collect()} == {"01", ""}


def test_backfill_of_one_region_does_not_finish_the_others(spark, scratch_dir):
    full = counted_listings(spark, [("2024-03-01", "UK", 30), ("2024-03-01", "DE", 30)])
    searches = spark.createDataFrame([], SCHEMAS["search_hist"])
    out = f"{scratch_dir}/scoped-backfill"
    report.daily_quality_backfill(full, searches, "2024-03-01", "2024-03-01", out, ["UK"])
    everything = report.daily_quality_backfill(full, searches, "2024-03-01", "2024-03-01", out)
    assert {r.region for r in everything.collect()} == {"UK", "DE"}


def counted_listings(spark, counts):
    """``n`` listings of one customer for each (date, region, n)."""
    rows = [
        (dt.date.fromisoformat(day), region, "Store", 1, "Owner", "Brand", f"{region}{i}", "in stock", 1, 4.0, 0.0, None)
        for day, region, n in counts
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMAS["product_hist"])


def test_a_resumed_report_makes_only_what_is_unfinished(spark, scratch_dir, monkeypatch):
    full = counted_listings(spark, [("2024-03-01", "UK", 30), ("2024-02-29", "DE", 30)])
    searches = spark.createDataFrame([], SCHEMAS["search_hist"])
    out = f"{scratch_dir}/resumed"
    first = report.daily_quality_report(full, searches, "2024-03-01", out, ["UK"])
    made = []
    run = report.run_checks
    monkeypatch.setattr(report, "run_checks", lambda *args, **kwargs: made.append(args[2]) or run(*args, **kwargs))
    again = report.daily_quality_report(full, searches, "2024-03-01", out, ["UK"], resume=True)
    assert not made and spark_rows(again) == spark_rows(first)
    both = report.daily_quality_report(full, searches, "2024-03-01", out, resume=True)
    assert len(made) == 1 and {r.region for r in both.collect()} == {"UK", "DE"}


def test_exceptions_by_day_covers_search_dates_without_listings(spark):
    listed = counted_listings(spark, [("2024-02-28", "UK", 30), ("2024-02-29", "UK", 30)])
    found = search_frame(spark, [search(trusted_rpc=f"P{i}", report_date=dt.date(2024, 3, 2)) for i in range(20)])
    days = {(r.report_date, r.check_id) for r in report.exceptions_by_day(listed, found).collect()}
    assert (dt.date(2024, 3, 2), "search_term_coverage_shift") in days
