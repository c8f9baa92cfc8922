"""Learned baselines and the streaming report trigger on small hand-built histories."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from daywatch.plans import models, report
from daywatch.sources.schemas import SCHEMAS
from daywatch.streaming import daily

from .builders import listing_frame, listings, search_frame, searches

START = dt.date(2024, 2, 1)


def _day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def test_anomaly_model_flags_a_spike_against_a_noisy_baseline(spark):
    rows = []
    for i in range(29):
        # Store A: 20 listings a day, 2 or 3 of them void; on the last day 30 voids.
        voids = 30 if i == 28 else 2 + i % 2
        rows += listings(voids, f"V{i}-", availability="void", report_date=_day(i))
        rows += listings(20, f"A{i}-", report_date=_day(i))
        # Store B: the same every day.
        rows += listings(10, f"B{i}-", online_store="Calm UK", report_date=_day(i))
    out = models.listing_anomaly_model(listing_frame(spark, rows), _day(28)).collect()
    flagged = {(r.online_store, r.measure) for r in out if r.is_anomaly}
    assert ("Shop UK", "void_count") in flagged
    assert not any(store == "Calm UK" for store, _ in flagged)
    a = next(r for r in out if r.online_store == "Shop UK" and r.measure == "void_count")
    assert (a.tday, a.training_days) == (30.0, 28)


def test_forecast_flags_a_missed_load_and_forecasts_tomorrow(spark):
    rows = []
    for i in range(14):
        if i == 10:
            continue  # the store's load is missing on this day
        rows += listings(12, f"P{i}-", report_date=_day(i))
    out = models.listing_count_forecast(listing_frame(spark, rows)).collect()
    by_day = {r.report_date: r for r in out}
    assert by_day[_day(10)].actual == 0 and by_day[_day(10)].is_miss
    assert not any(r.is_miss for d, r in by_day.items() if d != _day(10))
    tomorrow = by_day[_day(14)]
    assert tomorrow.actual is None and tomorrow.forecast == 12.0
    assert _day(0) not in by_day  # nothing to learn from before the first day


def test_stream_reports_each_date_once_both_histories_have_it(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"daily-{uuid.uuid4().hex[:8]}")
    noon = [dt.datetime.combine(_day(i), dt.time(12)) for i in range(4)]
    listed = [listings(5, f"P{i}-", report_date=_day(i), captured_at=noon[i]) for i in range(4)]
    found = [searches(20, report_date=_day(i), captured_at=noon[i]) for i in range(4)]

    def load(name, rows, i):
        frame = listing_frame if name == "product_hist" else search_frame
        frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}/{i:03d}")

    def run():
        files = [f"{folder}/{name}/*/*.parquet" for name in daily.HISTORIES]
        tables = [lambda f=f, n=n: spark.read.schema(SCHEMAS[n]).parquet(f) for f, n in zip(files, daily.HISTORIES)]
        return daily.run_daily_quality(spark, *files, *tables, f"{folder}/report", f"{folder}/stream")

    for i, rows in enumerate(listed):
        load("product_hist", rows, i)
    load("search_hist", found[0], 0)
    assert run().count() == 0  # listings reach day 3, searches only day 0
    for i in (1, 2, 3):
        load("search_hist", found[i], i)
    status = run()
    # Captures of both reach day 3, so with one day of lateness days 0 and 1 are final.
    assert report.finished_dates(spark, f"{folder}/report") == {_day(0), _day(1)}
    assert sorted({r.report_date for r in status.collect()}) == [_day(0), _day(1)]
    # Day 0 has no yesterday; on day 1 the searches that arrived late are as many as before.
    fired = status.where((F.col("check_id") == "search_term_coverage_shift") & (F.col("status") == report.EXCEPTIONS))
    assert [r.report_date for r in fired.collect()] == [_day(0)]


def test_forecast_interval_covers_held_out_days(spark):
    # Every forecast uses only the days before it, so coverage of the actual counts is a held-out measure.
    from daywatch import jobs

    from .conftest import data_dir

    for folder in ("sf0.01", "odd"):
        forecasts = models.listing_count_forecast(jobs.load_tables(spark, data_dir(folder)).product_hist)
        scored = forecasts.where(F.col("actual").isNotNull())
        inside = (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))
        coverage = scored.agg(F.avg(inside.cast("double"))).first()[0]
        assert coverage >= 0.9, (folder, coverage)
