"""Physical plans: no Python in the checks, dates reach the scan, one shuffle per simple check."""

from __future__ import annotations

import os
import uuid

import pytest

from daywatch import jobs
from daywatch.operators.compare import DateSpan
from daywatch.plans import checks, report
from daywatch.sources import ingest

from .builders import TODAY, YDAY
from .conftest import data_dir

SIMPLE = [
    "product_count_change",
    "unknown_availability",
    "void_spike_by_store",
    "void_spike_by_customer",
    "availability_shift_by_store",
    "availability_shift_by_customer",
    "review_count_drop",
    "rating_shift",
    "price_change_drop",
    "compare_days_by_store",
    "week_over_week_listing_change",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SIMPLE)
def test_simple_check_plan(spark, name):
    product_hist = jobs.load_tables(spark, data_dir("sf0.001")).product_hist
    plan = _plan(getattr(checks, name)(product_hist, TODAY))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [" in plan and "report_date" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_search_coverage_shuffles_the_history_once(spark):
    search_hist = jobs.load_tables(spark, data_dir("sf0.001")).search_hist
    for days in (TODAY, DateSpan(YDAY, TODAY)):
        plan = _plan(checks.search_term_coverage_shift(search_hist, days))
        assert plan.count("Exchange hashpartitioning") == 1, plan


def test_scan_reads_only_the_needed_columns(spark):
    product_hist = jobs.load_tables(spark, data_dir("sf0.001")).product_hist
    plan = _plan(checks.void_spike_by_store(product_hist, TODAY))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    for unused in ("brand", "captured_at", "normalised_ratings", "number_of_customer_reviews"):
        assert unused not in schema, schema


def test_no_python_in_the_report_plan(spark):
    tables = jobs.load_tables(spark, data_dir("sf0.001"))
    plan = _plan(report.run_checks(tables.product_hist, tables.search_hist, TODAY, materialize=False))
    assert not any(node in plan for node in PYTHON_NODES)


def test_date_filter_prunes_partitions_of_an_ingested_table(spark, scratch_dir):
    target = os.path.join(scratch_dir, f"ingested-{uuid.uuid4().hex[:8]}")
    ingest.ingest_product_hist(spark, [os.path.join(data_dir("sf0.001"), "product_hist.parquet")], target)
    loaded = ingest.read_history(spark, target, "product_hist")
    plan = _plan(checks.void_spike_by_store(loaded, TODAY))
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "report_date" in filters, filters


@pytest.mark.parametrize("name", SIMPLE)
def test_every_shuffle_is_fed_by_a_partial_aggregate(spark, name):
    # A hot key reaches the shuffle as one partial row per map task, never as raw rows.
    product_hist = jobs.load_tables(spark, data_dir("sf0.001")).product_hist
    plan = _plan(getattr(checks, name)(product_hist, TODAY))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1 : i + 3])
            assert "HashAggregate" in below and "partial_" in below, (name, below)
