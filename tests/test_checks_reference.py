"""Each daily check equals its reference SQL on the shared table sets, for several dates.

Dates include the first day of the history (no yesterday: everything is new),
a month boundary across a leap day, and the last day.
"""

from __future__ import annotations

import pytest

from daywatch.plans import checks
from daywatch.plans.reference_sql import reference_sql, sql_list
from daywatch.sources.tables import load_tables

from .compare import assert_same_rows, run_reference
from .conftest import data_dir

LISTING_CHECKS = [
    "product_count_change",
    "unknown_availability",
    "void_spike_by_store",
    "void_spike_store_mean",
    "void_spike_by_customer",
    "availability_shift_by_store",
    "availability_shift_by_customer",
    "review_count_drop",
    "rating_shift",
    "price_change_drop",
    "compare_days_by_store",
    "week_over_week_listing_change",
]
SEARCH_CHECKS = ["search_term_coverage_shift", "search_score_drop"]

CASES = [(f, d) for f in ("sf0.001", "odd") for d in ("2024-02-01", "2024-02-25", "2024-03-01", "2024-03-06")]
CASES += [("sf0.01", "2024-03-01")]


@pytest.mark.parametrize("state,excluded", [("void", ("cn",)), ("unknown", ("cn", "UK")), ("Void", ())])
def test_state_spike_matches_reference(spark, duck_cache, state, excluded):
    folder = data_dir("odd")
    tables = load_tables(spark, folder)
    for as_of in ("2024-02-24", "2024-03-01"):
        got = checks.state_spike(tables.product_hist, as_of, state, excluded)
        sql = reference_sql("state_spike", as_of, state=state, excluded=sql_list(excluded))
        cols, rows = run_reference(duck_cache(folder), sql)
        assert_same_rows(got, cols, rows)


def test_checks_accept_a_rollup(spark):
    """Listing checks give the same rows from the daily rollup as from raw rows."""
    from daywatch.operators.rollup import daily_listing_rollup

    tables = load_tables(spark, data_dir("odd"))
    raw = tables.product_hist
    rollup = daily_listing_rollup(raw)
    for name in LISTING_CHECKS:
        a = getattr(checks, name)(raw, "2024-03-01")
        b = getattr(checks, name)(rollup, "2024-03-01")
        from .compare import spark_rows

        assert spark_rows(a) == spark_rows(b), name
