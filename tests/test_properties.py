"""Random small histories (nulls, case and space variants, NaN, repeated rows) against plain-Python versions.

The rows are made up for the tests.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daywatch.plans import checks

from .builders import TODAY, YDAY, listing, listing_frame
from .compare import rows_of, spark_rows

OTHER = YDAY.replace(day=28)

row = st.builds(
    lambda d, region, store, cust, owner, rpc, avail, reviews, rating, change: listing(
        report_date=d,
        region=region,
        online_store=store,
        customers_id=cust,
        brand_owner=owner,
        trusted_rpc=rpc,
        availability=avail,
        number_of_customer_reviews=reviews,
        normalised_ratings=rating,
        change_on_last_period=change,
    ),
    st.sampled_from([TODAY, YDAY, OTHER]),
    st.sampled_from(["UK", "DE", None]),
    st.sampled_from(["Shop", "shop", "Shop ", None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(["O", "o", None]),
    st.sampled_from(["P1", "P2", "P3", None]),
    st.sampled_from(["void", "Void", "unknown", "in stock", None]),
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(1, 5).map(lambda x: round(x, 1))),
    st.one_of(st.none(), st.integers(-20, 20).map(float)),
)
histories = st.lists(row, min_size=0, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=8).map(lambda extra: rows + extra) if rows else st.just(rows)
)

FIELDS = ("report_date", "region", "online_store", "customers_id", "brand_owner", "brand", "trusted_rpc",
          "availability", "number_of_customer_reviews", "normalised_ratings", "change_on_last_period", "captured_at")


def _dicts(rows):
    return [dict(zip(FIELDS, r, strict=True)) for r in rows]


def _per_day(rows, keys, keep, value):
    """{key: {day: [values]}} over rows with non-null keys that pass ``keep``."""
    out: dict = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["report_date"] not in (TODAY, YDAY) or any(r[k] is None for k in keys) or not keep(r):
            continue
        out[tuple(r[k] for k in keys)][r["report_date"]].append(value(r))
    return out


def _count_change(rows):
    keys = ["region", "online_store", "customers_id"]
    out = []
    for key, days in _per_day(rows, keys, lambda r: True, lambda r: r["trusted_rpc"] is not None).items():
        t, y = sum(days[TODAY]), sum(days[YDAY])
        if t != y:
            out.append((*key, t, y, t - y))
    return out


def _mean(values):
    usable = [v for v in values if v is not None and not math.isnan(v)]
    return sum(usable) / len(usable) if usable else 0.0


def _not_void(r) -> bool:
    return r["availability"] is not None and r["availability"] != "void"


def _rating_shift(rows):
    keys = ["region", "online_store", "brand_owner", "customers_id"]
    out = []
    for key, days in _per_day(rows, keys, _not_void, lambda r: r["normalised_ratings"]).items():
        t, y = _mean(days[TODAY]), _mean(days[YDAY])
        if abs(t - y) > 0.8:
            out.append((*key, t, y))
    return out


def _review_drop(rows):
    keys = ["region", "online_store", "brand_owner", "customers_id"]
    out = []
    for key, days in _per_day(rows, keys, lambda r: True, lambda r: r["number_of_customer_reviews"] or 0).items():
        t, y = sum(days[TODAY]), sum(days[YDAY])
        if t + 10 < y:
            out.append((*key, t, y))
    return out


def _unknowns(rows):
    counts: dict = defaultdict(int)
    for r in rows:
        if r["report_date"] == TODAY and r["availability"] == "unknown":
            key = (r["region"], r["online_store"], r["customers_id"], r["brand_owner"])
            counts[key] += r["trusted_rpc"] is not None
    return [(*k, v) for k, v in counts.items()]


def _state_rise(rows, state):
    keys = ["region", "online_store"]
    out = []
    def in_state(r) -> bool:
        return r["availability"] == state

    for key, days in _per_day(rows, keys, in_state, lambda r: r["trusted_rpc"] is not None).items():
        t, y = sum(days[TODAY]), sum(days[YDAY])
        if t - y > 1 and (t != 0 if y == 0 else (t - y) / y > 0.05):
            out.append((*key, t, y))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=histories)
def test_checks_match_plain_python(spark, rows):
    df = listing_frame(spark, rows)
    plain = _dicts(rows)
    assert spark_rows(checks.product_count_change(df, TODAY)) == rows_of(_count_change(plain))
    assert spark_rows(checks.rating_shift(df, TODAY)) == rows_of(_rating_shift(plain))
    assert spark_rows(checks.review_count_drop(df, TODAY)) == rows_of(_review_drop(plain))
    assert spark_rows(checks.unknown_availability(df, TODAY)) == rows_of(_unknowns(plain))
    got = checks.state_spike(df, TODAY, "void", exclude_regions=(), min_increase=1)
    assert spark_rows(got) == rows_of(_state_rise(plain, "void"))
