"""Threshold rules on both sides of every boundary, and the same boundaries end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daywatch.functions import rules
from daywatch.plans import checks

from .builders import TODAY, YDAY, listing, listing_frame, listings, search, search_frame, searches

CASES = {
    # rule: (fires, does not fire) as (tday, yday) pairs
    "count_change": ([(6, 5), (0, 5), (5, 0)], [(5, 5)]),
    "rise": ([(121, 100), (1051, 1000), (21, 0)], [(120, 100), (1050, 1000), (50, 100), (0, 0)]),
    "band": ([(80, 100), (120, 100), (11, 0), (0, 11)], [(81, 100), (119, 100), (20, 10), (0, 0)]),
    "score_drop": ([(49, 100), (0, 51)], [(50, 100), (200, 100), (1940, 2000)]),
    "review_drop": ([(89, 100), (0, 11)], [(90, 100), (200, 100)]),
    "move": ([(4, 3), (0, 4.5), (4.2, 3.4)], [(3.5, 4), (4.8, 4)]),
    "price_drop": ([(4, 10), (-6, 0)], [(5, 10), (-20, -10), (20, 10), (194, 200)]),
}

RULES = {
    "count_change": lambda t, y: F.col(t) != F.col(y),
    "rise": rules.rise_rule,
    "band": rules.band_rule,
    "score_drop": rules.score_drop_rule,
    "review_drop": rules.review_drop_rule,
    "move": rules.move_rule,
    "price_drop": rules.price_drop_rule,
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_rule_boundaries(spark, rule):
    fires, quiet = CASES[rule]
    pairs = [(float(t), float(y), True) for t, y in fires] + [(float(t), float(y), False) for t, y in quiet]
    df = spark.createDataFrame(pairs, "t double, y double, expected boolean")
    got = df.select("t", "y", "expected", RULES[rule]("t", "y").alias("fired")).collect()
    wrong = [(r.t, r.y) for r in got if bool(r.fired) != r.expected]
    assert not wrong, wrong


def _void_days(spark, t: int, y: int):
    rows = listings(t, availability="void", report_date=TODAY) + listings(y, availability="void", report_date=YDAY)
    return listing_frame(spark, rows)


@pytest.mark.parametrize("t,y,fires", [(121, 100, True), (120, 100, False), (21, 0, True), (0, 0, False)])
def test_void_spike_boundaries_end_to_end(spark, t, y, fires):
    out = checks.void_spike_by_store(_void_days(spark, t, y), TODAY).collect()
    assert (len(out) == 1) == fires
    if fires:
        assert (out[0].tday, out[0].yday) == (t, y)


@pytest.mark.parametrize("t,y,fires", [(80, 100, True), (81, 100, False), (0, 11, True), (20, 10, False)])
def test_availability_band_end_to_end(spark, t, y, fires):
    rows = listings(t, availability="out of stock") + listings(y, availability="out of stock", report_date=YDAY)
    out = checks.availability_shift_by_store(listing_frame(spark, rows), TODAY).collect()
    assert (len(out) == 1) == fires


@pytest.mark.parametrize("t,y,fires", [(4.2, 3.4, True), (4.8, 4.0, False), (3.0, 4.0, True)])
def test_rating_move_in_double_arithmetic(spark, t, y, fires):
    rows = [listing(normalised_ratings=t), listing(normalised_ratings=y, report_date=YDAY)]
    out = checks.rating_shift(listing_frame(spark, rows), TODAY).collect()
    assert (len(out) == 1) == fires


def test_price_drop_negative_baseline_never_fires(spark):
    rows = [listing(change_on_last_period=-20.0), listing(change_on_last_period=-10.0, report_date=YDAY)]
    assert checks.price_change_drop(listing_frame(spark, rows), TODAY).count() == 0
    rows = [listing(change_on_last_period=-6.0)]
    out = checks.price_change_drop(listing_frame(spark, rows), TODAY).collect()
    assert [(r.tday, r.yday, r.dec_diff) for r in out] == [(-6.0, 0.0, None)]


def test_review_drop_end_to_end(spark):
    rows = [listing(number_of_customer_reviews=89), listing(number_of_customer_reviews=100, report_date=YDAY)]
    assert checks.review_count_drop(listing_frame(spark, rows), TODAY).count() == 1
    rows = [listing(number_of_customer_reviews=90), listing(number_of_customer_reviews=100, report_date=YDAY)]
    assert checks.review_count_drop(listing_frame(spark, rows), TODAY).count() == 0


def test_search_score_rounds_half_away_from_zero(spark):
    # Yesterday's mean 2.5 rounds to 3 (not 2); today's single score 0 gives a drop of 3: too small to fire,
    # but the rounded values are visible through a big drop on another key.
    rows = [search(score=2, report_date=YDAY), search(score=3, report_date=YDAY, trusted_rpc="P2")]
    rows += [search(customers_id=2, score=200, report_date=YDAY), search(customers_id=2, score=101, report_date=YDAY)]
    rows += [search(customers_id=2, score=0)]
    out = checks.search_score_drop(search_frame(spark, rows), TODAY).collect()
    assert [(r.customers_id, r.tday, r.yday) for r in out] == [(2, 0.0, 151.0)]


def test_search_coverage_counts_a_product_once(spark):
    rows = searches(15, report_date=YDAY) + searches(15, report_date=YDAY)  # every product twice yesterday
    rows += searches(3)
    out = checks.search_term_coverage_shift(search_frame(spark, rows), TODAY).collect()
    assert [(r.tday, r.yday) for r in out] == [(3, 15)]
