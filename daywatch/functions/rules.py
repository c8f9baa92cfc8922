"""Threshold rules that decide whether a day-over-day movement is an exception.

With ``t`` today's value and ``y`` the baseline (usually yesterday):

* ``nom_diff = t - y``, ``abs_diff = |t - y|``
* ``dec_diff = abs_diff / y`` (the sign follows ``y``), ``change = t / y``

Division by a zero baseline has no value in Spark, so every relative test
carries an explicit zero branch: when ``y = 0`` a relative test passes exactly
when ``t`` is not 0 (an infinite ratio passes, 0/0 does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds of the daily checks.
RISE_MIN_INCREASE = 20  # void rise: more than 20 listings more than yesterday
RISE_MIN_RATIO = 0.05  # ... and more than 5 percent more
BAND_MIN_ABS = 10  # availability / coverage swing: more than 10 listings
BAND_LOW = 0.8  # ... and today at most 80 percent of yesterday
BAND_HIGH = 1.2  # ... or at least 120 percent
SCORE_MIN_DROP = 50  # search score: fell by more than 50 points
SCORE_MIN_RATIO = 0.05  # ... and more than 5 percent
REVIEW_MIN_DROP = 10  # reviews: today + 10 < yesterday
RATING_MIN_MOVE = 0.8  # ratings: moved by more than 0.8
PRICE_MIN_DROP = 5  # price change: fell by more than 5 points
PRICE_MIN_RATIO = 0.05  # ... and more than 5 percent


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nom_diff(t: Column | str, y: Column | str) -> Column:
    return _c(t) - _c(y)


def abs_diff(t: Column | str, y: Column | str) -> Column:
    return F.abs(_c(t) - _c(y))


def dec_diff(t: Column | str, y: Column | str) -> Column:
    """``|t - y| / y`` as double; null when ``y`` is 0."""
    return F.try_divide(abs_diff(t, y).cast("double"), _c(y).cast("double"))


def change(t: Column | str, y: Column | str) -> Column:
    """``t / y`` as double; null when ``y`` is 0."""
    return F.try_divide(_c(t).cast("double"), _c(y).cast("double"))


def relative_test(t: Column | str, y: Column | str, passes: Column) -> Column:
    """``passes`` when ``y`` is not 0; otherwise true exactly when ``t`` is not 0."""
    return F.when(_c(y) == 0, _c(t) != 0).otherwise(passes)


def rise_rule(
    t: Column | str,
    y: Column | str,
    min_increase: float = RISE_MIN_INCREASE,
    min_ratio: float = RISE_MIN_RATIO,
) -> Column:
    """Sharp rise: ``t - y > min_increase`` and ``(t - y) / y > min_ratio``."""
    ratio = F.try_divide(nom_diff(t, y).cast("double"), _c(y).cast("double"))
    return (nom_diff(t, y) > min_increase) & relative_test(t, y, ratio > min_ratio)


def band_rule(
    t: Column | str,
    y: Column | str,
    min_abs: float = BAND_MIN_ABS,
    low: float = BAND_LOW,
    high: float = BAND_HIGH,
) -> Column:
    """Swing out of band: ``|t - y| > min_abs`` and (``t / y <= low`` or ``t / y >= high``)."""
    ratio = change(t, y)
    return (abs_diff(t, y) > min_abs) & relative_test(t, y, (ratio <= low) | (ratio >= high))


def score_drop_rule(
    t: Column | str,
    y: Column | str,
    min_drop: float = SCORE_MIN_DROP,
    min_ratio: float = SCORE_MIN_RATIO,
) -> Column:
    """Search score fall: ``t - y < 1``, ``|t - y| > min_drop`` and ``|t - y| / y > min_ratio``."""
    return (
        (nom_diff(t, y) < 1)
        & (abs_diff(t, y) > min_drop)
        & relative_test(t, y, dec_diff(t, y) > min_ratio)
    )


def review_drop_rule(t: Column | str, y: Column | str, min_drop: float = REVIEW_MIN_DROP) -> Column:
    """Review count fall: ``t + min_drop < y``; rises never fire."""
    return (_c(t) + min_drop) < _c(y)


def move_rule(t: Column | str, y: Column | str, min_move: float = RATING_MIN_MOVE) -> Column:
    """Move in either direction: ``|t - y| > min_move`` in double arithmetic."""
    return abs_diff(_c(t).cast("double"), _c(y).cast("double")) > min_move


def price_drop_rule(
    t: Column | str,
    y: Column | str,
    min_drop: float = PRICE_MIN_DROP,
    min_ratio: float = PRICE_MIN_RATIO,
) -> Column:
    """Mean price change fall: ``t - y < 0``, ``|t - y| > min_drop``, ``|t - y| / y > min_ratio``.

    ``dec_diff`` keeps the sign of ``y``, so a negative baseline never fires.
    """
    return (
        (nom_diff(t, y) < 0)
        & (abs_diff(t, y) > min_drop)
        & relative_test(t, y, dec_diff(t, y) > min_ratio)
    )
