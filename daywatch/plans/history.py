"""Day-over-day checks applied to every consecutive pair of days of a history.

For every date ``d`` from the second-earliest report date of the table to the
latest, ``d`` is compared with ``d - 1`` exactly as the daily check does with
``as_of = d``. The checks run once over a ``DateSpan`` (one pass, see
``operators.compare``) instead of one job per date, and the rows for ``d``
equal the daily check's rows for ``as_of = d``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from daywatch.operators.compare import history_span
from daywatch.plans import checks


def void_spike_history(product_hist: DataFrame) -> DataFrame:
    """Per-store void rise rule for every consecutive pair of days."""
    return checks.void_spike_by_store(product_hist, history_span(product_hist))


def product_count_change_history(product_hist: DataFrame) -> DataFrame:
    """Listing-count change per store and customer for every consecutive pair of days."""
    return checks.product_count_change(product_hist, history_span(product_hist))


def review_count_drop_history(product_hist: DataFrame) -> DataFrame:
    """Review count drop per store, owner and customer for every consecutive pair of days."""
    return checks.review_count_drop(product_hist, history_span(product_hist))


def search_score_drop_history(search_hist: DataFrame) -> DataFrame:
    """Search score drop per market, store, owner and customer for every consecutive pair of days."""
    return checks.search_score_drop(search_hist, history_span(search_hist))
