"""Day-conditional aggregate measures.

A *measure* maps a boolean row predicate (e.g. "this row belongs to today")
to an aggregate Column over the rows that satisfy it. Using conditional
aggregates lets one grouped pass over two (or more) days produce every day's
value side by side, which replaces a pivot with a single hash aggregate.

Measures are written over additive *component* columns (``n_rpc``,
``reviews_sum``/``reviews_n``, ...) so the same measure works on raw listing
rows (one component row per listing) and on a pre-aggregated daily rollup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Measure = Callable[[Column], Column]


def summed(col: str) -> Measure:
    """Sum of an additive component; null when no row matches."""

    def measure(on: Column) -> Column:
        return F.sum(F.when(on, F.col(col)))

    return measure


def mean_of(sum_col: str, n_col: str) -> Measure:
    """Mean from additive sum and count components; null when the count is 0."""

    def measure(on: Column) -> Column:
        total = F.sum(F.when(on, F.col(sum_col)))
        count = F.sum(F.when(on, F.col(n_col)))
        return F.try_divide(total.cast("double"), count.cast("double"))

    return measure


def rounded_mean(col: str, scale: int = 0) -> Measure:
    """Mean of non-null ``col`` rounded half away from zero (2.5 -> 3)."""

    def measure(on: Column) -> Column:
        return F.round(F.avg(F.when(on, F.col(col))).cast("double"), scale)

    return measure


def present(on: Column) -> Column:
    """1 when at least one row matches, else null."""
    return F.max(F.when(on, F.lit(1)))


def nan_to_null(col: Column | str) -> Column:
    """Turn a double NaN into null so means and sums skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
