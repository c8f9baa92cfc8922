"""Day alignment: the shape shared by the day-over-day checks.

    filter -> aggregate per key for today and the baseline day -> align the
    two days, missing = 0 -> derive differences -> keep rows breaking a rule

Alignment is done with conditional aggregates in one hash aggregate keyed by
the check's keys, so a check costs one scan of the two-day slice and one
shuffle of partially aggregated rows. A key present on only one of the two
days gets 0 for the other (a full-outer alignment without a join).

``as_of`` is either one date or a ``DateSpan``. For a span every date ``d``
of the span is compared with ``d - baseline`` in the same single pass: each
row is emitted once as "today" for its own date and once as "baseline" for
the date ``baseline`` days later, then grouped by (report_date, keys).
Map-side partial aggregation keeps the doubled rows from reaching the
shuffle, and the output gains a leading ``report_date`` column. The rows for
one ``d`` equal the single-date result for ``as_of = d``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.functions import rules
from daywatch.functions.dates import DateLike, lit_date, previous_day, to_date
from daywatch.functions.measures import Measure, present

DIFF_COLUMNS = ("nom_diff", "abs_diff", "dec_diff", "change")


@dataclass(frozen=True)
class DateSpan:
    """Every date from ``start`` to ``end`` (inclusive) as an ``as_of``."""

    start: _dt.date
    end: _dt.date

    @staticmethod
    def of(start: DateLike, end: DateLike) -> DateSpan:
        return DateSpan(to_date(start), to_date(end))

    @property
    def empty(self) -> bool:
        return self.end < self.start


AsOf = DateLike | DateSpan


@dataclass(frozen=True)
class DayRoles:
    """Rows tagged for alignment plus the expressions that pick each day's rows.

    ``rows`` - the input restricted to the days needed
    ``group`` - leading group-by expressions (``report_date`` for a span)
    ``date_keys`` - names of those columns after grouping
    ``today`` / ``baseline`` - row predicates of the two roles
    """

    rows: DataFrame
    group: list[Column]
    date_keys: list[str]
    today: Column
    baseline: Column


def day_roles(df: DataFrame, as_of: AsOf, baseline_days: int = 1, date_col: str = "report_date") -> DayRoles:
    """Restrict ``df`` to the days ``as_of`` needs and tag each row's role(s)."""
    day = F.col(date_col)
    if isinstance(as_of, DateSpan):
        lo, hi = previous_day(as_of.start, baseline_days), as_of.end
        rows = df.where(day.between(lit_date(lo), lit_date(hi)))
        rows = (
            rows.withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(baseline_days))))
            .withColumn("_as_of", F.date_add(day, F.col("_shift")))
            .where(F.col("_as_of").between(lit_date(as_of.start), lit_date(as_of.end)))
        )
        return DayRoles(
            rows,
            [F.col("_as_of").alias("report_date")],
            ["report_date"],
            F.col("_shift") == 0,
            F.col("_shift") == baseline_days,
        )
    t, y = to_date(as_of), previous_day(as_of, baseline_days)
    rows = df.where(day.isin(t, y))
    return DayRoles(rows, [], [], day == lit_date(t), day == lit_date(y))


def single_day(df: DataFrame, as_of: AsOf, date_col: str = "report_date") -> tuple[DataFrame, list[str]]:
    """Rows of the report date(s) of ``as_of`` and the leading key to group them by."""
    day = F.col(date_col)
    if isinstance(as_of, DateSpan):
        return df.where(day.between(lit_date(as_of.start), lit_date(as_of.end))), [date_col]
    return df.where(day == lit_date(as_of)), []


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a null in any key column cannot be aligned by key; drop them."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def with_diffs(df: DataFrame, t: str = "tday", y: str = "yday") -> DataFrame:
    """Add ``nom_diff``, ``abs_diff``, ``dec_diff`` and ``change`` columns."""
    return df.withColumns(
        {
            "nom_diff": rules.nom_diff(t, y),
            "abs_diff": rules.abs_diff(t, y),
            "dec_diff": rules.dec_diff(t, y),
            "change": rules.change(t, y),
        }
    )


def fill(col: Column, value: float | int | None, value_type: str | None) -> Column:
    """Zero-fill (or ``value``-fill) a day's aggregate and cast it."""
    out = col if value is None else F.coalesce(col, F.lit(value))
    return out.cast(value_type) if value_type else out


def two_day_slice(df: DataFrame, as_of: AsOf, baseline_days: int = 1, date_col: str = "report_date") -> DataFrame:
    """Rows dated within ``as_of`` or its baseline days; the filter reaches the scan."""
    day = F.col(date_col)
    if isinstance(as_of, DateSpan):
        return df.where(day.between(lit_date(previous_day(as_of.start, baseline_days)), lit_date(as_of.end)))
    return df.where(day.isin(to_date(as_of), previous_day(as_of, baseline_days)))


def compare_days(
    df: DataFrame,
    keys: Sequence[str],
    measure: Measure,
    as_of: AsOf,
    *,
    where: Column | None = None,
    inner_keys: Sequence[str] | None = None,
    baseline_days: int = 1,
    date_col: str = "report_date",
    fill_value: float | int | None = 0,
    value_type: str | None = None,
    diffs: bool = True,
) -> DataFrame:
    """Align ``measure`` for ``as_of`` (``tday``) and ``as_of - baseline_days`` (``yday``) per key.

    Returns ``[report_date,] keys..., tday, yday`` plus the difference columns
    when ``diffs``. ``where`` filters rows first. Rows with a null key are
    dropped; a key absent on one day gets ``fill_value``.

    With ``inner_keys`` the measure is taken per (keys, inner_keys) group and
    each day's value is the mean over the inner groups present that day (a
    group with no rows that day does not enter the mean); the fill for an
    absent key comes after the mean.
    """
    rows = df if where is None else df.where(where)
    inner = list(inner_keys or [])
    roles = day_roles(drop_null_keys(rows, [*keys, *inner]), as_of, baseline_days, date_col)
    if not inner:
        aligned = roles.rows.groupBy(*roles.group, *keys).agg(
            fill(measure(roles.today), fill_value, value_type).alias("tday"),
            fill(measure(roles.baseline), fill_value, value_type).alias("yday"),
        )
    else:
        per_inner = roles.rows.groupBy(*roles.group, *keys, *inner).agg(
            measure(roles.today).alias("_t"),
            present(roles.today).alias("_tp"),
            measure(roles.baseline).alias("_y"),
            present(roles.baseline).alias("_yp"),
        )

        def mean(value: str, seen: str) -> Column:
            return F.try_divide(F.sum(value).cast("double"), F.count(seen).cast("double"))

        aligned = per_inner.groupBy(*roles.date_keys, *keys).agg(
            fill(mean("_t", "_tp"), fill_value, value_type).alias("tday"),
            fill(mean("_y", "_yp"), fill_value, value_type).alias("yday"),
        )
    return with_diffs(aligned) if diffs else aligned


def history_bounds(df: DataFrame, date_col: str = "report_date") -> tuple[_dt.date | None, _dt.date | None]:
    """(second-earliest date, latest date) present in ``df``.

    Only the distinct dates travel to the driver: at most one value per
    calendar day of the history, whatever the table's size.
    """
    row = df.agg(F.array_sort(F.collect_set(F.col(date_col))).alias("d")).first()
    dates = row["d"] if row is not None and row["d"] is not None else []
    if len(dates) < 2:
        return None, None
    return dates[1], dates[-1]


def history_span(df: DataFrame, date_col: str = "report_date") -> DateSpan:
    """Every date from the second-earliest to the latest of ``df`` (empty when fewer than two dates)."""
    first, last = history_bounds(df, date_col)
    if first is None:
        return DateSpan(_dt.date(1970, 1, 2), _dt.date(1970, 1, 1))
    return DateSpan(first, last)
