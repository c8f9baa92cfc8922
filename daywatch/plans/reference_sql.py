"""Reference SQL for the queries whose result can be stated in plain SQL.

Each ``<query>.sql`` file beside the plan modules states, over tables named
like ours (``product_hist``, ``search_hist``, ...), what the query returns.
It is written per day and joined, independently of the Spark formulation,
and is used to test the Spark plans on any SQL engine that reads Parquet
(DuckDB in the test suite).

Placeholders are SQL date expressions: ``${as_of}``, ``${yday}`` (as_of - 1)
and ``${week_ago}`` (as_of - 7), plus query-specific ones such as
``${state}``. They are filled either from a given date or, like the jobs'
default, from the latest ``report_date`` of a table.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from daywatch.functions.dates import DateLike, previous_day, to_date


def _date(value: DateLike) -> str:
    return f"DATE '{to_date(value).isoformat()}'"


def reference_sql(
    name: str, as_of: DateLike | None = None, latest_of: str = "product_hist", **params: object
) -> str:
    """Text of ``<name>.sql`` with its placeholders filled in.

    Without ``as_of`` the date is the latest ``report_date`` of table ``latest_of``.
    """
    template = Template(_text(name))
    if as_of is not None:
        values: dict[str, object] = {
            "as_of": _date(as_of),
            "yday": _date(previous_day(as_of)),
            "week_ago": _date(previous_day(as_of, 7)),
        }
    else:
        latest = f"(SELECT max(report_date) FROM {latest_of})"
        values = {"as_of": latest, "yday": f"({latest} - 1)", "week_ago": f"({latest} - 7)"}
    values.update(params)
    # A placeholder named like another reference query embeds that query's SQL for the same date.
    for ident in template.get_identifiers():
        if ident not in values and _exists(ident):
            values[ident] = reference_sql(ident, as_of, latest_of, **params)
    return template.substitute(values)


def _text(name: str) -> str:
    return resources.files("daywatch.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _exists(name: str) -> bool:
    return resources.files("daywatch.plans").joinpath(f"{name}.sql").is_file()


def sql_list(values: list[str] | tuple[str, ...]) -> str:
    """A SQL list of quoted text literals (for ``IN (...)`` placeholders)."""
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values) or "NULL"
