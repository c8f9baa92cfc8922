"""The daily report as its readers get it: one for each region, one for each customer whose report is due.

Reports are CSV files with a header in a folder for each region or customer, in
the order of the report's sections. The reports of a date are replaced together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daywatch.functions.dates import DateLike, lit_date, previous_day, to_date
from daywatch.operators.compare import DateSpan
from daywatch.plans import catalog
from daywatch.plans.report import EXCEPTION_COLUMNS, EXCEPTION_SCHEMA, EXCEPTIONS, NO_CHANGE, run_checks, with_sections
from daywatch.sources.export import CSV_OPTIONS
from daywatch.sources.paths import materialize
from daywatch.sources.published import PublishedTables

VALUES = [c for c in EXCEPTION_COLUMNS if c not in ("report_date", "region", "check_id")]


def _fields(*names: str) -> list[T.StructField]:
    return [EXCEPTION_SCHEMA[name] for name in names]


REGIONAL = T.StructType(
    [
        *_fields("report_date", "region"),
        T.StructField("section_order", T.IntegerType()),
        *_fields("check_id"),
        T.StructField("status", T.StringType()),
        *_fields(*VALUES),
    ]
)
BY_CUSTOMER = T.StructType(
    [
        *_fields("customers_id"),
        T.StructField("status", T.StringType()),
        *_fields("report_date", "region", "check_id", *[c for c in VALUES if c != "customers_id"]),
    ]
)


def _status(found: Column) -> Column:
    return F.when(found, F.lit(EXCEPTIONS)).otherwise(F.lit(NO_CHANGE)).alias("status")


def read_reports(spark: SparkSession, out: str, schema: T.StructType, as_of: DateLike | None = None) -> DataFrame:
    """The reports under ``out`` of one date, or of all."""
    name = "reports" if as_of is None else f"reports/{to_date(as_of).isoformat()}"
    return PublishedTables(spark, out).read(schema, name, format="csv", **CSV_OPTIONS, multiLine="true")


def _deliver(reports: DataFrame, out: str, as_of: DateLike, recipient: str, order: list[str]) -> DataFrame:
    """Write one report for each value of ``recipient`` in place of those of the same date, and read them back."""
    tables = PublishedTables(reports.sparkSession, out)
    folder, name = tables.new_folder(), f"reports/{to_date(as_of).isoformat()}"
    # One file for each reader, unless a report is so long that it is split.
    dealt = reports.withColumn("report_for", F.col(recipient)).hint("rebalance", F.col("report_for"))
    dealt = dealt.sortWithinPartitions("report_for", *order)
    dealt.write.partitionBy("report_for").options(**CSV_OPTIONS).csv(tables.full_path(folder))
    tables.publish({name: folder}, keep_others=True)
    return read_reports(reports.sparkSession, out, reports.schema, as_of)


def regional_reports(exceptions: DataFrame, regions: DataFrame, as_of: DateLike) -> DataFrame:
    """All sections of each region's report: the exceptions of a check, or one row that says there are none."""
    sections = with_sections(regions.select(lit_date(as_of).alias("report_date"), "region"))
    found = exceptions.select("region", "check_id", *VALUES, F.lit(True).alias("found"))
    rows = sections.join(found, ["region", "check_id"], "left")
    return rows.select(*["report_date", "region", "section_order", "check_id"], _status(F.col("found")), *VALUES)


def regional_daily_reports(
    product_hist: DataFrame,
    search_hist: DataFrame,
    products: DataFrame,
    online_stores: DataFrame,
    customers: DataFrame,
    as_of: DateLike,
    out: str,
) -> DataFrame:
    """Run every check for ``as_of`` and write one report for each region of the catalogue; return them all, read back."""
    exceptions = materialize(run_checks(product_hist, search_hist, as_of), "exceptions")
    regions = catalog.discover_regions(products, online_stores, customers)
    reports = materialize(regional_reports(exceptions, regions, as_of), "regional-reports")
    order = ["section_order", "online_store", "customers_id", "availability", "search_term"]
    return _deliver(reports.to(REGIONAL), out, as_of, "region", order)


def due_customer_reports(
    product_hist: DataFrame, search_hist: DataFrame, customers_reports: DataFrame, as_of: DateLike, out: str
) -> DataFrame:
    """Write the report of each customer due on ``as_of``; return them all, read back.

    A customer with a weekly schedule for the day gets the exceptions of the
    seven days ending on it, one with a daily schedule alone those of the day.
    All dates are checked in one run that serves all customers.
    """
    due = materialize(catalog.report_periods(customers_reports, as_of), "due-customers")
    longest = due.agg(F.max("days")).first()[0] or 1
    span = DateSpan(previous_day(as_of, longest - 1), to_date(as_of))
    exceptions = run_checks(product_hist, search_hist, span).where(F.col("customers_id").isNotNull()).alias("e")
    covered = F.col("e.report_date") > F.date_sub(lit_date(as_of), F.col("d.days"))
    rows = due.alias("d").join(exceptions, (F.col("d.customers_id") == F.col("e.customers_id")) & covered, "left")
    columns = [F.col(f"e.{c}") for c in BY_CUSTOMER.names if c not in ("customers_id", "status")]
    reports = materialize(rows.select("d.customers_id", _status(F.col("e.check_id").isNotNull()), *columns), "customer-reports")
    return _deliver(reports.to(BY_CUSTOMER), out, as_of, "customers_id", ["report_date", "check_id", "region", "online_store"])
