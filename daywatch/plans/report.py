"""The daily quality report: every check for every region in one pass.

``run_checks`` unions the twelve checks into one exceptions table with a
common schema. All regions are computed together (region is a group key of
every check), never one region at a time. The listing checks share one
rollup of ``product_hist`` over the days they need: the raw history is
scanned once and reduced to additive components per (day, region, store,
customer, owner, availability); with ``materialize`` that rollup is written as a
Parquet table in the session's checkpoint folder and the ten listing checks
aggregate the small table instead of re-reading the history.

``as_of`` is a date or a ``DateSpan``; a span computes every date of the
range in the same single pass (see ``operators.compare``).

``daily_quality_report`` writes tables partitioned by ``report_date`` and
``region``:

* ``<out>/exceptions`` - one row per exception, plus one marker row
  (``is_exception = false``, values null) for every check that did not fire in
  a region, so every (date, region) in scope is written on every run. With
  dynamic partition overwrite a rerun therefore replaces each scope
  completely and no stale exception survives a quiet rerun.
* ``<out>/status`` - one row per date, region and check: ``n_exceptions`` and
  'NO CHANGE TODAY' or 'EXCEPTIONS'.

``read_exceptions`` / ``read_status`` read them back.
``daily_quality_backfill`` runs the report for a date range in chunks,
recording finished dates so a restarted backfill skips them.
"""

from __future__ import annotations

import datetime as _dt
import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daywatch.functions.dates import DateLike, date_range, lit_date, to_date
from daywatch.operators.compare import AsOf, DateSpan, history_span, two_day_slice
from daywatch.operators.rollup import daily_listing_rollup
from daywatch.plans import checks
from daywatch.sources.paths import materialize as materialize_table

NO_CHANGE = "NO CHANGE TODAY"
EXCEPTIONS = "EXCEPTIONS"

# Section order of the daily report: (check_id, reads search history?).
CHECK_ORDER: tuple[tuple[str, bool], ...] = (
    ("product_count_change", False),
    ("unknown_availability", False),
    ("void_spike_by_store", False),
    ("void_spike_store_mean", False),
    ("void_spike_by_customer", False),
    ("availability_shift_by_store", False),
    ("availability_shift_by_customer", False),
    ("search_term_coverage_shift", True),
    ("search_score_drop", True),
    ("review_count_drop", False),
    ("rating_shift", False),
    ("price_change_drop", False),
)
CHECK_IDS = tuple(c for c, _ in CHECK_ORDER)

EXCEPTION_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("check_id", T.StringType()),
        T.StructField("online_store", T.StringType()),
        T.StructField("customers_id", T.LongType()),
        T.StructField("brand_owner", T.StringType()),
        T.StructField("availability", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("tday", T.DoubleType()),
        T.StructField("yday", T.DoubleType()),
        T.StructField("nom_diff", T.DoubleType()),
    ]
)
EXCEPTION_COLUMNS = [f.name for f in EXCEPTION_SCHEMA.fields]
STATUS_COLUMNS = ["report_date", "region", "check_id", "section_order", "n_exceptions", "status"]
STATUS_SCHEMA = "report_date date, region string, check_id string, section_order int, n_exceptions bigint, status string"
SCOPE = ["report_date", "region"]
REGION_TEXT = "region_text"


def _report_date(df: DataFrame, as_of: AsOf) -> Column:
    return F.col("report_date") if "report_date" in df.columns else lit_date(as_of)


def _conform(df: DataFrame, check_id: str, as_of: AsOf) -> DataFrame:
    """Project one check's rows onto the common exceptions schema."""
    if check_id == "unknown_availability":
        df = df.withColumnsRenamed({"rpc_count": "tday"}).withColumn("yday", F.lit(None).cast("double"))
    cols = []
    for f in EXCEPTION_SCHEMA.fields:
        if f.name == "report_date":
            cols.append(_report_date(df, as_of).alias(f.name))
        elif f.name == "check_id":
            cols.append(F.lit(check_id).alias(f.name))
        elif f.name == "nom_diff":
            cols.append((F.col("tday").cast("double") - F.col("yday").cast("double")).alias(f.name))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def run_checks(
    product_hist: DataFrame,
    search_hist: DataFrame | None,
    as_of: AsOf,
    regions: Sequence[str] | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Rows of all twelve daily checks for ``as_of`` in one exceptions table.

    ``region`` holds ``market`` for the search checks; keys a check does not
    have are null; ``unknown_availability`` puts its count in ``tday``.
    With ``materialize`` (the default) the shared listing rollup is written as
    a table in the checkpoint folder before the checks are planned, so the
    history is scanned once instead of once per listing check. A caller that
    already has such a rollup passes it as ``product_hist``, with
    ``materialize=False``. Without ``search_hist`` the search checks are left out.
    """
    rollup = checks.in_regions(two_day_slice(product_hist, as_of), regions)
    if materialize:
        rollup = materialize_table(daily_listing_rollup(rollup), "listing_rollup")
    search = None
    if search_hist is not None:
        search = checks.in_regions(two_day_slice(search_hist, as_of), regions, "market")
    parts = []
    for check_id, on_search in CHECK_ORDER:
        if on_search and search is None:
            continue
        source = search if on_search else rollup
        parts.append(_conform(getattr(checks, check_id)(source, as_of), check_id, as_of))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def regions_with_exceptions(product_hist: DataFrame, search_hist: DataFrame, as_of: AsOf) -> DataFrame:
    """Distinct non-null regions where at least one check fired on ``as_of``."""
    exceptions = run_checks(product_hist, search_hist, as_of)
    return exceptions.where(F.col("region").isNotNull()).select("region").distinct()


def _as_span(as_of: AsOf) -> DateSpan:
    return as_of if isinstance(as_of, DateSpan) else DateSpan(to_date(as_of), to_date(as_of))


def default_scope(product_hist: DataFrame, search_hist: DataFrame, as_of: AsOf) -> DataFrame:
    """(report_date, region) for every non-null region / market with rows on the date or the day before."""
    span = _as_span(as_of)

    def regions_of(df: DataFrame, col: str) -> DataFrame:
        rows = two_day_slice(df, span).where(F.col(col).isNotNull())
        both = rows.select(
            F.explode(F.array(F.col("report_date"), F.date_add("report_date", 1))).alias("report_date"),
            F.col(col).alias("region"),
        )
        return both.where(F.col("report_date").between(lit_date(span.start), lit_date(span.end)))

    return regions_of(product_hist, "region").union(regions_of(search_hist, "market")).distinct()


def given_scope(spark: SparkSession, as_of: AsOf, regions: Sequence[str]) -> DataFrame:
    """(report_date, region) for every date of ``as_of`` and every listed region."""
    span = _as_span(as_of)
    pairs = [(d, r) for d in date_range(span.start, span.end) for r in dict.fromkeys(regions)]
    return spark.createDataFrame(pairs, "report_date date, region string")


def with_sections(scope: DataFrame) -> DataFrame:
    """Each (date, region) once per check, with the check's section order (no join needed)."""
    sections = F.array(
        *[F.struct(F.lit(c).alias("check_id"), F.lit(i + 1).alias("section_order")) for i, c in enumerate(CHECK_IDS)]
    )
    return scope.select(*SCOPE, F.explode(sections).alias("s")).select(*SCOPE, "s.check_id", "s.section_order")


def check_status(exceptions: DataFrame, scope: DataFrame) -> DataFrame:
    """One row per (date, region) of ``scope`` and check, with its exception count and status.

    Every scope region gets all twelve checks, so a region without data still
    reports 'NO CHANGE TODAY' twelve times.
    """
    counts = exceptions.groupBy(*SCOPE, "check_id").agg(F.count(F.lit(1)).alias("n_exceptions"))
    status = with_sections(scope.select(*SCOPE).distinct()).join(counts, [*SCOPE, "check_id"], "left").select(
        *SCOPE,
        "check_id",
        "section_order",
        F.coalesce(F.col("n_exceptions"), F.lit(0)).cast("bigint").alias("n_exceptions"),
    )
    return status.withColumn(
        "status", F.when(F.col("n_exceptions") == 0, F.lit(NO_CHANGE)).otherwise(F.lit(EXCEPTIONS))
    )


def _with_markers(exceptions: DataFrame, scope: DataFrame) -> DataFrame:
    """Exception rows plus one marker row per (date, region, check) of the scope that did not fire."""
    fired = exceptions.select(*SCOPE, "check_id").distinct()
    sections = with_sections(scope)
    cond = (
        (sections["report_date"] == fired["report_date"])
        & sections["region"].eqNullSafe(fired["region"])
        & (sections["check_id"] == fired["check_id"])
    )
    quiet = sections.join(fired, cond, "left_anti")
    markers = quiet.select(
        *[
            F.col(c) if c in ("report_date", "region", "check_id") else F.lit(None).cast(f.dataType).alias(c)
            for c, f in zip(EXCEPTION_COLUMNS, EXCEPTION_SCHEMA.fields, strict=True)
        ]
    )
    return exceptions.withColumn("is_exception", F.lit(True)).unionByName(
        markers.withColumn("is_exception", F.lit(False))
    )


def _write_partitioned(df: DataFrame, path: str) -> None:
    # Rebalancing keeps each (date, region) in few files yet splits a busy region over tasks.
    finer = [c for c in ("online_store",) if c in df.columns]
    # Folder names lose the type of a region like '01' and an empty name; an ordinary column keeps the text.
    (
        df.withColumn(REGION_TEXT, F.col("region"))
        .hint("rebalance", *map(F.col, SCOPE))
        .sortWithinPartitions(*SCOPE, "check_id", *finer)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SCOPE)
        .parquet(path)
    )


def _read_written(spark: SparkSession, out: str, table: str) -> DataFrame:
    rows = spark.read.parquet(posixpath.join(out, table))
    return rows.drop("region").withColumnRenamed(REGION_TEXT, "region")


def _gone_regions(status: DataFrame, out: str) -> DataFrame:
    """Earlier written (date, region) pairs of the dates in ``status`` whose region it no longer has."""
    spark, path = status.sparkSession, posixpath.join(out, "status")
    fields = [f for f in status.schema.fields if f.name not in SCOPE]
    kept = [T.StructField(REGION_TEXT, T.StringType()), T.StructField("in_report", T.BooleanType())]
    schema = T.StructType([*fields, *kept, *[status.schema[c] for c in SCOPE]])
    # Appending no rows creates the table on first use.
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*SCOPE).parquet(path)
    written = spark.read.schema(schema).parquet(path).select("report_date", F.col(REGION_TEXT).alias("region")).distinct()
    written = written.join(status.select("report_date").distinct(), "report_date", "left_semi")
    return materialize_table(written.join(status.select(*SCOPE).distinct(), SCOPE, "left_anti"), "gone-regions")


def write_report(exceptions: DataFrame, status: DataFrame, out: str, all_regions: bool) -> None:
    """Write exceptions (with quiet markers) and status for the (date, region) scope of ``status``.

    With ``all_regions`` the exceptions of rows without a region (kept by
    ``unknown_availability``) are written too, under the null region, and
    regions written earlier that the dates no longer have are emptied.
    """
    scope = status.select(*SCOPE).distinct()
    status = status.withColumn("in_report", F.lit(True))
    if all_regions:
        gone = _gone_regions(status.drop("in_report"), out)
        status = status.unionByName(gone.withColumn("in_report", F.lit(False)), allowMissingColumns=True)
        no_region = scope.select("report_date", F.lit(None).cast("string").alias("region"))
        scope = scope.unionByName(no_region).unionByName(gone).distinct()
    else:
        exceptions = exceptions.join(scope, SCOPE, "left_semi")
    _write_partitioned(_with_markers(exceptions, scope), posixpath.join(out, "exceptions"))
    _write_partitioned(status, posixpath.join(out, "status"))


def read_exceptions(spark: SparkSession, out: str) -> DataFrame:
    """Exception rows of a written report (quiet markers removed)."""
    df = _read_written(spark, out, "exceptions")
    return df.where(F.col("is_exception")).select(*EXCEPTION_COLUMNS)


def read_status(spark: SparkSession, out: str) -> DataFrame:
    """Status rows of a written report."""
    return _read_written(spark, out, "status").where("in_report").select(*STATUS_COLUMNS)


def daily_quality_report(
    product_hist: DataFrame,
    search_hist: DataFrame,
    as_of: AsOf,
    out: str,
    regions: Sequence[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run every check for ``as_of``, write exceptions and status under ``out``, return the status rows.

    ``regions`` defaults to every region / market with rows on the date or the
    day before. Rerunning a date replaces its (date, region) scope. To go on
    after a stop, ``resume`` runs only the dates of ``as_of`` that have not been
    finished for these regions, and returns the written status of all.
    """
    spark = product_hist.sparkSession
    span = _as_span(as_of)
    if resume:
        daily_quality_backfill(product_hist, search_hist, span.start, span.end, out, regions)
        written = read_status(spark, out).where(F.col("report_date").between(lit_date(span.start), lit_date(span.end)))
        return written if regions is None else written.where(F.col("region").isin(list(regions)))
    # The checks and the list of regions both read the rollup, so the listing history is scanned once.
    listing = checks.in_regions(two_day_slice(product_hist, as_of), regions)
    rollup = materialize_table(daily_listing_rollup(listing), "listing_rollup")
    exceptions = materialize_table(run_checks(rollup, search_hist, as_of, regions, materialize=False), "exceptions")
    if regions is None:
        scope = default_scope(rollup, search_hist, as_of)
    else:
        scope = given_scope(spark, as_of, regions)
    status = materialize_table(check_status(exceptions, scope), "status")
    write_report(exceptions, status, out, all_regions=regions is None)
    finished = [(d, _scope_name(regions)) for d in date_range(span.start, span.end)]
    spark.createDataFrame(finished, PROGRESS).write.mode("append").parquet(_done_path(out))
    written = read_status(spark, out).where(F.col("report_date").between(lit_date(span.start), lit_date(span.end)))
    return written.join(status.select(*SCOPE).distinct(), SCOPE, "left_semi")


PROGRESS = "report_date date, scope string"


def _done_path(out: str) -> str:
    return posixpath.join(out, "_finished_dates")


def _scope_name(regions: Sequence[str] | None) -> str:
    return "all" if regions is None else json.dumps(sorted(set(regions)))


def finished_dates(spark: SparkSession, out: str, regions: Sequence[str] | None = None) -> set[_dt.date]:
    """Dates a backfill under ``out`` has completed for these regions, alone or with all others."""
    path = _done_path(out)
    # Appending an empty frame creates the progress table on first use.
    spark.createDataFrame([], PROGRESS).write.mode("append").parquet(path)
    done = spark.read.schema(PROGRESS).parquet(path).where(F.col("scope").isin("all", _scope_name(regions)))
    return {r["report_date"] for r in done.select("report_date").distinct().collect()}


def _chunks(dates: list[_dt.date], size: int) -> list[DateSpan]:
    """Runs of consecutive dates, each at most ``size`` long."""
    spans: list[DateSpan] = []
    for d in dates:
        last = spans[-1] if spans else None
        if last and (d - last.end).days == 1 and (d - last.start).days < size:
            spans[-1] = DateSpan(last.start, d)
        else:
            spans.append(DateSpan(d, d))
    return spans


def daily_quality_backfill(
    product_hist: DataFrame,
    search_hist: DataFrame,
    start: DateLike,
    end: DateLike,
    out: str,
    regions: Sequence[str] | None = None,
    resume: bool = True,
    chunk_days: int = 14,
) -> DataFrame:
    """Run the daily report for every date from ``start`` to ``end``; return all their exceptions.

    Unfinished dates are processed in chunks of up to ``chunk_days``
    consecutive dates, each chunk in one pass. After a chunk's exceptions and
    status are written its dates are appended to a progress table under
    ``out``, so a restarted backfill skips finished dates and redoes only the
    unfinished ones (``resume=False`` redoes every date). Rerunning a date
    replaces its scope exactly.
    """
    spark = product_hist.sparkSession
    dates = date_range(start, end)
    if not dates:
        return spark.createDataFrame([], EXCEPTION_SCHEMA)
    done = finished_dates(spark, out, regions) if resume else set()
    for span in _chunks([d for d in dates if d not in done], chunk_days):
        daily_quality_report(product_hist, search_hist, span, out, regions)
    result = read_exceptions(spark, out).where(F.col("report_date").between(lit_date(dates[0]), lit_date(dates[-1])))
    if regions is not None:
        result = result.where(F.col("region").isin(list(regions)))
    return result


def exceptions_by_day(product_hist: DataFrame, search_hist: DataFrame, span: DateSpan | None = None) -> DataFrame:
    """Exceptions per report date, region and check over a span (default: the whole history).

    Every date is checked against the day before in one pass over the span,
    so a persistent problem (many days in a row) can be told from a one-off
    bad load. Only (date, region, check) combinations that fired appear.
    """
    span = span or history_span(product_hist.select("report_date").union(search_hist.select("report_date")))
    exceptions = run_checks(product_hist, search_hist, span)
    return exceptions.groupBy("report_date", "region", "check_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_exceptions")
    )


MICROS_PER_DAY = 86_400_000_000


def late_row_effect(
    product_hist: DataFrame, search_hist: DataFrame, as_of: DateLike, lateness_days: int = 1
) -> DataFrame:
    """Exceptions that change once rows captured late for ``as_of`` have arrived.

    The report as it could run ``lateness_days`` after the date ended (rows
    captured before midnight UTC of ``as_of + 1 + lateness_days``) is compared
    with the report over every row: ``change`` is 'removed' for exception
    rows that no longer hold and 'added' for rows that appear only with the
    late rows (a changed value shows as one of each). Equal rows of the two
    reports cancel out in one grouping, so each report is worked out once.
    """
    cutoff_day = (to_date(as_of) - _dt.date(1970, 1, 1)).days + 1 + lateness_days
    in_time = F.unix_micros(F.col("captured_at")) < F.lit(cutoff_day * MICROS_PER_DAY)
    at_report = run_checks(product_hist.where(in_time), search_hist.where(in_time), as_of)
    final = run_checks(product_hist, search_hist, as_of)
    both = final.withColumn("_n", F.lit(1)).unionByName(at_report.withColumn("_n", F.lit(-1)))
    left = both.groupBy(*EXCEPTION_COLUMNS).agg(F.sum("_n").cast("int").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return left.select(F.explode(F.array_repeat(change, F.abs("_n"))).alias("change"), *EXCEPTION_COLUMNS)
