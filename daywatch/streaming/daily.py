"""Run the daily quality report automatically as report dates finish loading.

The snapshot files of both histories are read as streams only to follow loading
progress: each micro-batch records, for each history, the latest capture time it
saw (idempotent on replay). A history has report date ``d`` complete once its
capture times have reached the end of ``d`` plus ``lateness_days`` (rows may
still arrive that many days late), and a date is finished when both histories
have it. Newly finished dates are reported in one pass per run of consecutive
dates with ``plans.report.daily_quality_backfill``, which writes the exceptions
and status tables and records finished dates, so a restarted stream neither
skips nor repeats a report. The reports read the history tables passed in (the
tables the snapshots are loaded into); pass functions that open them, so that
every batch sees what has been loaded by then.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daywatch.plans import report
from daywatch.streaming.listings import read_history_stream
from daywatch.streaming.versioned import VersionedTable

MICROS_PER_DAY = 86_400_000_000

PROGRESS = T.StructType(
    [
        T.StructField("history", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("max_capture_day", T.LongType()),
        T.StructField("max_report_date", T.DateType()),
    ]
)

HISTORIES = ("product_hist", "search_hist")

History = DataFrame | Callable[[], DataFrame]


def _opened(history: History) -> DataFrame:
    """The table as it is now: a DataFrame opened earlier doesn't see files added since."""
    return history() if callable(history) else history


def _progress(root: str) -> VersionedTable:
    return VersionedTable(posixpath.join(root, "progress"), PROGRESS, ["history", "batch"])


def last_finished(spark: SparkSession, root: str, lateness_days: int) -> _dt.date | None:
    """The last report date that both histories have complete, never one later than the last date seen in either."""
    seen = _progress(root).current(spark).groupBy("history").agg(F.max("max_capture_day").alias("day"), F.max("max_report_date").alias("last"))
    rows = [r for r in seen.collect() if r.day is not None and r.last is not None]
    if len(rows) < len(HISTORIES):
        return None
    # Rows of date d are captured from d on; d is complete once captures reach d + 1 + lateness.
    return min(min(_dt.date(1970, 1, 1) + _dt.timedelta(days=int(r.day) - 1 - lateness_days), r.last) for r in rows)


def start_daily_quality(
    spark: SparkSession,
    listing_files: str,
    search_files: str,
    product_hist: History,
    search_hist: History,
    out: str,
    root: str,
    lateness_days: int = 1,
    regions: Sequence[str] | None = None,
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Start the stream; each batch reports every report date that has finished loading."""
    progress = _progress(root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_micros("captured_at") / F.lit(MICROS_PER_DAY))
        seen = batch.groupBy("history").agg(F.max(day).alias("max_capture_day"), F.max("report_date").alias("max_report_date"))
        progress.write_batch(seen.withColumn("batch", F.lit(batch_id)), batch_id)
        last_final = last_finished(spark, root, lateness_days)
        listings, searches = _opened(product_hist), _opened(search_hist)
        dates = listings.select("report_date").union(searches.select("report_date"))
        first_date = dates.agg(F.min("report_date")).first()[0]
        if last_final and first_date and last_final >= first_date:
            # Dates that became final in this batch are reported together in one pass.
            span_days = (last_final - first_date).days + 1
            report.daily_quality_backfill(
                listings, searches, first_date, last_final, out, regions, chunk_days=span_days
            )

    trigger = {"availableNow": True} if available_now else {"processingTime": "5 minutes"}
    arrivals = [
        read_history_stream(spark, files, name, files_per_batch).select(F.lit(name).alias("history"), "captured_at", "report_date")
        for name, files in zip(HISTORIES, (listing_files, search_files))
    ]
    return (
        arrivals[0]
        .union(arrivals[1])
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", posixpath.join(root, "_checkpoints", "daily_quality"))
        .trigger(**trigger)
        .start()
    )


def run_daily_quality(
    spark: SparkSession,
    listing_files: str,
    search_files: str,
    product_hist: History,
    search_hist: History,
    out: str,
    root: str,
    lateness_days: int = 1,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Process every snapshot file now present, report the finished dates, and return their status rows."""
    start_daily_quality(
        spark, listing_files, search_files, product_hist, search_hist, out, root, lateness_days, files_per_batch=files_per_batch
    ).awaitTermination()
    done = report.finished_dates(spark, out)
    if not done:
        return spark.createDataFrame([], report.STATUS_SCHEMA)
    return report.read_status(spark, out).where(F.col("report_date").isin(sorted(done)))
