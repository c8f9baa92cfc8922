"""Keep the daily listing rollup current as loads of snapshot rows arrive.

All rows captured on one day (UTC) are one load. The rollup's columns are sums
and counts, so a load is added to the rollup of the report dates it has rows for,
late ones included, and no other date is read or written. Rollup, log and
progress are published together after each load: readers see the rollup from
before or after it, and a run that was stopped goes on with the next load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daywatch.operators.rollup import COMPONENTS, ROLLUP_KEYS, daily_listing_rollup
from daywatch.sources.paths import materialize
from daywatch.sources.published import PublishedTables
from daywatch.sources.schemas import PRODUCT_HIST

ROLLUP = T.StructType(
    [
        *[PRODUCT_HIST[c] for c in ROLLUP_KEYS],
        *[T.StructField(c, T.DoubleType() if c in ("rating_sum", "change_sum") else T.LongType()) for c in COMPONENTS],
    ]
)
LOG = T.StructType(
    [T.StructField(c, T.DateType()) for c in ("load_date", "report_date")]
    + [T.StructField(c, T.LongType()) for c in ("n_new", "n_total", "n_changed", "n_groups")]
)
MICROS_PER_DAY = 86_400_000_000


def write_rollup(product_hist: DataFrame, out: str) -> DataFrame:
    """Build the rollup of a whole history under ``out`` in place of any earlier one; return it, read back."""
    tables = PublishedTables(product_hist.sparkSession, out)
    folder = tables.new_folder()
    daily_listing_rollup(product_hist).hint("rebalance", F.col("report_date")).write.partitionBy("report_date").parquet(
        tables.full_path(folder)
    )
    tables.publish({"rollup": folder})
    return read_rollup(product_hist.sparkSession, out)


def read_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The rollup under ``out`` as last published."""
    return PublishedTables(spark, out).read(ROLLUP, "rollup")


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """What each load restated: one row per load and report date."""
    return PublishedTables(spark, out).read(LOG, "log")


def add_load(rows: DataFrame, load_date: _dt.date, tables: PublishedTables) -> None:
    """Add one load to the rollup and log it."""
    new = materialize(daily_listing_rollup(rows), "load-rollup")
    # One value for each calendar day the load has rows for.
    dates = [r.report_date for r in new.select("report_date").distinct().collect()]
    before = tables.read(ROLLUP, *[f"rollup/{d.isoformat()}" for d in dates])
    folder, log_folder = tables.new_folder(), tables.new_folder()
    after = daily_listing_rollup(before.unionByName(new)).hint("rebalance", F.col("report_date"))
    after.write.partitionBy("report_date").parquet(tables.full_path(folder))

    # A load adds rows to every group it has, so it changes all of them.
    written = tables.spark.read.schema(ROLLUP).parquet(tables.full_path(folder))
    both = written.select("report_date", "n_rows", F.lit(False).alias("new")).union(new.select("report_date", "n_rows", F.lit(True)))

    def over(which: bool, value: str) -> Column:
        chosen = F.col("new") == F.lit(which)
        return (F.sum(F.when(chosen, F.col("n_rows"))) if value == "rows" else F.count(F.when(chosen, F.lit(1)))).cast("bigint")

    log = both.groupBy(F.lit(load_date).alias("load_date"), "report_date").agg(
        over(True, "rows").alias("n_new"),
        over(False, "rows").alias("n_total"),
        over(True, "groups").alias("n_changed"),
        over(False, "groups").alias("n_groups"),
    )
    log.coalesce(1).write.parquet(tables.full_path(log_folder))
    parts = {f"rollup/{d.isoformat()}": f"{folder}/report_date={d.isoformat()}" for d in dates}
    parts[f"log/{load_date.isoformat()}"] = log_folder
    tables.publish(parts, {"loaded": load_date.isoformat()}, keep_others=True)


def refresh_rollup(product_hist: DataFrame, out: str) -> DataFrame:
    """Add every load of ``product_hist`` that the rollup under ``out`` doesn't have yet; return the log of all loads."""
    tables = PublishedTables(product_hist.sparkSession, out)
    day = F.floor(F.unix_micros("captured_at") / F.lit(MICROS_PER_DAY)).cast("int")
    loads = product_hist.select(F.date_from_unix_date(day).alias("load_date")).distinct()
    if loaded := tables.latest().notes.get("loaded"):
        loads = loads.where(F.col("load_date") > F.lit(loaded).cast("date"))
    # One value for each calendar day of captures.
    for load_date in sorted(r.load_date for r in loads.collect()):
        start = (load_date - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY
        # Compared as a timestamp, the range reaches the scan, which skips files and row groups of other loads.
        first, end = (F.timestamp_micros(F.lit(start + n)) for n in (0, MICROS_PER_DAY))
        add_load(product_hist.where((F.col("captured_at") >= first) & (F.col("captured_at") < end)), load_date, tables)
    return read_log(product_hist.sparkSession, out)
