"""Continuous listing counts and alerts as snapshot rows arrive.

The listing history is read as a file stream (one file per arrival, oldest
first). A streaming aggregation keyed by (report_date, region, online_store)
keeps per-day counts in the checkpointed state store, so a late row, however
late, updates the count of its own report date. In update mode each
micro-batch emits the new totals of the keys it changed; ``foreachBatch``
records them in a ``VersionedTable``. Restarting from the checkpoint resumes
after the last committed batch, and a replayed batch rewrites its own
version, so no row is lost or counted twice.

State holds one row per (date, store) (or per (date, store, customer, owner)
for the unknown alerts): it grows with the calendar and the number of stores
and customers, not with the number of listing rows. No watermark is used,
because the counts must include arbitrarily late rows.

Void spike alerts are re-evaluated inside the same batch: every changed
(date, store) affects the alert of that date and of the next date, and only
those dates are read back from the counts table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daywatch.functions import rules
from daywatch.functions.dates import lit_date
from daywatch.operators.compare import drop_null_keys, history_bounds
from daywatch.sources.schemas import SCHEMAS
from daywatch.streaming.versioned import VersionedTable

STORE_DAY = ["report_date", "region", "online_store"]
UNKNOWN_KEYS = ["report_date", "region", "online_store", "customers_id", "brand_owner"]

STORE_DAY_COUNTS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("online_store", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_rpc", T.LongType()),
        T.StructField("n_void", T.LongType()),
    ]
)
UNKNOWN_COUNTS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("online_store", T.StringType()),
        T.StructField("customers_id", T.LongType()),
        T.StructField("brand_owner", T.StringType()),
        T.StructField("rpc_count", T.LongType()),
    ]
)
VOID_ALERTS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("online_store", T.StringType()),
        T.StructField("tday", T.LongType()),
        T.StructField("yday", T.LongType()),
        T.StructField("fires", T.BooleanType()),
    ]
)


def read_history_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """A history table's files under ``source`` as a stream with the declared schema, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def store_day_counts(listing_rows: DataFrame) -> DataFrame:
    """Rows, coded rows and void coded rows per (report_date, region, online_store); null groups kept."""
    return listing_rows.groupBy(*STORE_DAY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("trusted_rpc").alias("n_rpc"),
        F.count(F.when(F.col("availability") == F.lit("void"), F.col("trusted_rpc"))).alias("n_void"),
    )


def unknown_counts(listing_rows: DataFrame) -> DataFrame:
    """Coded rows in the exact 'unknown' state per day, store, customer and owner; null groups kept."""
    rows = listing_rows.where(F.col("availability") == F.lit("unknown"))
    return rows.groupBy(*UNKNOWN_KEYS).agg(F.count("trusted_rpc").alias("rpc_count"))


@dataclass(frozen=True)
class ListingStreamTables:
    """Output tables of the listing stream under one folder."""

    root: str

    @property
    def counts(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/store_day_counts", STORE_DAY_COUNTS, STORE_DAY, ["report_date"])

    @property
    def void_alerts(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/void_alerts", VOID_ALERTS, STORE_DAY)

    @property
    def unknown(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/unknown_counts", UNKNOWN_COUNTS, UNKNOWN_KEYS)

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"


def void_alerts_around(changed: DataFrame, counts: DataFrame) -> DataFrame:
    """The void rise rule for every (date, store) whose day or previous day is in ``changed``.

    ``counts`` holds the current counts of these days and their neighbours. Both
    days of a store meet in one grouping, as in the daily checks: a join would
    collect and broadcast the counts in every batch.
    """
    rows = counts.withColumn("changed", F.lit(False)).unionByName(changed.withColumn("changed", F.lit(True)))
    rows = drop_null_keys(rows, ["region", "online_store"]).withColumn("age", F.explode(F.array(F.lit(0), F.lit(1))))
    day = F.date_add("report_date", F.col("age")).alias("report_date")
    # A changed count is in both tables with the same value.
    aligned = rows.groupBy(day, "region", "online_store").agg(
        F.coalesce(F.max(F.when(F.col("age") == 0, F.col("n_void"))), F.lit(0)).alias("tday"),
        F.coalesce(F.max(F.when(F.col("age") == 1, F.col("n_void"))), F.lit(0)).alias("yday"),
        F.max("changed").alias("changed"),
    )
    return aligned.where("changed").drop("changed").withColumn("fires", rules.rise_rule("tday", "yday"))


def _reevaluate_void_alerts(tables: ListingStreamTables, changed: DataFrame, batch_id: int) -> None:
    """Recompute the alerts of every (date, store) whose day or previous day changed."""
    # At most one value for each calendar day comes to the driver.
    days = [r.report_date for r in changed.select("report_date").distinct().collect() if r.report_date]
    near = sorted({day + dt.timedelta(days=n) for day in days for n in (-1, 0, 1)})
    counts = tables.counts.current(changed.sparkSession).where(F.col("report_date").isin(near))
    tables.void_alerts.write_batch(void_alerts_around(changed, counts), batch_id)


def _start(
    counts: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    writer = counts.writeStream.outputMode("update").foreachBatch(on_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_count_stream(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the store-day counts, with void alerts, from ``source`` into ``root``."""
    tables = ListingStreamTables(root)

    def on_counts(batch: DataFrame, batch_id: int) -> None:
        tables.counts.write_batch(batch, batch_id)
        # Alerts read the few changed counts back in this session, which fits its tasks to their size.
        # A plan on the batch itself has as many tasks as the stream's state has partitions.
        _reevaluate_void_alerts(tables, tables.counts.written(spark, batch_id), batch_id)

    counts = store_day_counts(read_history_stream(spark, source, "product_hist", files_per_batch))
    return _start(counts, on_counts, f"{tables.checkpoints}/store_day_counts", available_now)


def start_unknown_stream(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the counts of listings in the 'unknown' state from ``source`` into ``root``."""
    tables = ListingStreamTables(root)
    counts = unknown_counts(read_history_stream(spark, source, "product_hist", files_per_batch))
    return _start(counts, tables.unknown.write_batch, f"{tables.checkpoints}/unknown_counts", available_now)


def start_listing_stream(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1, available_now: bool = True
) -> list[StreamingQuery]:
    """Start both streams from ``source`` into ``root``.

    With ``available_now`` the queries process every file present and stop;
    otherwise they keep running and pick up new files as they land.
    """
    return [start(spark, source, root, files_per_batch, available_now) for start in (start_count_stream, start_unknown_stream)]


def run_listing_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1) -> None:
    """Process every file now under ``source`` (resuming from the checkpoint under ``root``) and stop."""
    for q in start_listing_stream(spark, source, root, files_per_batch, available_now=True):
        q.awaitTermination()


def listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current per-day listing counts per store."""
    return ListingStreamTables(root).counts.current(spark).select(*STORE_DAY, "n_rows", "n_rpc")


def unknown_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current unknown-availability counts per day, store, customer and owner."""
    return ListingStreamTables(root).unknown.current(spark)


def void_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current void spike alerts: dates from the second-earliest loaded date to the latest."""
    tables = ListingStreamTables(root)
    first, last = history_bounds(tables.counts.current(spark))
    alerts = tables.void_alerts.current(spark).where(F.col("fires"))
    if first is None:
        alerts = alerts.where(F.lit(False))
    else:
        alerts = alerts.where(F.col("report_date").between(lit_date(first), lit_date(last)))
    return alerts.select(*STORE_DAY, "tday", "yday")
