"""Per-customer extracts of the search history as gzip-compressed CSV.

One folder per customer (``customer=<id>``) holds CSV files with a header row
and every column of the search history in table order. Values are written
unchanged: white space is not trimmed, quotes are doubled (RFC 4180), and
text is UTF-8. A rerun replaces the whole extract (see ``sources.published``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.functions.dates import DateLike, lit_date
from daywatch.sources.published import PublishedTables
from daywatch.sources.schemas import SEARCH_HIST

PARTITION_COL = "customer"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def history_extract(search_hist: DataFrame, customers: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Rows dated ``start`` .. ``end`` (inclusive) whose customer exists; repeated rows kept."""
    rows = search_hist.where(F.col("report_date").between(lit_date(start), lit_date(end)))
    ids = customers.select(F.col("id").alias("customers_id")).where(F.col("customers_id").isNotNull()).distinct()
    # A join on a named column puts that column first; restore table order for the CSV header.
    return rows.join(ids, "customers_id", "left_semi").select(*[f.name for f in SEARCH_HIST.fields])


def write_extract(extract: DataFrame, out: str) -> None:
    """Write one gzip CSV folder per customer with a header in table order."""
    (
        extract.withColumn(PARTITION_COL, F.col("customers_id"))
        # Rebalancing keeps each customer's rows in few files yet splits a hot customer over tasks.
        .hint("rebalance", F.col(PARTITION_COL))
        .write
        .option("compression", "gzip")
        .options(**CSV_OPTIONS)
        .partitionBy(PARTITION_COL)
        .csv(out)
    )


def read_extract(spark: SparkSession, out: str) -> DataFrame:
    """Read the latest extract under ``out`` with the declared schema."""
    return PublishedTables(spark, out).read(SEARCH_HIST, "extract", format="csv", **CSV_OPTIONS, multiLine="true")


def export_history(
    search_hist: DataFrame, customers: DataFrame, start: DateLike, end: DateLike, out: str
) -> DataFrame:
    """Extract each customer's search history for ``start`` .. ``end`` under ``out`` and read it back.

    The extract takes the place of any earlier one in the same folder, whatever its dates and customers.
    """
    tables = PublishedTables(search_hist.sparkSession, out)
    folder = tables.new_folder()
    write_extract(history_extract(search_hist, customers, start, end), tables.full_path(folder))
    tables.publish({"extract": folder})
    return read_extract(search_hist.sparkSession, out)
