"""Readers for the history and metadata tables.

A table lives either as ``<base>/<name>.parquet`` (one file or a folder, for
example a ``report_date``-partitioned folder written by ``sources.ingest``) or
as a catalog table. Reads always use the declared schema, so filters on
``report_date`` reach the Parquet scan as pushed filters or partition pruning.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daywatch.sources.schemas import SCHEMAS

# Before the name of a database whose tables are read instead of files. With a second name after a plus sign, the
# histories are read from the first database and all other tables from the second.
CATALOG = "catalog:"
HISTORIES = ("product_hist", "search_hist", "geo_hist")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a base folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema from a folder, or from a database.

    ``catalog:<database>`` names one database for all tables,
    ``catalog:<histories>+<metadata>`` one for the histories and one for the rest.
    """
    if base.startswith(CATALOG):
        histories, _, metadata = base.removeprefix(CATALOG).partition("+")
        database = histories if name in HISTORIES or not metadata else metadata
        return read_catalog_table(spark, f"{database}.{name}", name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def partition_dates(spark: SparkSession, base: str, name: str) -> list[dt.date]:
    """Report dates with a folder of their own in a table, latest first; none if it isn't stored by date."""
    if base.startswith(CATALOG):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [re.fullmatch(r"report_date=(\d{4}-\d\d-\d\d)", s.getPath().getName()) for s in files.listStatus(path)]
    return sorted((dt.date.fromisoformat(f[1]) for f in folders if f), reverse=True)


def read_catalog_table(spark: SparkSession, qualified_name: str, name: str) -> DataFrame:
    """Read a catalog table and project it onto the declared columns of ``name``."""
    schema = SCHEMAS[name]
    df = spark.table(qualified_name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, **options: str) -> DataFrame:
    """Read a table over JDBC; connection options (user, password, ...) come from the caller."""
    schema = SCHEMAS[name]
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every input table of a daily run."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Handles on ``product_hist``, ``search_hist``, ``customers``, ... under ``base``."""
    return Tables(spark, base)
