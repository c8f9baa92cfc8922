"""Load raw daily snapshot files into ``report_date``-partitioned history tables.

* Files are read with the declared schema, never an inferred one; every
  file's own Parquet schema (from its footer) is checked first, and if the
  columns or types of any differ from the declaration, the load is rejected
  before anything is written.
* Rows are kept exactly, repeated rows and null keys included (the checks
  count them). Only NaN ratings / price changes become null in the listing
  history.
* Output is written with dynamic partition overwrite, so (re)loading a date
  replaces only that date's partition and loading the same files twice gives
  the same table. Spark's commit protocol writes into a staging folder and
  moves partitions in at job commit, so a stopped load leaves every date
  either fully loaded or untouched.
* Rows are rebalanced by report date, so a date is written as few files and a
  large one by many tasks. Files are ordered by store, which makes store
  filters prune row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daywatch.functions.measures import nan_to_null
from daywatch.sources.schemas import SCHEMAS

# Footers read side by side, each by a small Spark job.
FOOTERS_AT_ONCE = 16

NAN_TO_NULL = {"product_hist": ("normalised_ratings", "change_on_last_period")}


class SchemaMismatch(ValueError):
    """A snapshot file whose columns or types differ from the declared schema."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps stored without a UTC adjustment hold the same instants in Spark's reader.
    return isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType)


def _difference(found: T.StructType, declared: T.StructType) -> str:
    """How the columns of a file differ from the declared ones; empty if they don't."""
    if found.names != declared.names:
        return f"columns {found.names}"
    return "; ".join(
        f"{f.name} is {f.dataType.simpleString()}, expected {d.dataType.simpleString()}"
        for f, d in zip(found.fields, declared.fields, strict=True)
        if not _same_type(f.dataType, d.dataType)
    )


def check_snapshot_schema(spark: SparkSession, paths: Sequence[str], name: str) -> None:
    """Raise ``SchemaMismatch`` listing every file under ``paths`` whose schema differs from table ``name``'s."""
    declared = SCHEMAS[name]
    files = [unquote(f) for f in spark.read.schema(declared).parquet(*paths).inputFiles()]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        found = pool.map(lambda file: _difference(spark.read.parquet(file).schema, declared), files)
        problems = [f"{file}: {difference}" for file, difference in zip(files, found, strict=True) if difference]
    if problems:
        raise SchemaMismatch(f"snapshot files do not match the {name} schema: " + " | ".join(problems))


def read_snapshots(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Validated snapshot rows of table ``name`` read with its declared schema."""
    paths = list(paths)
    check_snapshot_schema(spark, paths, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(*paths)
    fixes = {c: nan_to_null(c) for c in NAN_TO_NULL.get(name, ())}
    return df.withColumns(fixes) if fixes else df


def write_history(df: DataFrame, target: str) -> None:
    """Write history rows partitioned by ``report_date``, replacing only the dates present."""
    (
        df.hint("rebalance", F.col("report_date"))
        .sortWithinPartitions("report_date", "online_store", "trusted_rpc")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(target)
    )


def read_history(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A written history table with its columns in declared order."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(target).select(*[f.name for f in schema.fields])


def ingest(spark: SparkSession, paths: Sequence[str], name: str, target: str) -> DataFrame:
    """Validate, load and write snapshot ``paths`` into history table ``name`` at ``target``; read it back."""
    write_history(read_snapshots(spark, paths, name), target)
    return read_history(spark, target, name)


def ingest_product_hist(spark: SparkSession, paths: Sequence[str], target: str) -> DataFrame:
    """Load listing snapshot files into the listing history table."""
    return ingest(spark, paths, "product_hist", target)


def ingest_search_hist(spark: SparkSession, paths: Sequence[str], target: str) -> DataFrame:
    """Load search snapshot files into the search history table."""
    return ingest(spark, paths, "search_hist", target)
