"""Locations for written tables and checkpoints, taken from the session.

Output tables default to a ``daywatch`` folder in the session's warehouse
(``spark.sql.warehouse.dir``), which on a cluster is shared storage. Lineage
is cut by writing intermediate tables (``materialize``). They go into
the folder the cluster names in ``spark.checkpoint.dir`` and are removed when
the application ends.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def default_output(spark: SparkSession, name: str) -> str:
    """``<warehouse>/daywatch/<name>``: where a job writes when no path is given."""
    return posixpath.join(warehouse_dir(spark).rstrip("/"), "daywatch", name)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, for tables that all executors must see.

    A local session may leave it unset and gets a folder in its warehouse; on
    a cluster that would be one machine's disk, so there it is an error.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return posixpath.join(warehouse_dir(spark).rstrip("/"), "daywatch", "_checkpoints")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder; what is written there is removed when the application ends."""
    path = posixpath.join(shared_folder(spark), "daywatch-tables", f"{label}-{uuid.uuid4().hex}")
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(where)
    files.deleteOnExit(where)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage like ``checkpoint`` (the table survives lost executors
    and later stages read the small result instead of recomputing it), but
    stores columnar, compressed Parquet instead of serialized rows.
    """
    return write_scratch(df, label)[0]


def write_scratch(df: DataFrame, label: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``materialize``, with a function that removes the table early, for large ones that are soon done with."""
    spark = df.sparkSession
    folder = scratch_path(spark, label)
    path = posixpath.join(folder, "table")
    df.write.parquet(path)

    def remove() -> None:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)

    return spark.read.schema(df.schema).parquet(path), remove
