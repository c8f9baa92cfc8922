"""An updatable keyed table for streaming results, built on plain Parquet.

Each micro-batch writes the new values of the keys it changed into its own
partition ``_batch=<batch id>`` with dynamic partition overwrite, so a batch
that Structured Streaming replays after a failure overwrites exactly what it
wrote before (idempotent, no double counting). The current table is the
latest version of every key: a grouped ``max_by`` over the batch id, which
partially aggregates before its shuffle like any other aggregate.

Every so many batches the current table is published as a snapshot. Readers
take the newest snapshot and the batches after it, so reading costs the same
however long the stream has run. Older batches are left where they are.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daywatch.sources.published import PublishedTables

BATCH_COL = "_batch"
SNAPSHOT_EVERY = 50
# Tasks that write a batch to its folders. A stream's own number of partitions fits its state, not these few rows.
FOLDER_WRITERS = 16


@dataclass(frozen=True)
class VersionedTable:
    """Keyed table at ``path`` with ``schema`` (keys first, then values).

    A filter on ``folders``, some of the keys, opens only the files it needs.
    Each batch writes one file to a folder, so what it changes there must suit one task.
    """

    path: str
    schema: T.StructType
    keys: Sequence[str]
    folders: Sequence[str] = ()
    snapshot_every: int = SNAPSHOT_EVERY

    @property
    def values(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.keys]

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BATCH_COL, T.LongType())])

    def _snapshots(self, spark: SparkSession) -> PublishedTables:
        return PublishedTables(spark, posixpath.join(self.path, "_snapshots"))

    def _by_folder(self, rows: DataFrame) -> DataFrame:
        """Rows of a folder together: otherwise every task of a stream writes a file of its own to every folder."""
        return rows.repartition(FOLDER_WRITERS, *self.folders) if self.folders else rows

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Record the new values of the keys in ``rows`` as version ``batch_id``."""
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (
            self._by_folder(rows.select(*columns, F.lit(int(batch_id)).cast("long").alias(BATCH_COL)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL, *self.folders)
            .parquet(self.path)
        )
        if batch_id % self.snapshot_every == 0:
            self._publish_snapshot(rows.sparkSession, int(batch_id))

    def _publish_snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Publish the table as it was before ``batch_id``: only the last batch can still be replayed."""
        snapshots = self._snapshots(spark)
        if batch_id - 1 <= int(snapshots.latest().notes.get("batch", -1)):
            return
        folder = snapshots.new_folder()
        self._by_folder(self.current(spark, batch_id)).write.partitionBy(*self.folders).parquet(snapshots.full_path(folder))
        snapshots.publish({"current": folder}, {"batch": batch_id - 1})

    def batches_between(self, spark: SparkSession, after: int, before: int | None) -> list[str]:
        """Folders of the written batches between two numbers, both excluded."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        numbers = [int(name.removeprefix(f"{BATCH_COL}=")) for name in names if name.startswith(f"{BATCH_COL}=")]
        return [posixpath.join(self.path, f"{BATCH_COL}={n}") for n in sorted(numbers) if after < n and (before is None or n < before)]

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one batch recorded: the keys it changed, with their new values."""
        folders = self.batches_between(spark, batch_id - 1, batch_id + 1)
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(*folders)
        return rows.select(*self.schema.names)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest value of every key, or that from before a recent batch."""
        snapshots = self._snapshots(spark)
        upto = int(snapshots.latest().notes.get("batch", -1))
        rows = snapshots.read(self.schema).withColumn(BATCH_COL, F.lit(upto).cast("long"))
        if later := self.batches_between(spark, upto, before):
            rows = rows.unionByName(spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(*later))
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), F.col(BATCH_COL)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])
