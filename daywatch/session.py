"""Spark session settings the checks are designed for.

On a cluster the session normally comes from the platform; ``recommended_conf``
lists the settings that matter for these jobs so they can be applied there.
``build_session`` is a convenience for local runs and notebooks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings the daily checks rely on.

    * Dates and capture times are compared in UTC.
    * AQE coalesces the many small post-aggregation partitions toward the
      advisory size (not toward the default parallelism), splits skewed
      partitions, and re-plans joins from runtime sizes. Size
      ``shuffle_partitions`` for the largest shuffle (about 2-3 per core on a
      cluster); AQE merges what the smaller ones do not need.
    * Dynamic partition overwrite lets a rerun replace only the partitions it writes.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(
    master: str | None = None,
    app_name: str = "daywatch",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A SparkSession with ``recommended_conf`` applied (and the web UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
