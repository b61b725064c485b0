"""Spark session configuration for this library's jobs."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep aggregations into a few hundred sketches from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries; these two settings let them share Spark's codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON objects may contain duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs produce the same results with any other session."""
    builder = SparkSession.builder.appName("storelens").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, total_work: int, least: int, most: int
) -> int:
    """Return a task count that uses the cluster's parallelism, with ``least`` to ``most`` units of work per task."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, total_work // least),
        math.ceil(total_work / most),
    )
