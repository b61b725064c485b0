"""Helpers for creating, combining and materializing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.folders import get_checkpoint_dir

# Spark's default estimate for a DataFrame of unknown size.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few Python rows. It has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_iteration(frame: DataFrame) -> DataFrame:
    """Materialize loop state without letting its size estimate grow unbounded across iterations.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs, so a few iterations
    produce a number with thousands of digits. Estimates above ``_UNKNOWN_SIZE_BYTES`` are therefore discarded.
    """
    checkpointed = materialize(frame)
    spark = frame.sparkSession
    if estimate_size_bytes(checkpointed) <= _UNKNOWN_SIZE_BYTES:
        return checkpointed
    scan = checkpointed._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(scan.rdd(), scan.schema(), False),
        spark,
    )


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), frames)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
