"""Temporary storage for the intermediate tables of multi-step operators."""

from __future__ import annotations

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from storelens.folders import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A temporary directory under the shared checkpoint directory, deleted when the ``with`` block exits.

    Its tables survive executor loss. Unlike checkpoints they support column pruning and have accurate size statistics,
    so Spark broadcasts them only when they are small. Results must be materialized before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        scratch_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back. Spark cleans up the upstream shuffle files immediately."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)
