"""Batch and streaming readers for the source tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storelens.sources.schemas import SOURCE_SCHEMAS, get_short_name
from storelens.sources.workspace import Workspace

Source = str | Workspace


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table from a ``NAME.parquet`` file or directory under ``source``, or from a workspace catalog.

    The DataFrame is aliased to the table name to allow qualified references such as ``products.unit_price``.
    """
    if isinstance(source, Workspace):
        return source.read(get_short_name(name)).alias(name)
    return (
        spark.read.schema(SOURCE_SCHEMAS[name])
        .parquet(f"{source}/{name}.parquet")
        .alias(name)
    )


def read_checked(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Like ``read_table``, but validate the stored column names, types and order against the declared schema."""
    expected_schema = StructType.fromDDL(SOURCE_SCHEMAS[name]).simpleString()
    df = read_table(spark, source, name)
    stored_df = (
        df
        if isinstance(source, Workspace)
        else spark.read.parquet(f"{source}/{name}.parquet")
    )
    if stored_df.schema.simpleString() != expected_schema:
        raise ValueError(
            f"{name} holds {stored_df.schema.simpleString()} but is declared as {expected_schema}"
        )
    return df


def read_stream(
    spark: SparkSession, source_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read a source table as a file stream, in micro-batches of about ``batch_bytes``."""
    if isinstance(source_dir, Workspace):
        raise TypeError(
            "A workspace's tables are replaced as a whole; a stream needs a folder that files arrive in"
        )
    # The braces make the path a glob. A plain path must be a directory, whereas a glob can match a single file.
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{source_dir}/{{{name}.parquet}}")
