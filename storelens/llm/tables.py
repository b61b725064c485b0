"""Schemas and readers for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    return (
        read_corpus_table(spark, corpus_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )
