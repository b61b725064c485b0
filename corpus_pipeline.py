"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables, and processes the full output
of the previous stage. Every stage except the last returns only the columns of ``documents``. The first stage drops
documents with no id or no text. Duplicate rows are packed once, text is never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from storelens.folders import get_checkpoint_dir
from storelens.llm.decontamination import drop_contaminated
from storelens.llm.jaccard import drop_near_duplicates
from storelens.llm.line_templates import drop_boilerplate
from storelens.llm.packing import pack_documents
from storelens.llm.quality import fit_log_ratios, filter_quality_documents
from storelens.llm.queries import get_default_tokenizer_path
from storelens.llm.tables import read_corpus_table, read_trusted_ids

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble the trusted documents."""
    docs = docs.select(DOCUMENT_COLUMNS).dropna(subset="doc_id")
    return filter_quality_documents(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, then drop documents left blank."""
    cleaned_df = drop_boilerplate(docs.select(DOCUMENT_COLUMNS)).filter(
        col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of related documents into sequences, returning one row per document segment."""
    return pack_documents(docs, get_default_tokenizer_path())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments.

    Each stage's result is checkpointed as Parquet under ``output`` (default: a new subdirectory of the checkpoint
    directory) and read back by the next stage, so losing an executor recomputes at most part of one stage.
    """
    output = output or f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs
