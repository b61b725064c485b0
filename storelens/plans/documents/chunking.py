"""Build the chunk table: embedding-ready document chunks, keyed by ``chunk_id``."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from storelens.functions import variants
from storelens.functions.text import preview, words
from storelens.operators.frames import run_concurrently, materialize, union_all
from storelens.operators.joins import balanced_join
from storelens.operators.quality import check_primary_key, require_primary_key
from storelens.plans.documents.parsing import (
    document_text,
    filter_valid_documents,
    store_parsed_files,
)
from storelens.plans.documents.uploads import copy_pdfs_to_volume
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

CHUNK_WORDS, OVERLAP_WORDS = 100, 20

CHUNKS = "document_chunks"
STAGED = "staged_chunks"
QUARANTINE = "quarantined_chunks"

# Table properties set once the primary key is validated. An index only syncs from a table that has them, because
# changes are detected by comparing table rows with index rows by key.
PRIMARY_KEY = "storelens.primaryKey"
CHANGE_TRACKING = "storelens.changeTracking"


def chunk_by_word_window(
    documents: DataFrame,
    chunk_size: int = CHUNK_WORDS,
    overlap: int = OVERLAP_WORDS,
    keep_wordless: bool = False,
) -> DataFrame:
    """Split ``(file_name, text)`` rows into overlapping word windows, the last of which ends at the final word.

    The retrieval text is the window alone. The embedding text is prefixed with the file name, which often indicates
    the topic. Extra columns are passed through, and no shuffle is needed. A document with no words produces no
    rows, or one empty chunk if ``keep_wordless`` is set.
    """
    if not 0 <= overlap < chunk_size:
        raise ValueError("The overlap must be shorter than a chunk")
    stride = chunk_size - overlap
    passthrough_cols = [
        column for column in documents.columns if column not in ("file_name", "text")
    ]
    windows_expr = f"""transform(sequence(1, greatest(size(words) - {overlap}, 1), {stride}),
                            first -> array_join(slice(words, first, {chunk_size}), ' '))"""
    return (
        documents.select(
            "file_name",
            *passthrough_cols,
            words(expr("coalesce(text, '')")).alias("words"),
        )
        .selectExpr(
            "file_name",
            *passthrough_cols,
            f"posexplode({windows_expr}) AS (chunk_position, chunk)",
        )
        .filter(f"chunk <> '' OR {keep_wordless}")
        .selectExpr(
            "file_name || '#' || chunk_position AS chunk_id",
            "chunk_position",
            "chunk AS chunk_to_retrieve",
            "file_name || chr(10) || chunk AS chunk_to_embed",
            "file_name AS source_file",
            *passthrough_cols,
        )
    )


def chunk_documents(parsed_docs: DataFrame) -> DataFrame:
    """Split every successfully parsed document into word-window chunks."""
    return chunk_by_word_window(
        filter_valid_documents(parsed_docs).select(
            "file_name", document_text().alias("text")
        )
    )


def flatten_prepared_chunks(parsed_docs: DataFrame) -> DataFrame:
    """Flatten the external chunker's nested output into typed rows, for successfully parsed documents only."""
    entries = variants.get_array(
        variants.parse_json_strict("prepared_content"), "$.document.contents"
    )
    return (
        filter_valid_documents(parsed_docs)
        .select("file_name", explode(entries).alias("entry"))
        .select(
            variants.get_as_text("entry", "$.chunk_id").alias("chunk_id"),
            variants.get_integer("entry", "$.chunk_position").alias("chunk_position"),
            variants.get_as_text("entry", "$.chunk_to_retrieve").alias(
                "chunk_to_retrieve"
            ),
            variants.get_as_text("entry", "$.chunk_to_embed").alias("chunk_to_embed"),
            col("file_name").alias("source_file"),
        )
    )


def with_key_ok(chunks: DataFrame) -> DataFrame:
    """Add a ``key_ok`` column that is true when ``chunk_id`` is non-null and unique."""
    duplicate_ids = (
        chunks.groupBy("chunk_id")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    flagged = balanced_join(chunks, materialize(duplicate_ids), ["chunk_id"], "left")
    return flagged.selectExpr(
        *chunks.columns, "chunk_id IS NOT NULL AND holders IS NULL AS key_ok"
    )


def store_chunks(workspace: Workspace, chunks: DataFrame) -> DataFrame:
    """Create or replace the chunk table, and mark it ready for indexing only after validating its primary key."""
    stored_chunks = workspace.replace(
        CHUNKS, chunks, "Embedding-ready pieces of the documents, one row per chunk_id."
    )
    chunk_count = require_primary_key(stored_chunks, ["chunk_id"])
    workspace.set_properties(CHUNKS, {PRIMARY_KEY: "chunk_id", CHANGE_TRACKING: "true"})
    log.info("Stored %d chunks in %s", chunk_count, workspace.table(CHUNKS))
    return stored_chunks


def load_prepared_chunks(workspace: Workspace, parsed_docs: DataFrame) -> None:
    """Stage the external chunker's rows, load those with valid keys into the chunk table, and quarantine the rest."""
    staged = workspace.replace(
        STAGED,
        flatten_prepared_chunks(parsed_docs),
        "The outside chunker's rows, not yet checked.",
    )
    flagged = with_key_ok(staged)
    valid_chunks = flagged.filter("key_ok").drop("key_ok")
    invalid_chunks = flagged.filter("NOT key_ok").drop("key_ok")
    write_quarantine = partial(
        workspace.replace,
        QUARANTINE,
        invalid_chunks,
        "Chunks whose chunk_id is null or repeated.",
    )
    run_concurrently(
        workspace.spark,
        [partial(store_chunks, workspace, valid_chunks), write_quarantine],
    )


def check_index_readiness(workspace: Workspace, table_name: str = CHUNKS) -> DataFrame:
    """Return a one-row report of whether a chunk table is ready for indexing, with the result of each check."""
    tracking_enabled = workspace.properties(table_name).get(CHANGE_TRACKING) == "true"
    return (
        check_primary_key(workspace.read(table_name), ["chunk_id"])
        .selectExpr(
            "null_key_rows + distinct_keys + surplus_rows AS chunk_count",
            "null_key_rows AS null_ids",
            "repeated_keys AS repeated_ids",
            f"{tracking_enabled} AS tracking_on",
        )
        .selectExpr(
            "*",
            "chunk_count > 0 AND tracking_on AND null_ids = 0 AND repeated_ids = 0 AS ready",
        )
    )


def chunk_parsed_documents(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Split already parsed documents into overlapping word windows and write them to the chunk table."""
    chunks = chunk_documents(read_table(spark, source, "parsed_docs"))
    return store_chunks(workspace or Workspace.scratch(spark), chunks)


def parse_and_chunk_files(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Run the document pipeline end to end: copy uploads to the volume, then build the parsed and chunk tables."""
    workspace = workspace or Workspace.scratch(spark)
    parsed_docs = store_parsed_files(
        workspace,
        copy_pdfs_to_volume(workspace, read_table(spark, source, "doc_files")),
    )
    chunks = store_chunks(workspace, chunk_documents(parsed_docs))
    for chunk_id, preview_text in chunks.select(
        "chunk_id", preview("chunk_to_embed")
    ).take(3):
        log.info("Chunk %s begins %r", chunk_id, preview_text)
    return chunks


def explode_prepared_chunks(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Load the external chunker's output and return all rows, with ``key_ok`` false for quarantined rows."""
    workspace = workspace or Workspace.scratch(spark)
    load_prepared_chunks(workspace, read_table(spark, source, "parsed_docs"))
    return union_all(
        workspace.read(name).withColumn("key_ok", lit(name == CHUNKS))
        for name in (CHUNKS, QUARANTINE)
    )


def chunk_table_readiness(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Load the external chunker's output and report index readiness for the staging and validated chunk tables."""
    workspace = workspace or Workspace.scratch(spark)
    load_prepared_chunks(workspace, read_table(spark, source, "parsed_docs"))
    return union_all(
        check_index_readiness(workspace, name).select(
            lit(label).alias("table_name"), "*"
        )
        for label, name in (("staged", STAGED), ("keyed", CHUNKS))
    )
