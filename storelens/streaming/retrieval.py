"""Streaming updates to the chunk table and its indexes from file uploads and the chunk change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.functions.pdf import parse_pdf, get_pdf_error
from storelens.plans.documents.chunking import chunk_by_word_window
from storelens.plans.documents.parsing import document_text
from storelens.plans.documents.uploads import UPLOAD_ORDER, get_latest_pdfs
from storelens.plans.search.exact import DEFAULT_TOP_K
from storelens.plans.search.inverted import InvertedIndex
from storelens.plans.search.synced import (
    SYNCED_COLUMNS,
    IncrementalIndex,
    SyncedIvfIndex,
    SyncedIndex,
)
from storelens.sources.keyed_table import KeyedTable
from storelens.sources.tables import read_table
from storelens.sources.workspace import Workspace
from storelens.streaming.runner import BATCH_BYTES, process_new_batches

INGESTED_CHUNKS_TABLE = "ingested_chunks"


def get_failed_files(workspace: Workspace) -> DataFrame:
    """Return the ingested files whose latest version failed to parse, with their error status."""
    failed_df = _get_ingested_table(workspace).read().filter("error_status IS NOT NULL")
    return failed_df.selectExpr("source_file AS file_name", "upload_id", "error_status")


def ingest_files_stream(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally parse and chunk PDF files. A newer version atomically replaces all chunks of its file.

    A version that fails to parse or has no words is stored as one empty tombstone row, so that a late-arriving
    older version cannot restore stale chunks.
    """
    workspace = workspace or Workspace.scratch(spark)
    table = _get_ingested_table(workspace)
    version_expr = f"struct({', '.join(UPLOAD_ORDER)})"

    def ingest_batch(uploads_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read(
            keys=uploads_df.selectExpr("file_name AS source_file")
        ).filter("chunk_position = 0")
        documents_df = (
            get_latest_pdfs(uploads_df)
            .join(
                stored_df.selectExpr(
                    "source_file AS file_name", f"{version_expr} AS stored"
                ),
                "file_name",
                "left",
            )
            .filter(f"stored IS NULL OR {version_expr} > stored")
            .select(
                "file_name",
                document_text(parse_pdf("content")).alias("text"),
                *UPLOAD_ORDER,
                get_pdf_error("content").alias("error_status"),
            )
        )
        table.upsert(chunk_by_word_window(documents_df, keep_wordless=True), batch_id)

    process_new_batches(
        workspace,
        INGESTED_CHUNKS_TABLE,
        source,
        "doc_files",
        ["file_name", *UPLOAD_ORDER, "content"],
        ingest_batch,
        batch_bytes,
    )
    return (
        table.read()
        .filter("chunk_to_retrieve <> ''")
        .drop("modified_at", "error_status")
    )


def sync_index(
    index: IncrementalIndex,
    source: str,
    batch_bytes: int = BATCH_BYTES,
    keep: int | None = None,
) -> None:
    """Merge unprocessed changes into the index in one triggered run. If ``keep`` is set, expire older versions."""

    def merge_batch(changes_df: DataFrame, batch_id: int) -> None:
        index.merge(changes_df, maybe_replayed=batch_id < index.versions().stop)
        if keep is not None:
            index.expire(keep)

    columns = ["chunk_id", "commit_version", "change_type", *SYNCED_COLUMNS]
    process_new_batches(
        index.workspace,
        index.name,
        source,
        "chunk_changes",
        columns,
        merge_batch,
        batch_bytes,
    )


def sync_vector_index_stream(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    batch_bytes: int = BATCH_BYTES,
    keep: int | None = None,
) -> DataFrame:
    """Sync the vector index with the chunk change feed, embedding only new or changed text."""
    index = SyncedIndex(workspace or Workspace.scratch(spark))
    sync_index(index, source, batch_bytes, keep)
    return index.read().drop("embedded_in_batch")


def sync_and_search_index(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Sync the IVF index with the change feed, then run an approximate search for each evaluation question."""
    index = SyncedIvfIndex(workspace or Workspace.scratch(spark))
    sync_index(index, source)
    return index.search(read_table(spark, source, "eval_questions"), k)


def sync_and_search_text(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    k: int = DEFAULT_TOP_K,
    keep: int | None = None,
) -> DataFrame:
    """Sync the inverted index with the change feed, then run an exact lexical search for each evaluation question."""
    index = InvertedIndex(workspace or Workspace.scratch(spark))
    sync_index(index, source, keep=keep)
    return index.search(read_table(spark, source, "eval_questions"), k)


def _get_ingested_table(workspace: Workspace) -> KeyedTable:
    schema = """chunk_id string, chunk_position int, chunk_to_retrieve string, source_file string, upload_id bigint,
        modified_at timestamp, error_status string"""
    return KeyedTable(
        workspace.spark, workspace.path(INGESTED_CHUNKS_TABLE), schema, ["source_file"]
    )
