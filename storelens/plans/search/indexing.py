"""Persisted indexes over the chunk table, built in full or updated incrementally from its changes."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from storelens.functions.times import utc_month
from storelens.functions.vectors import hashed_embedding
from storelens.operators.frames import create_local_df, union_all
from storelens.operators.matching import top_k_matches, vector_cosine
from storelens.operators.quality import require_primary_key
from storelens.plans.documents.chunking import (
    chunk_parsed_documents,
    parse_and_chunk_files,
    store_chunks,
)
from storelens.plans.documents.layout import extract_page_elements
from storelens.plans.documents.sections import chunk_by_section
from storelens.plans.search.exact import (
    DEFAULT_TOP_K,
    DISPLAY_COLUMNS,
    search_by_tokens,
    with_token_features,
)
from storelens.plans.search.feed import MID_YEAR_CUTOFF, get_live_chunks
from storelens.plans.search.synced import SYNCED_COLUMNS, SyncedIndex
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

VECTOR_INDEX = "vector_index"
TOKEN_INDEX = "token_index"
MONTHLY_INDEX = "monthly_index"
LAYOUT_ELEMENTS = "layout_elements"
FAILED_FILES = "failed_layout_files"

# Table property set in the final build step to mark an index as complete.
READY_PROPERTY = "storelens.ready"

_SMOKE_TEST_QUERY = "How many days do I have to return a purchase?"


def is_ready(workspace: Workspace, index_name: str) -> bool:
    return workspace.properties(index_name).get(READY_PROPERTY) == "true"


def build_index(
    workspace: Workspace, chunks_df: DataFrame, rebuild: bool = False
) -> DataFrame:
    """Embed the chunks into the vector index. Reuse an existing index unless it is incomplete or ``rebuild`` is set."""
    if rebuild or not is_ready(workspace, VECTOR_INDEX):
        log.info("Indexing %d chunks", require_primary_key(chunks_df, ["chunk_id"]))
        embedded_df = chunks_df.select(
            "chunk_id",
            *SYNCED_COLUMNS,
            hashed_embedding("chunk_to_embed").alias("vector"),
        )
        workspace.replace(
            VECTOR_INDEX,
            embedded_df,
            "One row per chunk, with the vector of its chunk_to_embed.",
        )
        workspace.set_properties(VECTOR_INDEX, {READY_PROPERTY: "true"})
    return workspace.read(VECTOR_INDEX)


def search_index(
    questions_df: DataFrame, index_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Embed each ``query_text`` with the same function as the chunks, and return its ``k`` nearest chunks."""
    queries_df = questions_df.select(
        "question_id", hashed_embedding("query_text").alias("features")
    )
    candidates_df = index_df.selectExpr(
        "chunk_id", *DISPLAY_COLUMNS, "vector AS features"
    )
    return top_k_matches(
        queries_df.filter("features IS NOT NULL"),
        candidates_df.filter("features IS NOT NULL"),
        vector_cosine,
        k,
    )


def build_vector_index(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build the vector index from the current chunks and run a smoke test query against it."""
    chunks_df = get_live_chunks(
        read_table(spark, source, "chunk_changes"), *SYNCED_COLUMNS
    )
    index_df = build_index(workspace or Workspace.scratch(spark), chunks_df, rebuild)
    _run_smoke_test_query(index_df)
    return index_df


def query_vector_index(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` nearest chunks for each question's text, building the vector index first if needed."""
    chunks_df = get_live_chunks(
        read_table(spark, source, "chunk_changes"), *SYNCED_COLUMNS
    )
    index_df = build_index(workspace or Workspace.scratch(spark), chunks_df)
    return search_index(read_table(spark, source, "eval_questions"), index_df, k)


def index_parsed_documents(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Re-chunk the parsed documents and sync the index, embedding only the chunks that changed."""
    workspace = workspace or Workspace.scratch(spark)
    chunk_parsed_documents(spark, source, workspace)
    index = SyncedIndex(workspace, "document_index")
    index.follow()
    return index.read().select("chunk_id", *SYNCED_COLUMNS, "vector")


def merge_chunk_changes(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    since: datetime = MID_YEAR_CUTOFF,
) -> DataFrame:
    """Index the changes before ``since``, merge the remaining changes, and flag chunks that needed a new embedding.

    The initial load is batch 0 of the job's own table, so reruns are idempotent and return the same rows.
    """
    changes_df = read_table(spark, source, "chunk_changes")
    index = SyncedIndex(workspace or Workspace.scratch(spark), "merged_index")
    index.merge(changes_df.filter(col("committed_at") < since))
    index.merge(changes_df.filter(col("committed_at") >= since))
    return index.read().selectExpr(
        "chunk_id", *SYNCED_COLUMNS, "vector", "embedded_in_batch > 0 AS embedded_anew"
    )


def expire_index_versions(
    spark: SparkSession, source: Source, workspace: Workspace | None = None, k: int = 2
) -> DataFrame:
    """Merge the change feed in monthly batches, retain the latest ``k`` versions, and return each version's chunks.

    Each version corresponds to one UTC month of commits. Reruns skip months that are already merged.
    """
    changes_df = read_table(spark, source, "chunk_changes")
    months = sorted(
        month
        for [month] in changes_df.select(utc_month("committed_at")).distinct().collect()
    )
    index = SyncedIndex(workspace or Workspace.scratch(spark), MONTHLY_INDEX)
    # A previous run may have stopped after merging but before expiring old versions.
    num_merged_months = index.expire(k).kept.stop
    for month in months[num_merged_months:]:
        start = datetime(month.year, month.month, 1, tzinfo=UTC)
        end = (start + timedelta(days=31)).replace(day=1)
        index.merge(
            changes_df.filter(
                (col("committed_at") >= start) & (col("committed_at") < end)
            )
        )
        index.expire(k)
    month_by_version = {version: months[version] for version in index.versions()} or {
        None: None
    }
    columns = ["chunk_id", "commit_version", *SYNCED_COLUMNS]
    return union_all(
        index.read(version).select(
            lit(month).cast("date").alias("version_month"), *columns
        )
        for version, month in month_by_version.items()
    )


def files_to_search_results(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Upload, parse, chunk and index the PDF files, then search the index for each evaluation question.

    Every stage overwrites its own output, so the job is safe to rerun after an interruption.
    """
    workspace = workspace or Workspace.scratch(spark)
    chunks_df = parse_and_chunk_files(spark, source, workspace).select(
        "chunk_id", *DISPLAY_COLUMNS, "chunk_to_embed"
    )
    tokenized_df = with_token_features(chunks_df, "chunk_to_embed")
    index_df = workspace.replace(
        TOKEN_INDEX,
        tokenized_df,
        "One row per chunk, with the tokens of its chunk_to_embed.",
    )
    return search_by_tokens(read_table(spark, source, "eval_questions"), index_df)


def index_pdf_sections(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Index typeset PDF files, saving their layout elements and one chunk per section in reading order.

    Unreadable files are recorded with the failure reason and produce no chunks.
    """
    workspace = workspace or Workspace.scratch(spark)
    files_df = read_table(spark, source, "layout_files").select(
        struct("file_id", "file_name").alias("file"), "content"
    )
    extracted_df = extract_page_elements(files_df).select("file.*", "*").drop("file")
    elements_df = workspace.replace(
        LAYOUT_ELEMENTS, extracted_df, "The typed elements of each file, by page."
    )
    failed_df = elements_df.filter("element_type = 'error'").selectExpr(
        "file_id", "file_name", "content AS reason"
    )
    workspace.replace(
        FAILED_FILES, failed_df, "The files that could not be read, and why."
    )
    chunks_df = store_chunks(workspace, chunk_by_section(elements_df))
    _run_smoke_test_query(build_index(workspace, chunks_df, rebuild=True))
    return chunks_df


def _run_smoke_test_query(index_df: DataFrame) -> None:
    query_df = create_local_df(
        index_df.sparkSession,
        [(1, _SMOKE_TEST_QUERY)],
        "question_id bigint, query_text string",
    )
    log.info(
        "%r finds %s",
        _SMOKE_TEST_QUERY,
        search_index(query_df, index_df).select("source_file", "score").collect(),
    )
