"""Snapshots and snapshot diffs derived from the chunk table's change feed.

Each feed row holds the full post-image of a chunk. The highest ``commit_version`` per ``chunk_id`` takes
precedence, so duplicate and late-arriving records are handled safely.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, max_by, when

from storelens.functions.text import preview
from storelens.sources.tables import Source, read_table

MID_YEAR_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)

IS_DELETE = "change_type = 'delete'"

_CONTENT_COLUMNS = (
    "chunk_position",
    "chunk_to_retrieve",
    "chunk_to_embed",
    "source_file",
)
_NET_CHANGE_TYPE_EXPR = """CASE WHEN old.digest <=> new.digest THEN NULL
                      WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"""


def get_latest_changes(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest change for each chunk, with its version, a ``deleted`` flag and the given columns."""
    latest_values = (
        expr(f"max_by({column}, commit_version) AS {column}") for column in columns
    )
    is_deleted = expr(f"max_by({IS_DELETE}, commit_version) AS deleted")
    return changes_df.groupBy("chunk_id").agg(
        expr("max(commit_version) AS commit_version"), is_deleted, *latest_values
    )


def get_live_chunks(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Return the chunks that remain after applying all changes, shuffling only the requested columns."""
    return (
        get_latest_changes(changes_df, *columns)
        .filter("NOT deleted")
        .select("chunk_id", *columns)
    )


def diff_chunk_snapshots(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two chunk snapshots, along with the new values."""
    before_df = old_df.selectExpr(
        "chunk_id", f"struct({_build_digest_expr(columns)}) AS old"
    )
    after_df = new_df.selectExpr(
        "chunk_id",
        f"struct({_build_digest_expr(columns)}, {', '.join(columns)}) AS new",
    )
    return (
        before_df.join(after_df, "chunk_id", "full")
        .selectExpr(
            "chunk_id",
            f"{_NET_CHANGE_TYPE_EXPR} AS change_type",
            *(f"new.{column}" for column in columns),
        )
        .filter("change_type IS NOT NULL")
    )


def chunk_version_diff(
    spark: SparkSession, source: Source, since: datetime = MID_YEAR_CUTOFF
) -> DataFrame:
    """Return each chunk's net change since a timestamp, omitting chunks whose changes were reverted.

    A single aggregation computes both states, shuffling a digest instead of the full text.
    """
    state_expr = f"if({IS_DELETE}, NULL, struct(commit_version, {_build_digest_expr(_CONTENT_COLUMNS)}))"
    old_version = when(col("committed_at") < since, col("commit_version"))
    return (
        read_table(spark, source, "chunk_changes")
        .withColumn("state", expr(state_expr))
        .groupBy("chunk_id")
        .agg(
            max_by("state", old_version).alias("old"),
            max_by("state", "commit_version").alias("new"),
        )
        .selectExpr(
            "chunk_id",
            f"{_NET_CHANGE_TYPE_EXPR} AS net_change",
            "old.commit_version AS old_version",
            "new.commit_version AS new_version",
        )
        .filter("net_change IS NOT NULL")
    )


def chunks_per_source(spark: SparkSession, source: Source) -> DataFrame:
    """Count the current chunks per source file and include a preview of each file's first chunk."""
    first_chunk_expr = "min(struct(chunk_position IS NULL AS unplaced, chunk_position, chunk_id, chunk_preview))"
    return (
        _load_chunk_previews(spark, source)
        .groupBy("source_file")
        .agg(count("*").alias("chunk_count"), expr(first_chunk_expr).alias("first"))
        .selectExpr(
            "source_file",
            "chunk_count",
            "first.chunk_id AS first_chunk_id",
            "first.chunk_preview",
        )
        .orderBy("source_file")
    )


def preview_chunks(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return previews of the ``k`` current chunks with the lowest IDs, as a deterministic sample."""
    return _load_chunk_previews(spark, source).orderBy("chunk_id").limit(k)


def _load_chunk_previews(spark: SparkSession, source: Source) -> DataFrame:
    changes_df = read_table(spark, source, "chunk_changes").withColumn(
        "chunk_preview", preview("chunk_to_embed")
    )
    return get_live_chunks(changes_df, "chunk_position", "source_file", "chunk_preview")


def _build_digest_expr(columns: Sequence[str]) -> str:
    """Build a SHA-256 expression. JSON encoding preserves column boundaries and distinguishes null from empty text."""
    return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256)) AS digest"
