"""Helpers for triggered streaming runs and deduplication across micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from storelens.sources.keyed_table import KeyedTable
from storelens.sources.tables import read_stream
from storelens.sources.workspace import Workspace

# Approximate micro-batch size when processing a backlog. Limits the work lost if a run is interrupted.
BATCH_BYTES = 256 * 2**30


def process_new_batches(
    workspace: Workspace,
    stream_name: str,
    source: str,
    table_name: str,
    columns: list[str],
    process_batch: Callable[[DataFrame, int], object],
    batch_bytes: int,
) -> None:
    """Call ``process_batch`` on each micro-batch of source rows that the stream has not processed yet.

    ``process_batch`` must be idempotent: after an interruption, the last batch is replayed with the same batch ID.
    """
    (
        read_stream(workspace.spark, source, table_name, batch_bytes)
        .select(columns)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{workspace.path(stream_name)}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def deduplicate_across_batches(
    state_table: KeyedTable, batch_df: DataFrame, batch_id: int, event_time_col: str
) -> DataFrame:
    """Return the batch's distinct rows not seen in earlier batches. Replaying a batch returns the same rows.

    A duplicate has the same key and event time as its original, so only that part of the state table is scanned.
    """
    new_df = batch_df.distinct()
    if state_table.last_batch() >= 0:
        min_event_micros = batch_df.agg(F.min(unix_micros(event_time_col))).first()[0]
        recent_df = state_table.read_appended(batch_df).filter(
            col(event_time_col) >= timestamp_micros(lit(min_event_micros or 0))
        )
        new_df = new_df.join(recent_df, list(state_table.key), "left_anti")
    state_table.upsert(new_df, batch_id)
    return state_table.read_batch(batch_id)
