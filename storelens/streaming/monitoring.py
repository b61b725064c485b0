"""Streaming jobs that update the assistant's health and usage metrics as traces and chat items arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from storelens.functions.times import to_microseconds, time_bucket, utc_hour
from storelens.plans.assistant.evaluation import latency_ok
from storelens.sources.keyed_table import KeyedTable
from storelens.sources.workspace import Workspace
from storelens.streaming.runner import (
    BATCH_BYTES,
    process_new_batches,
    deduplicate_across_batches,
)

HOURLY_HEALTH = "hourly_health"
BURSTS = "session_bursts"

# A gap longer than this between chat items ends an activity burst.
INACTIVITY_GAP = timedelta(minutes=30)


def latency_monitor_stream(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count requests, errors and latency threshold breaches per UTC hour and deployment."""
    workspace = workspace or Workspace.scratch(spark)
    table_path = workspace.path(HOURLY_HEALTH)
    key_cols = ["window_start", "deployment"]
    count_cols = ("request_count", "error_count", "slow_count")
    trace_schema = "trace_id bigint, request_time timestamp, deployment string, trace_state string, duration_ms bigint"
    hourly_schema = """window_start timestamp, deployment string, request_count bigint, error_count bigint,
        slow_count bigint, max_duration_ms bigint"""
    dedup_table = KeyedTable(spark, f"{table_path}/seen", trace_schema, ["trace_id"])
    hourly_table = KeyedTable(spark, table_path, hourly_schema, key_cols)

    def upsert_metrics(traces_df: DataFrame, batch_id: int) -> None:
        increments_df = deduplicate_across_batches(
            dedup_table, traces_df, batch_id, "request_time"
        ).select(
            utc_hour("request_time").alias("window_start"),
            "deployment",
            lit(1).alias("request_count"),
            expr("int(trace_state = 'ERROR') AS error_count"),
            when(~latency_ok(), 1).otherwise(0).alias("slow_count"),
            col("duration_ms").alias("max_duration_ms"),
        )
        grouped = increments_df.unionByName(
            hourly_table.read(keys=increments_df)
        ).groupBy(key_cols)
        max_duration = F.max("max_duration_ms").alias("max_duration_ms")
        hourly_table.upsert(
            grouped.agg(
                *(F.sum(name).alias(name) for name in count_cols), max_duration
            ),
            batch_id,
        )

    process_new_batches(
        workspace,
        HOURLY_HEALTH,
        source,
        "agent_traces",
        dedup_table.columns,
        upsert_metrics,
        batch_bytes,
    )
    return hourly_table.read()


def session_activity_stream(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Split chat sessions into activity bursts. A late-arriving item may extend a burst or merge two bursts."""
    workspace = workspace or Workspace.scratch(spark)
    table_path = workspace.path(BURSTS)
    dedup_table = KeyedTable(
        spark,
        f"{table_path}/seen",
        "item_id bigint, session_id bigint, created_at timestamp",
        ["item_id"],
    )
    schema = (
        "session_id bigint, started_at timestamp, ended_at timestamp, item_count bigint"
    )
    bursts_table = KeyedTable(spark, table_path, schema, ["session_id"])

    def upsert_bursts(items_df: DataFrame, batch_id: int) -> None:
        new_items_df = deduplicate_across_batches(
            dedup_table, items_df, batch_id, "created_at"
        )
        # Items in the same gap-sized time bucket always belong to the same burst. Pre-aggregating them
        # caps each session at 48 rows per day, regardless of its item count.
        intervals_df = (
            new_items_df.groupBy(
                "session_id", time_bucket("created_at", INACTIVITY_GAP).alias("slot")
            )
            .agg(F.min("created_at"), F.max("created_at"), count("*"))
            .drop("slot")
        )
        bursts_table.upsert(
            merge_activity_intervals(
                bursts_table.read(keys=new_items_df).union(intervals_df), INACTIVITY_GAP
            ),
            batch_id,
        )

    process_new_batches(
        workspace,
        BURSTS,
        source,
        "chat_items",
        dedup_table.columns,
        upsert_bursts,
        batch_bytes,
    )
    return bursts_table.read()


def merge_activity_intervals(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each session's activity intervals that overlap or are at most ``gap`` apart."""
    window_spec = "PARTITION BY session_id ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals_df.selectExpr(
            "*", f"unix_micros(started_at) - unix_micros({prev_max_end}) AS silence"
        )
        .selectExpr(
            "*",
            f"count_if(silence > {to_microseconds(gap)}) OVER ({window_spec}) AS burst",
        )
        .groupBy("session_id", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("item_count").alias("item_count"),
        )
        .drop("burst")
    )
