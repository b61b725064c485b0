"""Normalize stored chat histories for replay and compute per-session summaries.

Each item is one JSON object. Items may be delivered twice; they are ordered by ``created_at``, then ``item_id``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from storelens.functions import variants
from storelens.functions.text import contains_any, trim_whitespace
from storelens.operators.frames import run_concurrently, materialize
from storelens.operators.joins import balanced_join
from storelens.operators.running import SLICE_COL, assign_range_slices, with_row_index
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

TOOL_CALL = "function_call"
TOOL_OUTPUT = "function_call_output"
NO_ANSWER = "No final response."

HISTORY = "chat_history"
UNREADABLE = "unreadable_chat_items"

_IS_MESSAGE = "coalesce(type, 'message') = 'message'"


def parse_items(items: DataFrame, mentioning: str | None = None) -> DataFrame:
    """Parse ``item_json`` and add the ``item``, ``readable`` (is a JSON object), ``type`` and ``role`` columns.

    Pass a keyword as ``mentioning`` to skip most of the parsing: items that contain neither the keyword
    nor a Unicode escape that could encode it are left unparsed and marked as unreadable.
    """
    json_col = col("item_json")
    if mentioning:
        json_col = when(contains_any(json_col, [mentioning, "\\u"]), json_col)
    return variants.with_parsed_json(items, "item", json_col).withColumns(
        {
            "readable": variants.is_object("item"),
            "type": variants.get_as_text("item", "$.type"),
            "role": variants.get_as_text("item", "$.role"),
        }
    )


def message_text() -> Column:
    """Return a message's string content, or the newline-joined 'output_text' parts of array content; otherwise null."""
    parts = F.filter(
        variants.get_array("item", "$.content"),
        lambda p: variants.get_as_text(p, "$.type") == "output_text",
    )
    texts = transform(
        parts, lambda part: coalesce(variants.get_string(part, "$.text"), lit(""))
    )
    return coalesce(array_join(texts, "\n"), variants.get_string("item", "$.content"))


def normalize_history(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Normalize chat histories for replay: drop tool calls and outputs, and collapse assistant messages to plain text.

    Models reject a replayed tool call with no output, as well as a typed assistant message without an id.
    Messages with array content and an id are replayable and are left unchanged. The history is written in
    session order, and unreadable items are written to a quarantine table.
    """
    workspace = workspace or Workspace.scratch(spark)
    is_replayable = (
        variants.get_array("item", "$.content").isNotNull()
        & variants.get_variant("item", "$.id").isNotNull()
    )
    text = when(
        expr("type = 'message' AND role = 'assistant'") & ~is_replayable, message_text()
    )
    collapsed_json_sql = "to_json(named_struct('role', 'assistant', 'content', text))"
    items = (
        parse_items(read_table(spark, source, "chat_items"))
        .filter(f"(type IN ('{TOOL_CALL}', '{TOOL_OUTPUT}')) IS NOT TRUE")
        .withColumn("text", text)
        .selectExpr(
            "item_id",
            "session_id",
            "created_at",
            "readable",
            "text IS NOT NULL AS collapsed",
            f"if(text IS NULL, item_json, {collapsed_json_sql}) AS item_json",
        )
        .distinct()
    )
    sliced_items = assign_range_slices(items, ["session_id", "created_at", "item_id"])
    history = (
        with_row_index(
            sliced_items.filter("readable"),
            "position",
            ["session_id"],
            ["created_at", "item_id"],
        )
        .selectExpr(
            "item_id",
            "session_id",
            "int(position) AS item_position",
            "collapsed",
            "item_json",
        )
        .sortWithinPartitions("session_id", "item_position")
    )
    unreadable_items = sliced_items.filter("NOT readable").drop(
        "readable", "collapsed", SLICE_COL
    )
    stored_history, _ = run_concurrently(
        spark,
        [
            partial(
                workspace.replace,
                HISTORY,
                history,
                "Chat items that are fit for replay, in session order.",
            ),
            partial(
                workspace.replace,
                UNREADABLE,
                unreadable_items,
                "Chat items that hold no valid JSON object.",
            ),
        ],
    )
    return stored_history.selectExpr(
        "item_id",
        "session_id",
        "item_position",
        "if(collapsed, get_json_object(item_json, '$.content'), NULL) AS assistant_text",
        "if(collapsed, NULL, item_json) AS unchanged_json",
    )


def final_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last non-blank assistant message of each session, with whitespace trimmed."""
    answer = trim_whitespace(
        when(expr(f"{_IS_MESSAGE} AND role = 'assistant'"), message_text())
    )
    return (
        parse_items(read_table(spark, source, "chat_items"), mentioning="assistant")
        .withColumn("answer", answer)
        .groupBy("session_id")
        .agg(
            expr(
                "max(if(answer <> '', struct(created_at, item_id, answer), NULL)) AS last"
            )
        )
        .select(
            "session_id",
            "last.item_id",
            coalesce("last.answer", lit(NO_ANSWER)).alias("final_answer"),
        )
    )


def session_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Count messages by role, tool calls, tool outputs and traces for each chat session."""
    kind_sql = f"""CASE WHEN NOT readable THEN 'unreadable_items'
                    WHEN type = '{TOOL_CALL}' THEN 'tool_calls'
                    WHEN type = '{TOOL_OUTPUT}' THEN 'tool_outputs'
                    WHEN {_IS_MESSAGE} AND role IN ('user', 'assistant') THEN role || '_messages' END"""
    kinds = (
        "unreadable_items",
        "user_messages",
        "assistant_messages",
        "tool_calls",
        "tool_outputs",
    )
    traces_by_session = read_table(spark, source, "agent_traces").groupBy("session_id")
    return (
        parse_items(read_table(spark, source, "chat_items"))
        .selectExpr("session_id", "item_id", "created_at", f"{kind_sql} AS kind")
        .distinct()
        .groupBy("session_id")
        .agg(
            count("*").alias("item_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            *(expr(f"count_if(kind = '{name}') AS {name}") for name in kinds),
        )
        .join(
            traces_by_session.agg(count_distinct("trace_id").alias("trace_count")),
            "session_id",
            "left",
        )
        .fillna({"trace_count": 0})
    )


def orphan_tool_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Find tool calls with no matching output later in the same session. These calls break history replay."""
    tool_events = materialize(
        parse_items(read_table(spark, source, "chat_items"), mentioning=TOOL_CALL)
        .filter(col("type").isin(TOOL_CALL, TOOL_OUTPUT))
        .select(
            "session_id",
            nullif(variants.get_string("item", "$.call_id"), lit("")).alias("call_id"),
            struct("created_at", "item_id").alias("moment"),
            (col("type") == TOOL_CALL).alias("is_call"),
            variants.get_string("item", "$.name").alias("tool_name"),
        )
    )
    # Only the latest output per call id matters. Aggregating first avoids join fan-out when an id is reused.
    latest_outputs = (
        tool_events.filter("NOT is_call")
        .groupBy("session_id", "call_id")
        .agg(F.max("moment").alias("answered"))
    )
    return (
        balanced_join(
            tool_events.filter("is_call"),
            latest_outputs,
            ["session_id", "call_id"],
            "left",
        )
        .filter("answered IS NULL OR answered < moment")
        .selectExpr(
            "moment.item_id",
            "session_id",
            "tool_name",
            "nvl2(call_id, 'no_output', 'no_call_id') AS reason",
        )
        .distinct()
    )
