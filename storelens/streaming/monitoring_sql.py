"""DuckDB reference queries for cross-checking the final results of the monitoring streams."""

from storelens.plans.assistant.traces_sql import TRACES

LATENCY_MONITOR_STREAM = f"""
SELECT date_trunc('hour', request_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, deployment,
       count(*) AS request_count, count(*) FILTER (trace_state = 'ERROR') AS error_count,
       count(*) FILTER (duration_ms > 15000) AS slow_count, max(duration_ms) AS max_duration_ms
FROM {TRACES} GROUP BY ALL
"""

SESSION_ACTIVITY_STREAM = """
WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY session_id ORDER BY created_at) AS gap
    FROM (SELECT DISTINCT item_id, session_id, created_at FROM chat_items)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY session_id ORDER BY created_at) AS burst FROM gaps
)
SELECT session_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS item_count
FROM numbered GROUP BY session_id, burst
"""
