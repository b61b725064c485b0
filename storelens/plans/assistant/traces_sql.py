"""DuckDB reference queries for the trace reports, used to cross-check the Spark jobs."""

TRACES = "(SELECT DISTINCT ON (trace_id) * FROM agent_traces)"

_SPANS = f"""(
    SELECT trace_id, deployment, request_time, place, span.*
    FROM (SELECT *, unnest(spans) AS span, generate_subscripts(spans, 1) AS place FROM {TRACES})
    WHERE span IS NOT NULL
)"""

STEP_LATENCY_PROFILE = f"""
SELECT deployment, span_type, span_name, count(*) AS span_count, count(*) FILTER (failed) AS failed_count,
       avg(duration_ms) AS avg_ms,
       list(duration_ms ORDER BY duration_ms NULLS LAST)[(95 * count(duration_ms) + 99) // 100] AS p95_ms,
       max(duration_ms) AS max_ms
FROM {_SPANS} GROUP BY deployment, span_type, span_name
"""

DAILY_TOKEN_USAGE = f"""
WITH days AS (
    SELECT (t.request_time AT TIME ZONE 'UTC')::DATE AS usage_date, t.deployment,
           count(DISTINCT t.trace_id) AS request_count, count(s.trace_id) AS model_calls,
           coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
           coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
    FROM {TRACES} AS t LEFT JOIN {_SPANS} AS s ON s.trace_id = t.trace_id AND s.span_type = 'LLM' GROUP BY 1, 2
)
SELECT *, (input_tokens + output_tokens) / request_count AS tokens_per_request,
       (sum(input_tokens + output_tokens) OVER (PARTITION BY deployment ORDER BY usage_date))::BIGINT AS running_tokens
FROM days
"""

STALE_RETRIEVALS = f"""
SELECT trace_id, chunk_id, request_time, source_file, committed_at AS deleted_at
FROM (SELECT trace_id, request_time, unnest(chunk_ids) AS chunk_id FROM {_SPANS}) JOIN chunk_changes USING (chunk_id)
WHERE committed_at <= request_time
QUALIFY row_number() OVER (PARTITION BY trace_id, chunk_id ORDER BY commit_version DESC) = 1 AND change_type = 'delete'
"""

SPECIALIST_COST_ATTRIBUTION = f"""
WITH RECURSIVE spans AS (
    SELECT *, count(*) OVER (PARTITION BY trace_id) AS span_total FROM {_SPANS}
), parents AS (
    SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY place) = 1
), paths AS (
    SELECT trace_id, place, span_type, span_name, parent_span_id, 0 AS hops FROM spans
    UNION ALL
    SELECT paths.trace_id, paths.place, parents.span_type, parents.span_name, parents.parent_span_id, hops + 1
    FROM paths JOIN parents ON parents.trace_id = paths.trace_id AND parents.span_id = paths.parent_span_id
    WHERE paths.span_type IS DISTINCT FROM 'AGENT' AND hops < span_total
)
SELECT deployment, owners.span_name AS agent_name, count(*) AS span_count,
       count(*) FILTER (spans.span_type = 'TOOL') AS tool_calls,
       (coalesce(sum(input_tokens), 0) + coalesce(sum(output_tokens), 0))::BIGINT AS total_tokens,
       max(hops) AS max_hops
FROM spans LEFT JOIN (SELECT * FROM paths WHERE span_type = 'AGENT') AS owners USING (trace_id, place)
GROUP BY 1, 2
"""
