"""DuckDB SQL reference implementations of the chat history jobs, used to cross-check the Spark results."""

_ITEMS = """(
    SELECT *, coalesce(json_type(item) = 'OBJECT', false) AS readable, item ->> '$.type' AS kind,
           item ->> '$.role' AS speaker,
           CASE json_type(item, '$.content')
               WHEN 'VARCHAR' THEN item ->> '$.content'
               WHEN 'ARRAY' THEN coalesce(array_to_string(
                   [if(json_type(part, '$.text') = 'VARCHAR', json_extract_string(part, '$.text'), '')
                    FOR part IN json_extract(item, '$.content[*]')
                    IF json_extract_string(part, '$.type') = 'output_text'], chr(10)), '')
           END AS text
    FROM (SELECT *, try_cast(item_json AS JSON) AS item FROM (SELECT DISTINCT * FROM chat_items))
)"""

NORMALIZE_HISTORY = f"""
SELECT item_id, session_id,
       (row_number() OVER (PARTITION BY session_id ORDER BY created_at, item_id) - 1)::INT AS item_position,
       CASE WHEN kind = 'message' AND speaker = 'assistant'
                 AND (json_type(item, '$.content') = 'VARCHAR' OR NOT json_exists(item, '$.id'))
            THEN text END AS assistant_text,
       CASE WHEN assistant_text IS NULL THEN item_json END AS unchanged_json
FROM {_ITEMS} WHERE readable AND coalesce(kind, '') NOT IN ('function_call', 'function_call_output')
"""

FINAL_ANSWERS = rf"""
WITH answers AS (
    SELECT session_id, item_id, created_at,
           regexp_replace(text, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g') AS answer
    FROM {_ITEMS} WHERE speaker = 'assistant' AND coalesce(kind, 'message') = 'message'
), latest AS (
    SELECT * FROM answers WHERE answer <> ''
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC, item_id DESC) = 1
)
SELECT session_id, item_id, coalesce(answer, 'No final response.') AS final_answer
FROM (SELECT DISTINCT session_id FROM chat_items) LEFT JOIN latest USING (session_id)
"""

SESSION_STATS = f"""
SELECT session_id, count(*) AS item_count, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) FILTER (NOT readable) AS unreadable_items,
       count(*) FILTER (coalesce(kind, 'message') = 'message' AND speaker = 'user') AS user_messages,
       count(*) FILTER (coalesce(kind, 'message') = 'message' AND speaker = 'assistant') AS assistant_messages,
       count(*) FILTER (kind = 'function_call') AS tool_calls,
       count(*) FILTER (kind = 'function_call_output') AS tool_outputs,
       (SELECT count(DISTINCT trace_id) FROM agent_traces AS t WHERE t.session_id = items.session_id) AS trace_count
FROM {_ITEMS} AS items GROUP BY session_id
"""

ORPHAN_TOOL_CALLS = f"""
WITH items AS (
    SELECT *, CASE WHEN json_type(item, '$.call_id') = 'VARCHAR' THEN nullif(item ->> '$.call_id', '') END AS call_id
    FROM {_ITEMS}
)
SELECT item_id, session_id, CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> '$.name' END AS tool_name,
       if(call_id IS NULL, 'no_call_id', 'no_output') AS reason
FROM items AS c
WHERE kind = 'function_call' AND NOT EXISTS (
    SELECT 1 FROM items AS o
    WHERE o.kind = 'function_call_output' AND o.session_id = c.session_id AND o.call_id = c.call_id
      AND (o.created_at > c.created_at OR o.created_at = c.created_at AND o.item_id > c.item_id)
)
"""
