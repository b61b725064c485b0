"""DuckDB reference queries for change feed snapshots, used to cross-check the Spark jobs."""


def _build_live_chunks_sql(condition: str) -> str:
    return f"""(
        SELECT * FROM chunk_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY commit_version DESC) = 1 AND change_type <> 'delete'
    )"""


LIVE_CHUNKS = _build_live_chunks_sql("true")
MID_YEAR_CHUNKS = _build_live_chunks_sql(
    "committed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
)

CHUNK_VERSION_DIFF = f"""
SELECT chunk_id,
       CASE WHEN a.commit_version IS NULL THEN 'insert' WHEN b.commit_version IS NULL THEN 'delete' ELSE 'update' END
           AS net_change,
       a.commit_version AS old_version, b.commit_version AS new_version
FROM {MID_YEAR_CHUNKS} AS a FULL JOIN {LIVE_CHUNKS} AS b USING (chunk_id)
WHERE a.commit_version IS NULL OR b.commit_version IS NULL
   OR a.chunk_position IS DISTINCT FROM b.chunk_position OR a.source_file IS DISTINCT FROM b.source_file
   OR a.chunk_to_retrieve IS DISTINCT FROM b.chunk_to_retrieve OR a.chunk_to_embed IS DISTINCT FROM b.chunk_to_embed
"""

CHUNKS_PER_SOURCE = f"""
SELECT source_file, count(*) OVER (PARTITION BY source_file) AS chunk_count, chunk_id AS first_chunk_id,
       left(chunk_to_embed, 200) AS chunk_preview
FROM {LIVE_CHUNKS}
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY chunk_position NULLS LAST, chunk_id) = 1
"""

PREVIEW_CHUNKS = f"""
SELECT chunk_id, chunk_position, source_file, left(chunk_to_embed, 200) AS chunk_preview
FROM {LIVE_CHUNKS} ORDER BY chunk_id LIMIT 3
"""
