"""DuckDB reference queries for index contents, used to cross-check the Spark jobs."""

from storelens.plans.documents.chunking_sql import (
    CHUNK_PARSED_DOCUMENTS,
    PARSE_AND_CHUNK_FILES,
)
from storelens.plans.search.exact_sql import (
    build_text_search_sql,
    build_token_counts_sql,
    build_top_three_sql,
)
from storelens.plans.search.feed_sql import LIVE_CHUNKS, MID_YEAR_CHUNKS


def _embedded(chunks_sql: str) -> str:
    return f"""(
        WITH chunks AS {chunks_sql}, slots AS (
            SELECT chunk_id, ('0x' || left(md5(token), 2))::BIGINT AS slot, sum(n)::DOUBLE AS n
            FROM {build_token_counts_sql("chunks", "chunk_id", "chunk_to_embed")} GROUP BY ALL
        ), bags AS (
            SELECT chunk_id, map_from_entries(list((slot, n))) AS counts, sqrt(sum(n * n)) AS norm
            FROM slots GROUP BY chunk_id
        ), vectors AS (
            SELECT chunk_id, [(coalesce(counts[slot], 0) / norm)::FLOAT FOR slot IN range(256)] AS vector FROM bags
        )
        SELECT * FROM chunks LEFT JOIN vectors USING (chunk_id)
    )"""


_INDEX_COLUMNS = "chunk_to_retrieve, chunk_to_embed, source_file, vector"

EMBEDDED_CHUNKS = (
    f"(SELECT chunk_id, commit_version, {_INDEX_COLUMNS} FROM {_embedded(LIVE_CHUNKS)})"
)

BUILD_VECTOR_INDEX = f"SELECT chunk_id, {_INDEX_COLUMNS} FROM {EMBEDDED_CHUNKS}"

INDEX_PARSED_DOCUMENTS = (
    f"SELECT chunk_id, {_INDEX_COLUMNS} FROM {_embedded(f'({CHUNK_PARSED_DOCUMENTS})')}"
)

QUERY_VECTOR_INDEX = build_top_three_sql(
    f"""
    SELECT q.chunk_id AS question_id, c.chunk_id,
           list_cosine_similarity(q.vector::DOUBLE[], c.vector::DOUBLE[]) AS score
    FROM {_embedded("(SELECT question_id AS chunk_id, query_text AS chunk_to_embed FROM eval_questions)")} AS q,
         chunks AS c
    WHERE q.vector IS NOT NULL AND c.vector IS NOT NULL
    """,
    EMBEDDED_CHUNKS,
)

MERGE_CHUNK_CHANGES = f"""
SELECT merged.* EXCLUDE (commit_version),
       base.chunk_id IS NULL OR base.chunk_to_embed IS DISTINCT FROM merged.chunk_to_embed AS embedded_anew
FROM {EMBEDDED_CHUNKS} AS merged LEFT JOIN {MID_YEAR_CHUNKS} AS base ON merged.chunk_id = base.chunk_id
"""

FILES_TO_SEARCH_RESULTS = build_text_search_sql(f"({PARSE_AND_CHUNK_FILES})")

RETAINED_INDEX_VERSIONS = """
WITH changes AS (
    SELECT date_trunc('month', committed_at AT TIME ZONE 'UTC')::DATE AS month, * FROM chunk_changes
), kept AS (
    SELECT DISTINCT month AS version_month FROM changes ORDER BY 1 DESC LIMIT 2
)
SELECT version_month, chunk_id, commit_version, chunk_to_retrieve, chunk_to_embed, source_file
FROM kept JOIN changes ON month <= version_month
QUALIFY row_number() OVER (PARTITION BY version_month, chunk_id ORDER BY commit_version DESC) = 1
    AND change_type <> 'delete'
"""
