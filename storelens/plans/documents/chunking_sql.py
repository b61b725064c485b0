"""DuckDB reference queries for chunking, used to cross-check the Spark jobs."""

from storelens.plans.documents.parsing_sql import PARSE_RESULTS, PARSED_FILES


def _word_windows(documents: str) -> str:
    return rf"""
    SELECT file_name || '#' || p AS chunk_id, p::INT AS chunk_position,
           array_to_string(words[80 * p + 1:80 * p + 100], ' ') AS chunk_to_retrieve,
           file_name || chr(10) || chunk_to_retrieve AS chunk_to_embed, file_name AS source_file
    FROM (
        SELECT *, unnest(range(len(words) // 80 + 1)) AS p
        FROM (SELECT file_name, regexp_extract_all(document_text, '[^ \t\n\v\f\r]+') AS words FROM {documents})
    )
    WHERE len(words) > 0 AND (p = 0 OR 80 * (p - 1) + 100 < len(words))
    """


PARSE_AND_CHUNK_FILES = _word_windows(PARSED_FILES)

CHUNK_PARSED_DOCUMENTS = _word_windows(f"""(
    SELECT file_name, array_to_string(
               [json_extract_string(element, '$.content') FOR element IN json_extract(parsed, '$.document.elements[*]')
                IF json_type(element, '$.content') = 'VARCHAR'], chr(10)
           ) AS document_text
    FROM {PARSE_RESULTS} WHERE parse_ok
)""")

EXPLODE_PREPARED_CHUNKS = f"""
WITH entries AS (
    SELECT file_name, unnest(json_extract(prepared, '$.document.contents[*]')) AS entry
    FROM {PARSE_RESULTS} WHERE parse_ok
), typed AS (
    SELECT entry ->> '$.chunk_id' AS chunk_id,
           CASE WHEN json_type(entry, '$.chunk_position') = 'BIGINT'
                  OR regexp_full_match(entry ->> '$.chunk_position', '[0-9]+')
                THEN try_cast(entry ->> '$.chunk_position' AS INT) END AS chunk_position,
           entry ->> '$.chunk_to_retrieve' AS chunk_to_retrieve, entry ->> '$.chunk_to_embed' AS chunk_to_embed,
           file_name AS source_file
    FROM entries
)
SELECT *, count(chunk_id) OVER (PARTITION BY chunk_id) = 1 AS key_ok FROM typed
"""

CHUNK_TABLE_READINESS = f"""
WITH chunks AS ({EXPLODE_PREPARED_CHUNKS})
SELECT 'staged' AS table_name, count(*) AS chunk_count, count(*) - count(chunk_id) AS null_ids,
       count(DISTINCT chunk_id) FILTER (NOT key_ok) AS repeated_ids, false AS tracking_on, false AS ready
FROM chunks
UNION ALL
SELECT 'keyed', count(*), 0, 0, true, count(*) > 0 FROM chunks WHERE key_ok
"""
