"""DuckDB reference queries for parsing, used to cross-check the Spark jobs."""

from storelens.plans.documents.uploads_sql import LATEST_UPLOADS

PARSED_FILES = rf"""(
    WITH decoded AS (
        SELECT upload_id, file_name, coalesce(
                   array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(content), '..')], ''), ''
               ) AS raw
        FROM {LATEST_UPLOADS} WHERE ends_with(file_name, '.pdf')
    ), judged AS (
        SELECT upload_id, file_name, string_split(raw, chr(10)) AS lines,
               CASE WHEN raw = '' THEN 'the file is empty'
                    WHEN NOT starts_with(raw, '%PDF-') THEN 'not a PDF file'
                    WHEN NOT contains(raw, '%%EOF') THEN 'the file is cut off'
                    WHEN contains(raw, '/Encrypt') THEN 'the file is encrypted' END AS error_status
        FROM decoded
    )
    SELECT upload_id, file_name, error_status IS NULL AS parse_ok,
           CASE WHEN parse_ok THEN len([line FOR line IN lines IF line = 'stream'])::INT END AS page_count,
           CASE WHEN parse_ok THEN coalesce(array_to_string(
               [regexp_replace(line[2:-5], '\\(.)', '\1', 'g')
                FOR line IN lines IF starts_with(line, '(') AND ends_with(line, ') Tj')], chr(10)
           ), '') END AS document_text,
           error_status
    FROM judged
)"""

PARSE_PDF_FILES = f"SELECT * EXCLUDE (upload_id) FROM {PARSED_FILES}"

PARSE_RESULTS = """(
    SELECT file_name, try_cast(parsed_content AS JSON) AS parsed, try_cast(prepared_content AS JSON) AS prepared,
           coalesce(json_type(parsed, '$.error_status') = 'NULL', false) AS parse_ok
    FROM parsed_docs
)"""

PARSE_STATUS_REPORT = f"""
SELECT file_name, parsed ->> '$.metadata.schema_version' AS schema_version, parse_ok FROM {PARSE_RESULTS}
"""
