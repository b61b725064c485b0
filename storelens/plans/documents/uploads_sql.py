"""DuckDB reference queries for the upload listings, used to cross-check the Spark jobs."""

LATEST_UPLOADS = """(
    SELECT * FROM doc_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, upload_id DESC) = 1
)"""

UPLOADED_PDF_LISTING = f"""
SELECT file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM {LATEST_UPLOADS} WHERE ends_with(file_name, '.pdf')
"""

FILE_LISTING_BY_EXTENSION = f"""
SELECT CASE WHEN contains(file_name, '.') THEN string_split(file_name, '.')[-1] ELSE '' END AS extension,
       count(*) AS file_count, sum(octet_length(content))::BIGINT AS total_bytes,
       max(octet_length(content)) AS largest_bytes, count(*) FILTER (octet_length(content) = 0) AS empty_files
FROM {LATEST_UPLOADS} GROUP BY ALL
"""
