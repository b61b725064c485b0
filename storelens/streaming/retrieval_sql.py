"""DuckDB reference queries for validating the final state of the retrieval streams."""

from storelens.plans.documents.chunking_sql import PARSE_AND_CHUNK_FILES
from storelens.plans.documents.uploads_sql import LATEST_UPLOADS
from storelens.plans.search.indexing_sql import EMBEDDED_CHUNKS

INGEST_FILES_STREAM = f"""
SELECT chunk_id, chunk_position, chunk_to_retrieve, source_file, upload_id
FROM ({PARSE_AND_CHUNK_FILES}) JOIN {LATEST_UPLOADS} ON file_name = source_file
"""

SYNC_VECTOR_INDEX_STREAM = f"SELECT * FROM {EMBEDDED_CHUNKS}"
