"""Staff document pipeline: parse uploaded files and build a chunk table keyed by ``chunk_id``."""
