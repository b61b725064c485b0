"""Retrieval over the chunk table: indexes, exact and approximate search, learned embeddings."""
