"""Data sources and sinks: source tables, the catalog, file volumes and keyed tables."""
