"""Structured Streaming jobs that incrementally update stored tables as new source files arrive.

Each run processes the available data, then stops. Progress is checkpointed in the workspace, so the next run
with the same workspace resumes from there. Arbitrarily late data is accepted, so watermarks cannot evict
state; state is therefore kept in the stored tables instead of in executor memory.
"""
