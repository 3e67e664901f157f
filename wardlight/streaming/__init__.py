"""Incremental Structured Streaming jobs and the restart-safe tables they write."""
