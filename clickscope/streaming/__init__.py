"""Incremental and Structured Streaming versions of the click jobs."""
