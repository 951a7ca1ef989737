"""Structured Streaming versions of the ingest and validation jobs."""
