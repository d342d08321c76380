"""Structured Streaming versions of the ingest, scoring and chat jobs."""
