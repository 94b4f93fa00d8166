"""Structured Streaming forms of the ingest, feature and class-balance jobs."""
