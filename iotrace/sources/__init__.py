"""Readers and writers: store tables, store objects, trace-file footers, ingest state, feature table."""
