"""Incremental ingest of manifest lines with Structured Streaming."""
