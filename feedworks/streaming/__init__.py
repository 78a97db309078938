"""Structured Streaming jobs: incremental file ingest and running counts."""
