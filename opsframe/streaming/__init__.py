"""Structured Streaming jobs: audit capture, replica maintenance and incremental ingest."""
