"""Structured Streaming jobs: live trends and counts, incremental ingest."""
