"""Incremental ingest and live views over landing receipt files (Structured Streaming)."""
