"""Structured Streaming jobs: topic ingest and live aggregates."""
