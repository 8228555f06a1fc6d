"""Structured Streaming jobs: ingest gate, scoring and live trend boards."""
