"""Structured Streaming jobs: continuous page ingest and live statistics."""
