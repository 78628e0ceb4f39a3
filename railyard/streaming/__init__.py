"""Structured Streaming jobs: continuous bronze ingest and running daily sales."""
