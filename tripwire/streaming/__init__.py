"""Structured Streaming jobs: continuous ingest, scoring and running metrics."""
