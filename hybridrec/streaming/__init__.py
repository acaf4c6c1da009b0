"""Streaming jobs: review ingestion, running product statistics, request scoring."""
